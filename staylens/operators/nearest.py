"""Nearest neighbours on the sphere, exact, from an index of cells at many sizes.

Places are points in space, and cells are cubes there, so the poles and the 180th meridian
are places like any other. Cells come in sizes that double from 25 metres to the whole
earth. A place looks for the smallest cell around it that holds enough neighbours: the
distance of the last of them bounds the search, so the nearest lie in cells of that size
no farther than that, and only places within the bound are ranked. Crowded places search
small cells, remote ones large cells, and no cell is compared with itself as a whole
beyond the smallest size.

Items at one place are equally far from anything, so only the first of them by key can be
among the nearest; a place searches once for all its items.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.session import cut_lineage

EARTH_KM = 6371.0
_SMALLEST_KM = 0.025
#: The largest cell holds the earth.
_SIZES = 20
_AXES = ("x", "y", "z")
_PLACE = ["kind", "lon", "lat"]


def _cell_km(size: Column) -> Column:
    return F.pow(F.lit(2.0), size) * _SMALLEST_KM


def _in_space(lon: Column, lat: Column) -> dict[str, Column]:
    """Kilometres along each axis, from a corner outside the earth."""
    across = F.cos(F.radians(lat))
    unit = (across * F.cos(F.radians(lon)), across * F.sin(F.radians(lon)), F.sin(F.radians(lat)))
    return {axis: (u + 1) * EARTH_KM for axis, u in zip(_AXES, unit)}


def _metres(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> Column:
    """Great-circle distance in whole metres."""
    up, over = F.radians(F.col(lat_b) - F.col(lat_a)) / 2, F.radians(F.col(lon_b) - F.col(lon_a)) / 2
    h = F.pow(F.sin(up), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(over), 2)
    return F.round(2000 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))).cast("bigint")


def close_pairs(known: DataFrame, k: int) -> DataFrame:
    """(kind, from_lon, from_lat, key, value, metres): each place beside items that include
    the ``k`` + 1 nearest to it, its own among them, and few others.

    ``known`` has the items and their places in space.
    """
    cell = [F.floor(F.col(axis) / _cell_km(F.col("size"))).alias(f"cell_{axis}") for axis in _AXES]
    cells = [f"cell_{axis}" for axis in _AXES]
    sizes = F.explode(F.sequence(F.lit(0), F.lit(_SIZES - 1))).alias("size")
    placed = known.select("*", sizes).select("*", *cell)
    enough = placed.groupBy("kind", "size", *cells).agg(F.count("*").alias("n")).where((F.col("n") > k) | (F.col("size") == _SIZES - 1))
    places = known.select(*_PLACE, *_AXES).distinct()
    fitting = places.select("*", sizes).select("*", *cell).join(enough.drop("n"), ["kind", "size", *cells], "left_semi")
    seekers = cut_lineage(fitting.groupBy(*_PLACE, *_AXES).agg(F.min("size").alias("size")))

    used = placed.join(seekers.select("kind", "size").distinct(), ["kind", "size"], "left_semi").drop(*_AXES)
    from_place = seekers.withColumnsRenamed({"lon": "from_lon", "lat": "from_lat"})
    metres = _metres("from_lon", "from_lat", "lon", "lat").alias("metres")

    # The neighbours in a place's own cell need not be the nearest, but the nearest are no farther.
    inside = from_place.select("*", *cell).join(used, ["kind", "size", *cells])
    inside = inside.select("kind", "size", *cells, "from_lon", "from_lat", *_AXES, metres)
    by_distance = F.row_number().over(Window.partitionBy("kind", "size", *cells, "from_lon", "from_lat").orderBy("metres"))
    within = inside.withColumn("n", by_distance).where(F.col("n") <= k + 1)
    within = within.groupBy("kind", "size", *cells, "from_lon", "from_lat", *_AXES).agg(F.max("metres").alias("bound")).drop(*cells)

    # Distances are compared in whole metres, so a place half a metre farther may tie.
    edge = _cell_km(F.col("size"))
    reach = 2 * EARTH_KM * F.sin(F.least((F.col("bound") / 1000 + 0.002) / (2 * EARTH_KM), F.lit(math.pi / 2)))
    around = within.withColumn("reach", reach + 0.001)
    for axis in _AXES:
        span = F.sequence(F.floor((F.col(axis) - F.col("reach")) / edge), F.floor((F.col(axis) + F.col("reach")) / edge))
        around = around.select("*", F.explode(span).alias(f"cell_{axis}"))
    nearest_in_cell = {axis: F.greatest(F.col(f"cell_{axis}") * edge, F.least(F.col(axis), (F.col(f"cell_{axis}") + 1) * edge)) for axis in _AXES}
    near = sum(F.pow(nearest_in_cell[a] - F.col(a), 2) for a in _AXES) <= F.pow("reach", F.lit(2))
    middle = {axis: (F.col(f"cell_{axis}") + 0.5) * edge for axis in _AXES}
    from_centre = F.sqrt(sum(F.pow(middle[a] - EARTH_KM, 2) for a in _AXES))
    around = around.where(near & (F.abs(from_centre - EARTH_KM) <= edge * 3**0.5 / 2 + 0.001)).drop(*_AXES, "reach")
    met = around.join(used, ["kind", "size", *cells])
    return met.select("kind", "from_lon", "from_lat", "key", "value", "bound", metres).where("metres <= bound").drop("bound")


def nearest_neighbours(items: DataFrame, k: int) -> DataFrame:
    """(key, neighbours) for every item: the ``k`` other items of its kind nearest to it.

    ``items`` has key (unique), kind, lon, lat and value. ``neighbours`` is an array of
    (metres, key, value) in that order; it is shorter where a kind has fewer items.
    """
    # 0.0 turns a negative zero into a plain one, so that equal places group together.
    items = items.select("key", "kind", (F.col("lon") + 0.0).alias("lon"), (F.col("lat") + 0.0).alias("lat"), "value")
    by_key = F.row_number().over(Window.partitionBy(*_PLACE).orderBy("key"))
    known = items.withColumn("n", by_key).where(F.col("n") <= k + 1).drop("n")
    known = cut_lineage(known.withColumns(_in_space(F.col("lon"), F.col("lat"))))
    met = close_pairs(known, k)
    rank = F.row_number().over(Window.partitionBy("kind", "from_lon", "from_lat").orderBy("metres", "key"))
    nearest = met.withColumn("n", rank).where(F.col("n") <= k + 1)
    found = nearest.groupBy("kind", F.col("from_lon").alias("lon"), F.col("from_lat").alias("lat")).agg(
        F.sort_array(F.collect_list(F.struct("metres", "key", "value"))).alias("found")
    )
    others = F.filter("found", lambda x: x["key"] != F.col("key"))
    return items.join(found, _PLACE).select("key", F.slice(others, 1, k).alias("neighbours"))
