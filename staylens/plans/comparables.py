"""What comparable listings nearby cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.text import non_empty
from staylens.operators.nearest import nearest_neighbours


def nearest_comparable_prices(listings: DataFrame, k: int = 10) -> DataFrame:
    """Each listing's price beside the median price of the ``k`` nearest listings of its
    room type, wherever market and country borders run. Listings without a price, a room
    type or valid coordinates take no part."""
    spot = F.col("address.location.coordinates")
    rows = listings.select(
        F.col("_id").alias("key"), F.col("room_type").alias("kind"), F.get(spot, F.lit(0)).alias("lon"), F.get(spot, F.lit(1)).alias("lat"), F.col("price").alias("value")
    ).where(non_empty(F.col("kind")) & F.col("value").isNotNull() & F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90))
    found = rows.join(nearest_neighbours(rows, k), "key")
    prices = F.sort_array(F.transform("neighbours", lambda x: x["value"]))
    count = F.size("neighbours")
    middle = F.get(prices, F.floor((count - 1) / 2).cast("int")) + F.get(prices, F.floor(count / 2).cast("int"))
    return found.select(
        F.col("key").alias("_id"),
        F.col("value").alias("price"),
        count.cast("bigint").alias("comparables"),
        (middle * F.lit(0.5).cast("decimal(2,1)")).cast("decimal(19,3)").alias("median_price"),
        (F.array_max(F.transform("neighbours", lambda x: x["metres"])) / 1000).alias("farthest_km"),
    )


NEAREST_COMPARABLE_PRICES_SQL = """
WITH p AS (
  SELECT _id, room_type, price, address.location.coordinates[1] AS lon, address.location.coordinates[2] AS lat FROM listings
  WHERE price IS NOT NULL AND room_type <> '' AND address.location.coordinates[1] BETWEEN -180 AND 180
    AND address.location.coordinates[2] BETWEEN -90 AND 90
), d AS (
  SELECT a._id, b._id AS other, b.price, round(12742000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))) AS metres
  FROM p a JOIN p b ON a.room_type = b.room_type AND a._id <> b._id
), n AS (
  SELECT _id, price, metres FROM d QUALIFY row_number() OVER (PARTITION BY _id ORDER BY metres, other) <= 10
), m AS (
  SELECT _id, count(*) AS comparables, list_sort(list(price)) AS prices, max(metres) / 1000 AS farthest_km FROM n GROUP BY 1
)
SELECT p._id, p.price, coalesce(comparables, 0) AS comparables,
       CAST((prices[(comparables + 1) // 2] + prices[comparables // 2 + 1]) * 0.5 AS DECIMAL(19,3)) AS median_price, farthest_km
FROM p LEFT JOIN m USING (_id)
"""
