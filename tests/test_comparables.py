"""Nearest neighbours and comparable prices against comparisons of every pair."""

from __future__ import annotations

import math
import random

import pytest

from staylens.operators import nearest
from staylens.operators.nearest import nearest_neighbours
from staylens.plans.comparables import NEAREST_COMPARABLE_PRICES_SQL, nearest_comparable_prices
from staylens.sources.tables import listings as read_listings
from tests.conftest import assert_same_rows, duck_rows, rows_of, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_comparable_prices_match_sql(spark, scale):
    got = nearest_comparable_prices(read_listings(spark, tables_dir(scale)))
    assert got.schema.simpleString() == "struct<_id:string,price:decimal(18,2),comparables:bigint,median_price:decimal(19,3),farthest_km:double>"
    assert_same_rows(rows_of(got), duck_rows(NEAREST_COMPARABLE_PRICES_SQL, tables_dir(scale), ["listings"]))


def metres(a: tuple, b: tuple) -> int:
    (lon, lat), (to_lon, to_lat) = (map(math.radians, p) for p in (a, b))
    h = math.sin((to_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(to_lat) * math.sin((to_lon - lon) / 2) ** 2
    return round(2 * 6371000 * math.asin(min(1, math.sqrt(h))))


def test_neighbours_across_the_meridian_at_the_poles_and_in_crowds(spark):
    source = random.Random(1)
    places = [(source.uniform(-180, 180), math.degrees(math.asin(source.uniform(-1, 1)))) for _ in range(60)]
    places += [(source.choice([-1, 1]) * source.uniform(179.9, 180), source.uniform(-1, 1)) for _ in range(40)]
    places += [(source.uniform(-180, 180), source.choice([-1, 1]) * source.uniform(89.99, 90)) for _ in range(40)]
    places += [(2.35 + source.gauss(0, 0.01), 48.85 + source.gauss(0, 0.01)) for _ in range(150)]
    places += [(10.0, 50.0)] * 60 + [(0.0, 0.0), (-0.0, -0.0), (180.0, 0.0), (-180.0, 0.0), (0.0, 90.0), (50.0, 90.0)]
    items = [(f"{i:04}", "ab"[i % 7 == 0], *place, i) for i, place in enumerate(places)] + [("x", "alone", 1.0, 1.0, 0)]
    got = {r["key"]: [tuple(n) for n in r.neighbours] for r in nearest_neighbours(spark.createDataFrame(items, "key string, kind string, lon double, lat double, value int"), 4).collect()}
    for key, kind, lon, lat, _ in items:
        others = sorted((metres((lon, lat), o[2:4]), o[0], o[4]) for o in items if o[1] == kind and o[0] != key)
        assert got[key] == others[:4]


def test_few_pairs_are_ranked_for_each_place(spark, monkeypatch):
    source, counted = random.Random(3), []
    pairs = nearest.close_pairs
    monkeypatch.setattr(nearest, "close_pairs", lambda known, k: counted.append(pairs(known, k)) or counted[0])
    items = [(str(i), "a", source.uniform(0, 1), source.uniform(0, 1), i) for i in range(2000)]
    nearest_neighbours(spark.createDataFrame(items, "key string, kind string, lon double, lat double, value int"), 10)
    assert 11 * len(items) <= counted[0].count() < 50 * len(items)
