"""Listings as a star schema: host, place and type dimensions, and facts that point at them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.numbering import numbered
from staylens.operators.split import split_facts
from staylens.plans.hosts import host_dimension

PLACE = {name: f"address.{name}" for name in ("market", "country", "country_code", "suburb", "government_area")}
TYPE = {name: name for name in ("property_type", "room_type", "bed_type", "cancellation_policy")}


def _combinations(listings: DataFrame, fields: dict[str, str], key: str) -> DataFrame:
    return numbered(listings.select(*(F.col(path).alias(name) for name, path in fields.items())).distinct(), list(fields), key)


def _with_key(rows: DataFrame, dimension: DataFrame, fields: Sequence[str], key: str) -> DataFrame:
    """``rows`` with ``key`` in place of the values ``fields``; null equals null."""
    keys = dimension.select(key, *(F.col(name).alias(f"__{name}") for name in fields))
    same = reduce(Column.__and__, (F.col(name).eqNullSafe(F.col(f"__{name}")) for name in fields))
    return rows.join(keys, same, "left").drop(*fields, *(f"__{name}" for name in fields))


def write_star_schema(listings: DataFrame, root: str) -> DataFrame:
    """Write the tables hosts, places, types and facts under ``root``; a row for each with its
    records and how many facts point at it.

    A dimension's keys are the places of its rows in order, so equal listings give equal
    keys. Facts without a host have no host key. Fails if a key has no dimension row.
    """
    spark = listings.sparkSession
    dimensions = {
        "hosts": (numbered(host_dimension(listings), ["host_id"], "host_key"), "host_key"),
        "places": (_combinations(listings, PLACE, "place_key"), "place_key"),
        "types": (_combinations(listings, TYPE, "type_key"), "type_key"),
    }
    stored = {}
    for name, (table, _) in dimensions.items():
        table.write.parquet(f"{root}/{name}")
        stored[name] = spark.read.parquet(f"{root}/{name}")

    named = {name: F.col(path) for name, path in (PLACE | TYPE | {"host_id": "host.host_id"}).items()}
    fields = [c for c in split_facts(listings).columns if c != "reviews"]
    rows = listings.select(*fields, *(c.alias(name) for name, c in named.items()))
    rows = _with_key(rows, stored["hosts"], ["host_id"], "host_key")
    rows = _with_key(rows, stored["places"], list(PLACE), "place_key")
    _with_key(rows, stored["types"], list(TYPE), "type_key").write.parquet(f"{root}/facts")
    facts = spark.read.parquet(f"{root}/facts")

    for name, (_, key) in dimensions.items():
        lost = facts.where(F.col(key).isNotNull()).join(stored[name], key, "left_anti").first()
        if lost is not None:
            raise ValueError(f"listing {lost['_id']} points at no row of {name}")
    linked = facts.agg(F.count("*").alias("facts"), *(F.count(key).alias(name) for name, (_, key) in dimensions.items()))
    linked = linked.unpivot([], [*dimensions, "facts"], "table_name", "linked")
    sizes = [t.agg(F.lit(name).alias("table_name"), F.count("*").alias("records")) for name, t in (stored | {"facts": facts}).items()]
    return reduce(DataFrame.unionByName, sizes).join(linked, "table_name")


STAR_SCHEMA_SQL = """
SELECT 'hosts' AS table_name, count(DISTINCT host.host_id) AS records, count(host.host_id) AS linked FROM listings
UNION ALL SELECT 'places', (SELECT count(*) FROM (SELECT DISTINCT address.market, address.country, address.country_code, address.suburb, address.government_area FROM listings)), count(*) FROM listings
UNION ALL SELECT 'types', (SELECT count(*) FROM (SELECT DISTINCT property_type, room_type, bed_type, cancellation_policy FROM listings)), count(*) FROM listings
UNION ALL SELECT 'facts', count(*), count(*) FROM listings
"""
