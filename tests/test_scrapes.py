"""Capture jobs against DuckDB SQL, and the merge's laws."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from staylens.plans import scrapes
from staylens.sources.tables import listing_scrapes, listings
from tests.conftest import assert_same_rows, duck_rows, rows_of, tables_dir

TWO = ["listings", "listing_scrapes"]


def _upsert(l, s):
    cols = ["_id"] + scrapes.FACT_COLUMNS + ["source", "scrape_id"]
    return scrapes.upserted_facts(l, s).select(*cols)


CASES = [
    (lambda l, s: scrapes.price_change_events(s), scrapes.PRICE_CHANGE_EVENTS_SQL),
    (scrapes.daily_price_by_market, scrapes.DAILY_PRICE_BY_MARKET_SQL),
    (scrapes.scrape_orphans, scrapes.SCRAPE_ORPHANS_SQL),
    (scrapes.scrape_quality_audit, scrapes.SCRAPE_QUALITY_AUDIT_SQL),
    (scrapes.listing_freshness, scrapes.LISTING_FRESHNESS_SQL),
    (_upsert, scrapes.FACTS_SCRAPE_UPSERT_SQL),
    (scrapes.price_by_type_country_current, scrapes.PRICE_BY_TYPE_COUNTRY_CURRENT_SQL),
    (lambda l, s: scrapes.capture_price_volatility(s), scrapes.CAPTURE_PRICE_VOLATILITY_SQL),
    (scrapes.market_monthly_price_index, scrapes.MARKET_MONTHLY_PRICE_INDEX_SQL),
]
IDS = ["price_change_events", "daily_price_by_market", "scrape_orphans", "scrape_quality_audit",
       "listing_freshness", "facts_scrape_upsert", "price_by_type_country_current", "capture_price_volatility",
       "market_monthly_price_index"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_capture_jobs_match_sql(spark, fn, sql, scale):
    tdir = tables_dir(scale)
    got = rows_of(fn(listings(spark, tdir), listing_scrapes(spark, tdir)))
    assert_same_rows(got, duck_rows(sql, tdir, TWO))


def test_merge_is_idempotent_and_order_free(spark, sf001):
    l, s = listings(spark, sf001), listing_scrapes(spark, sf001)
    once = scrapes.upserted_facts(l, s)
    again = scrapes.merge_versions(once, scrapes.capture_versions(s))
    a, b = s.randomSplit([0.5, 0.5], seed=7)
    halves = scrapes.merge_versions(
        scrapes.merge_versions(scrapes.collection_versions(l), scrapes.capture_versions(b)),
        scrapes.capture_versions(a),
    )
    base = sorted(rows_of(once))
    assert sorted(rows_of(again)) == base
    assert sorted(rows_of(halves)) == base


def test_volatility_spread_on_fractional_prices(spark):
    from decimal import Decimal as D

    from staylens.schema import SCRAPE

    # Made-up captures of one listing: 17.50 -> 17.50 -> null -> 20.13.
    rows = [(1, "a", 1, D("17.50")), (2, "a", 2, D("17.50")), (3, "a", 3, None), (4, "a", 4, D("20.13"))]
    df = spark.createDataFrame(
        [(sid, k, __import__("datetime").datetime(2020, 1, day), __import__("datetime").datetime(2020, 1, day),
          None, None, None, p, None, None, None) for sid, k, day, p in rows], SCRAPE)
    got = rows_of(scrapes.capture_price_volatility(df))
    assert got == [("a", 4, 3, 2, 2, 17.5, 20.13, 15.03)]


def test_price_changes_when_one_listing_has_every_capture(spark, sf001):
    s = listing_scrapes(spark, sf001).withColumn("_id", F.lit("hot"))
    rows = s.select("last_scraped", "received_at", "scrape_id", "price").distinct().collect()
    rows.sort(key=lambda r: (r[0] is not None, r[0], r[1], r[2]))
    expected = {b["scrape_id"]: (a["price"], b["price"]) for a, b in zip(rows, rows[1:]) if a["price"] != b["price"]}
    got = {r["scrape_id"]: (r["old_price"], r["new_price"]) for r in scrapes.price_change_events(s).collect()}
    assert got == expected
    assert scrapes.capture_price_volatility(s).first()["changes"] == len(expected)


def test_audit_tells_conflicting_copies_from_repeats(spark):
    """Made-up captures; those of id 2 differ only in which of two fields is null."""
    when = datetime(2024, 5, 1)
    rows = [(1, "a", when, when, 3, None), (1, "a", when, when, 3, None), (2, "a", when, when, 3, None), (2, "a", when, when, None, 3),
            (3, "b", when, when + timedelta(hours=25), None, None), (4, "c", None, when, 1, 1)]
    captures = spark.createDataFrame(rows, "scrape_id long, _id string, last_scraped timestamp, received_at timestamp, accommodates long, number_of_reviews long")
    known = spark.createDataFrame([("a",), ("c",)], "_id string")
    assert tuple(scrapes.scrape_quality_audit(known, captures).first()) == (6, 4, 2, 1, 1, 1, 1)
    assert tuple(scrapes.scrape_quality_audit(known, captures.limit(0)).first()) == (0,) * 7
