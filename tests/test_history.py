"""Versions of listing facts over time."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from staylens.plans import history, scrapes
from staylens.sources.published import read_published
from staylens.sources.tables import listing_scrapes
from staylens.sources.tables import listings as read_listings
from tests.conftest import assert_same_rows, duck_rows, rows_of, tables_dir

TABLES = ["listings", "listing_scrapes"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_matches_sql_and_ends_in_the_current_facts(spark, tmp_path, scale):
    listings, captures = read_listings(spark, tables_dir(scale)), listing_scrapes(spark, tables_dir(scale))
    got = history.publish_history(listings, captures, str(tmp_path))
    assert_same_rows(rows_of(got), duck_rows(history.FACTS_VERSION_HISTORY_SQL, tables_dir(scale), TABLES))
    current = scrapes.upserted_facts(listings, captures).select("_id", *history.VALUES)
    assert_same_rows(rows_of(got.where("valid_to is null").select("_id", *history.VALUES)), rows_of(current))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_month_end_levels_match_sql(spark, scale):
    got = history.market_levels_by_month_end(read_listings(spark, tables_dir(scale)), listing_scrapes(spark, tables_dir(scale)))
    assert_same_rows(rows_of(got), duck_rows(history.MARKET_LEVELS_BY_MONTH_END_SQL, tables_dir(scale), TABLES))


def test_batches_in_any_order_give_one_history(spark):
    source, start = random.Random(2), dt.datetime(2020, 1, 1)
    fields = "_id string, last_scraped timestamp, price decimal(18,2), cleaning_fee decimal(18,2), accommodates long, number_of_reviews long, availability_365 long, rating long, source string, received_at timestamp, scrape_id long"
    rows = [
        (source.choice("ab"), source.choice([None, *(start + dt.timedelta(days=9 * d) for d in range(12))]), None, None, source.choice([1, 1, 2, None]), 3, None, 90, "capture", start + dt.timedelta(days=i // 3), i)
        for i in range(80)
    ]
    want = rows_of(history.version_periods(history.merge_fact_versions(spark.createDataFrame(rows, fields), spark.createDataFrame([], fields))))
    source.shuffle(rows)
    stored = spark.createDataFrame([], fields)
    for batch in (rows[:30], rows[20:50], rows[50:], rows[:10]):
        stored = history.merge_fact_versions(stored, spark.createDataFrame(batch, fields))
    assert_same_rows(rows_of(history.version_periods(stored)), want)
    assert len(want) < 26


def test_a_broken_history_stays_out(spark, tmp_path):
    good = spark.createDataFrame([("a", 1, None)], "_id string, valid_from long, valid_to long")
    history.publish(good, str(tmp_path), history.audit_periods)
    for bad in (good.union(good), good.withColumn("valid_to", F.lit(3))):
        with pytest.raises(ValueError, match="listing a"):
            history.publish(bad, str(tmp_path), history.audit_periods)
    assert rows_of(read_published(spark, str(tmp_path))) == [("a", 1, None)]
