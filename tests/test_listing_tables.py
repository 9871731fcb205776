"""Star schema, labels in one spelling, and what guests write and do."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staylens.operators.numbering import numbered
from staylens.plans import guest_reviews, hosts, offers, star_schema
from staylens.sources.tables import listings as read_listings
from tests.conftest import assert_same_rows, duck_rows, rows_of, tables_dir

REPORTS = [
    (guest_reviews.market_distinctive_words, guest_reviews.MARKET_DISTINCTIVE_WORDS_SQL),
    (guest_reviews.guest_market_flows, guest_reviews.GUEST_MARKET_FLOWS_SQL),
    (offers.best_offers_by_market, offers.BEST_OFFERS_BY_MARKET_SQL),
    (offers.amenity_price_premium, offers.AMENITY_PRICE_PREMIUM_SQL),
    (offers.listing_text_search, offers.LISTING_TEXT_SEARCH_SQL),
]
SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


@SCALES
@pytest.mark.parametrize("report, sql", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_reports_match_sql(spark, report, sql, scale):
    assert_same_rows(rows_of(report(read_listings(spark, tables_dir(scale)))), duck_rows(sql, tables_dir(scale), ["listings"]))


@SCALES
def test_star_schema_gives_each_listing_its_own_values(spark, tmp_path, scale):
    listings = read_listings(spark, tables_dir(scale))
    got = star_schema.write_star_schema(listings, f"{tmp_path}/a")
    assert_same_rows(rows_of(got), duck_rows(star_schema.STAR_SCHEMA_SQL, tables_dir(scale), ["listings"]))
    star_schema.write_star_schema(listings.repartition(7), f"{tmp_path}/b")
    first, second = ({n: spark.read.parquet(f"{tmp_path}/{run}/{n}") for n in ("hosts", "places", "types", "facts")} for run in "ab")
    for name in first:
        assert first[name].exceptAll(second[name]).isEmpty()
    fields = star_schema.PLACE | star_schema.TYPE
    joined = first["facts"].join(first["places"], "place_key").join(first["types"], "type_key").select("_id", *fields)
    own = listings.select("_id", *(F.col(path).alias(name) for name, path in fields.items()))
    assert joined.count() == own.count() and joined.exceptAll(own).isEmpty()
    assert_same_rows(rows_of(first["hosts"].drop("host_key")), rows_of(hosts.host_dimension(listings)))


def test_numbers_have_no_gaps(spark):
    rows = spark.range(5000).select((F.col("id") * 7 % 5000).alias("n"), F.lit("x").alias("__size")).repartition(20)
    assert numbered(rows, ["n"], "place").where("place <> n + 1").isEmpty()
