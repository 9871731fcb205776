"""The six listing reports against their DuckDB SQL and hand-built cases."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from staylens.plans import reports
from staylens.schema import LISTING
from staylens.sources.tables import listings as read_listings
from tests.conftest import assert_same_rows, duck_rows, rows_of

CASES = [
    ("price_by_type_country", reports.PRICE_BY_TYPE_COUNTRY_SQL),
    ("availability_by_market", reports.AVAILABILITY_BY_MARKET_SQL),
    ("most_reviewed_listings", reports.MOST_REVIEWED_LISTINGS_SQL),
    ("flexible_policy_share", reports.FLEXIBLE_POLICY_SHARE_SQL),
    ("superhost_portfolios", reports.SUPERHOST_PORTFOLIOS_SQL),
    ("amenity_coverage", reports.AMENITY_COVERAGE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES)
def test_report_matches_sql(spark, name, sql, scale):
    from tests.conftest import tables_dir

    tdir = tables_dir(scale)
    got = rows_of(reports.REPORTS[name](read_listings(spark, tdir)))
    want = duck_rows(sql, tdir, ["listings"])
    assert_same_rows(got, want, ordered=True)


def _listing(**kw):
    base = {f.name: None for f in LISTING.fields}
    base.update(kw)
    return Row(**base)


def _frame(spark, rows):
    return spark.createDataFrame([_listing(**r) for r in rows], LISTING)


def test_price_average_rounds_half_up_and_keeps_minimum(spark):
    from decimal import Decimal as D

    addr = {"street": None, "suburb": None, "government_area": None, "market": None,
            "country": "C", "country_code": None, "location": None}
    rows = [
        {"_id": str(i), "property_type": "A", "address": addr, "price": p}
        for i, p in enumerate([D("1.00"), D("1.00"), D("1.01"), D("1.01"), None])
    ] + [{"_id": f"b{i}", "property_type": "B", "address": addr, "price": D("5.00")} for i in range(2)]
    got = rows_of(reports.price_by_type_country(_frame(spark, rows)))
    assert got == [("A", "C", 4, 1.01)]


def test_flexible_share_denominator_taken_before_limit(spark):
    def addr(m):
        return {"street": None, "suburb": None, "government_area": None, "market": m,
                "country": None, "country_code": None, "location": None}

    rows = []
    for m, n in (("A", 5), ("B", 3), ("C", 2)):
        rows += [{"_id": f"{m}{i}", "address": addr(m), "cancellation_policy": "Flexible"} for i in range(n)]
    df = _frame(spark, rows)
    assert rows_of(reports.flexible_policy_share(df)) == [("A", 5, 62.5), ("B", 3, 37.5)]
    assert rows_of(reports.flexible_policy_share(df, limit=1)) == [("A", 5, 62.5)]


def test_amenity_coverage_counts_and_empty_input(spark):
    rows = [
        {"_id": "1", "amenities": ["Wifi", "Breakfast", "TV"]},
        {"_id": "2", "amenities": ["Internet"]},
        {"_id": "3", "amenities": ["Ethernet cable"]},
        {"_id": "4", "amenities": ["Kitchen", None]},
        {"_id": "5", "amenities": []},
        {"_id": "6", "amenities": None},
    ]
    got = rows_of(reports.amenity_coverage(_frame(spark, rows)))
    assert got == [("all_three", 1), ("wifi", 2), ("breakfast", 1), ("cable_tv", 2)]
    empty = spark.createDataFrame([], LISTING)
    assert rows_of(reports.amenity_coverage(empty)) == [
        ("all_three", 0), ("wifi", 0), ("breakfast", 0), ("cable_tv", 0)]


def test_superhost_namesakes_merge_and_empty_market_counts(spark):
    def row(i, name, declared, market):
        host = {f: None for f in ["host_id", "host_url", "host_name", "host_location", "host_response_time",
                                  "host_is_superhost", "host_has_profile_pic", "host_identity_verified",
                                  "host_listings_count", "host_total_listings_count", "host_verifications"]}
        host.update(host_name=name, host_is_superhost=True, host_listings_count=declared, host_id=str(i))
        addr = {"street": None, "suburb": None, "government_area": None, "market": market,
                "country": None, "country_code": None, "location": None}
        return {"_id": str(i), "host": host, "address": addr}

    rows = [row(1, "Sam", 4, "X"), row(2, "Sam", 4, "Y"), row(3, "Sam", 4, ""), row(4, "Sam", 4, None),
            row(5, "Ann", 3, "X")]
    got = rows_of(reports.superhost_portfolios(_frame(spark, rows)))
    assert got == [("Sam", 4, 3, ("", "X", "Y"), True)]


def _addr(market=None, country=None):
    return {"street": None, "suburb": None, "government_area": None, "market": market, "country": country,
            "country_code": None, "location": None}


def _avail(v):
    return {"availability_30": None, "availability_60": None, "availability_90": None, "availability_365": v}


def test_availability_minimum_counts_only_reported_values(spark):
    rows = [{"_id": f"a{i}", "address": _addr("A"), "availability": _avail(v)} for i, v in enumerate([0, 0, 0, 0, 1])]
    rows += [{"_id": f"b{i}", "address": _addr("B"), "availability": _avail(v)} for i, v in enumerate([5, 5, 5, 5, None])]
    rows += [{"_id": "c", "address": _addr("B"), "availability": None}]
    assert rows_of(reports.availability_by_market(_frame(spark, rows))) == [("A", 5, 0.2)]


def test_most_reviewed_keeps_null_market_and_price(spark):
    def scores(r):
        return {"review_scores_accuracy": None, "review_scores_cleanliness": None, "review_scores_checkin": None,
                "review_scores_communication": None, "review_scores_location": None, "review_scores_value": None,
                "review_scores_rating": r}

    rows = [
        {"_id": "1", "name": "x", "review_scores": scores(80), "number_of_reviews": 9, "address": _addr("M")},
        {"_id": "2", "name": None, "review_scores": scores(81), "number_of_reviews": 3, "address": None},
    ]
    assert rows_of(reports.most_reviewed_listings(_frame(spark, rows))) == [("2", None, None, 3, 81, None)]


def test_empty_property_type_is_left_out(spark):
    from decimal import Decimal as D

    rows = [{"_id": str(i), "property_type": "", "address": _addr(country="C"), "price": D("3.00")} for i in range(3)]
    assert rows_of(reports.price_by_type_country(_frame(spark, rows))) == []
