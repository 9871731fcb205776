"""Physical plans: pruned scans, pushed filters, top-k without a full sort, one
scan per report, partial limits before shuffles, and no Python evaluation."""

from __future__ import annotations

import re

import pytest

from staylens.plans import amenity_reports, hosts, markets, quality, reports, review_reports
from staylens.sources.tables import listings
from tests.conftest import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


LISTING_QUERIES = [
    *reports.REPORTS.values(),
    markets.market_summary, markets.price_by_market_room_type, markets.policy_mix_by_market,
    markets.keyword_listings_by_market, markets.approx_market_cardinalities, markets.listing_geo_grid,
    markets.top_reviewed_per_market, markets.approx_price_quantiles_by_market,
    hosts.host_attribute_conflicts, hosts.host_dimension, hosts.host_namesake_groups, hosts.host_portfolios_by_id,
    amenity_reports.amenity_coverage_by_market, review_reports.review_activity_by_month,
    review_reports.top_reviewers, review_reports.review_count_mismatch, quality.catalog_text_hazards,
    quality.stay_limit_profile,
]


@pytest.fixture(scope="module")
def table(spark):
    return listings(spark, tables_dir("sf0.01"))


@pytest.mark.parametrize("fn", LISTING_QUERIES, ids=[f.__name__ for f in LISTING_QUERIES])
def test_no_python_evaluation_and_codegen(table, fn):
    plan = _plan(fn(table))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    df = fn(table)
    df.collect()
    # After execution the adaptive plan is final; operators compiled by
    # whole-stage code generation carry a "*(stage)" marker.
    assert re.search(r"\*\(\d+\)", _plan(df))


def _read_schema(df) -> list[str]:
    return re.findall(r"ReadSchema: (struct<.*>)", _formatted(df))


def test_price_report_reads_only_its_leaves(table):
    schemas = _read_schema(reports.price_by_type_country(table))
    assert schemas == ["struct<property_type:string,price:decimal(18,2),address:struct<country:string>>"]


def test_market_filters_reach_the_scan(table):
    text = _formatted(reports.availability_by_market(table))
    assert "PushedFilters: [IsNotNull(address.market), Not(EqualTo(address.market,))" in text
    assert "reviews" not in _read_schema(reports.availability_by_market(table))[0]


@pytest.mark.parametrize("name", ["price_by_type_country", "most_reviewed_listings", "flexible_policy_share",
                                  "superhost_portfolios"])
def test_limits_plan_as_top_k(table, name):
    assert "TakeOrderedAndProject" in _plan(reports.REPORTS[name](table))


def test_amenity_report_scans_once(table):
    details = re.findall(r"^\(\d+\) Scan parquet", _formatted(reports.amenity_coverage(table)), re.M)
    assert len(details) == 1


def test_top_k_per_market_limits_before_the_shuffle(table):
    text = _formatted(markets.top_reviewed_per_market(table))
    first_limit = text.index("WindowGroupLimit")
    first_exchange = text.index("Exchange")
    assert first_limit < first_exchange


PARTIAL = [
    hosts.host_portfolios_by_id, hosts.host_dimension, hosts.host_attribute_conflicts,
    reports.superhost_portfolios, markets.market_summary, markets.approx_market_cardinalities,
    review_reports.top_reviewers,
]


@pytest.mark.parametrize("fn", PARTIAL, ids=[f.__name__ for f in PARTIAL])
def test_group_work_merges_map_side(table, fn):
    text = _formatted(fn(table))
    details = text[text.index("\n\n"):]
    first_exchange = re.search(r"^\(\d+\) Exchange", details, re.M).start()
    assert details.index("partial_") < first_exchange


@pytest.mark.parametrize("fn", [review_reports.review_count_mismatch, review_reports.top_reviewers, review_reports.review_activity_by_month])
def test_review_counts_do_not_read_review_text(table, fn):
    plan = _formatted(fn(table))
    assert "ReadSchema" in plan and "comments" not in plan
