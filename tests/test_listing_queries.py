"""Listing-level market, host, amenity, review and quality queries against DuckDB SQL."""

from __future__ import annotations

import math

import pytest

from staylens.plans import amenity_reports, hosts, markets, quality, review_reports
from staylens.sources.tables import listings as read_listings
from tests.conftest import assert_same_rows, duck_rows, rows_of, tables_dir

CASES = [
    (markets.market_summary, markets.MARKET_SUMMARY_SQL),
    (markets.price_by_market_room_type, markets.PRICE_BY_MARKET_ROOM_TYPE_SQL),
    (markets.policy_mix_by_market, markets.POLICY_MIX_BY_MARKET_SQL),
    (markets.keyword_listings_by_market, markets.KEYWORD_LISTINGS_BY_MARKET_SQL),
    (markets.price_outliers_by_market, markets.PRICE_OUTLIERS_BY_MARKET_SQL),
    (markets.top_reviewed_per_market, markets.TOP_REVIEWED_PER_MARKET_SQL),
    (markets.listing_geo_grid, markets.LISTING_GEO_GRID_SQL),
    (markets.market_components_by_shared_hosts, markets.MARKET_COMPONENTS_BY_SHARED_HOSTS_SQL),
    (hosts.host_attribute_conflicts, hosts.HOST_ATTRIBUTE_CONFLICTS_SQL),
    (hosts.host_dimension, hosts.HOST_DIMENSION_SQL),
    (hosts.host_namesake_groups, hosts.HOST_NAMESAKE_GROUPS_SQL),
    (hosts.host_portfolios_by_id, hosts.HOST_PORTFOLIOS_BY_ID_SQL),
    (hosts.host_market_concentration, hosts.HOST_MARKET_CONCENTRATION_SQL),
    (amenity_reports.amenity_label_variants, amenity_reports.AMENITY_LABEL_VARIANTS_SQL),
    (amenity_reports.amenity_frequency, amenity_reports.AMENITY_FREQUENCY_SQL),
    (amenity_reports.amenity_coverage_by_market, amenity_reports.AMENITY_COVERAGE_BY_MARKET_SQL),
    (amenity_reports.amenity_pairs, amenity_reports.AMENITY_PAIRS_SQL),
    (review_reports.flatten_reviews, review_reports.REVIEWS_FLATTEN_SQL),
    (review_reports.review_activity_by_month, review_reports.REVIEW_ACTIVITY_BY_MONTH_SQL),
    (review_reports.top_reviewers, review_reports.TOP_REVIEWERS_SQL),
    (review_reports.review_count_mismatch, review_reports.REVIEW_COUNT_MISMATCH_SQL),
    (quality.catalog_text_hazards, quality.CATALOG_TEXT_HAZARDS_SQL),
    (quality.stay_limit_profile, quality.STAY_LIMIT_PROFILE_SQL),
    (quality.dimension_preview, quality.DIMENSION_PREVIEW_SQL),
    (quality.listing_flat_view, quality.LISTING_FLAT_VIEW_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, fn, sql, scale):
    tdir = tables_dir(scale)
    got = rows_of(fn(read_listings(spark, tdir)))
    want = duck_rows(sql, tdir, ["listings"])
    assert_same_rows(got, want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_field_completeness_counts(spark, scale):
    tdir = tables_dir(scale)
    df = read_listings(spark, tdir)
    got = {r[0]: r[1:] for r in rows_of(quality.listing_field_completeness(df))}
    assert len(got) == len(df.columns) == 39
    n = df.count()
    for field in ("name", "amenities", "price", "host"):
        assert got[field][0] == n
        assert got[field][1] == df.where(df[field].isNull()).count()
    assert got["amenities"][2] == duck_rows(
        "SELECT count(*) FROM listings WHERE len(amenities) = 0", tdir, ["listings"])[0][0]
    assert got["price"][2] == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_cardinalities_within_bound(spark, scale):
    tdir = tables_dir(scale)
    got = {r[0]: r[1:] for r in rows_of(markets.approx_market_cardinalities(read_listings(spark, tdir)))}
    exact = duck_rows(
        """SELECT address.market, count(*), count(DISTINCT host.host_id),
                  (SELECT count(DISTINCT r.reviewer_id) FROM (SELECT unnest(l2.reviews) AS r FROM listings l2
                   WHERE l2.address.market = l.address.market))
           FROM listings l WHERE address.market IS NOT NULL AND address.market <> '' GROUP BY 1""",
        tdir, ["listings"])
    assert set(got) == {r[0] for r in exact}
    for market, listings, hosts_exact, reviewers_exact in exact:
        n, hosts_est, reviewers_est = got[market]
        assert n == listings
        for est, true in ((hosts_est, hosts_exact), (reviewers_est, reviewers_exact)):
            assert abs(est - true) <= 0.05 * true


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_rank_bound(spark, scale):
    tdir = tables_dir(scale)
    got = rows_of(markets.approx_price_quantiles_by_market(read_listings(spark, tdir)))
    prices = {}
    for m, p in duck_rows(
        "SELECT address.market, price FROM listings WHERE address.market <> '' AND price IS NOT NULL",
        tdir, ["listings"]):
        prices.setdefault(m, []).append(p)
    assert {r[0] for r in got} == set(prices)
    for market, priced, p50, p90 in got:
        values = prices[market]
        assert priced == len(values)
        for q, v in ((0.5, p50), (0.9, p90)):
            assert v in values
            lo, hi = (q - 0.01) * priced, (q + 0.01) * priced + 1

            def at_or_below(x):
                return sum(1 for y in values if y <= x)

            meeting = {x for x in values if lo <= at_or_below(x) <= hi}
            if meeting:
                assert v in meeting
            else:
                # A block of tied prices straddles the bound: the value holding
                # rank ceil(q * n) is returned.
                rank = max(1, math.ceil(q * priced))
                assert sorted(values)[rank - 1] == v


def test_components_on_a_built_graph(spark):
    from staylens.operators.components import connected_components

    # Markets A-B-C chained through hosts 1 and 2, D alone, E-F through host 3.
    edges = spark.createDataFrame(
        [("1", "A"), ("1", "B"), ("2", "B"), ("2", "C"), ("4", "D"), ("3", "F"), ("3", "E"), ("3", "E"),
         (None, "G")],
        "host string, market string",
    )
    got = dict(rows_of(connected_components(edges, "host", "market")))
    assert got == {"A": "A", "B": "A", "C": "A", "D": "D", "E": "E", "F": "E"}


def test_a_long_chain_needs_few_rounds(spark, monkeypatch):
    import random

    from staylens.operators import components

    cuts = []
    monkeypatch.setattr(components, "cut_lineage", lambda table: cuts.append(1) or table.checkpoint())
    names = list(range(5001))
    random.Random(3).shuffle(names)
    chain = [(i, names[i + j], 0) for i in range(5000) for j in (0, 1)]
    labels = components.connected_components(spark.createDataFrame(chain, "m long, label long, item int"), "m", "label")
    assert labels.groupBy("component").count().collect() == [(0, 5001)]
    assert len(cuts) <= 2 * 20


def test_flat_view_from_stored_datasets_equals_projection(spark, sf001):
    from staylens.operators.split import split

    df = read_listings(spark, sf001)
    parts = split(df)
    joined = quality.flat_view_of(parts["catalog"], parts["facts"], parts["dimensions"])
    assert sorted(rows_of(joined), key=str) == sorted(rows_of(quality.listing_flat_view(df)), key=str)
