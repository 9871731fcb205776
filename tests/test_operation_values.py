"""Per-operation queries on four hand-built listings, against values worked out by hand."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from staylens import jobs
from staylens.plans import operations
from staylens.schema import LISTING
from tests.conftest import rows_of

# Made-up listings: missing structs, empty and null text, ties, and labels in mixed case.
LISTINGS = [
    {
        "_id": "1", "name": "b", "price": Decimal("10.25"), "room_type": "Private room",
        "cancellation_policy": "Flexible", "number_of_reviews": 5, "amenities": ["WiFi", "Breakfast"],
        "address": {"market": "Porto", "country": "PT"}, "host": {"host_id": "h1", "host_name": "Ana"},
        "availability": {"availability_365": 10}, "review_scores": {"review_scores_rating": 95},
        "summary": "Near the Sea",
    },
    {
        "_id": "2", "name": "a", "price": Decimal("600.00"), "room_type": "private ROOM",
        "cancellation_policy": "strict", "number_of_reviews": 5, "amenities": [],
        "address": {"market": "Porto", "country": " "}, "host": {"host_id": "h1"}, "summary": "Central market",
    },
    {
        "_id": "3", "cancellation_policy": "mystery", "number_of_reviews": 20, "amenities": ["Cable TV", None],
        "address": {"country": ""}, "availability": {"availability_365": 0},
        "review_scores": {"review_scores_rating": 90}, "summary": "Quiet",
    },
    {
        "_id": "4", "name": "c", "price": Decimal("20.00"), "address": {"market": "Lima", "country": "PE"},
        "host": {"host_id": "h1", "host_name": ""}, "availability": {"availability_365": 365},
    },
]

UNORDERED = [
    (operations.flatten_nested, [("1", "Porto", "Ana", 95), ("2", "Porto", None, None), ("3", None, None, 90), ("4", "Lima", "", None)]),
    (operations.alias_columns, [("1", "b", "listing"), ("2", "a", "listing"), ("3", None, "listing"), ("4", "c", "listing")]),
    (operations.filter_not_null, [("1",), ("4",)]),
    (operations.filter_non_empty, [("1", "PT"), ("2", " "), ("4", "PE")]),
    (operations.filter_compare, [("2", 5, 600.0), ("3", 20, None)]),
    (operations.filter_non_empty_array, [("1",), ("3",)]),
    (operations.group_avg, [("Porto", 305.13), (None, None), ("Lima", 20.0)]),
    (operations.collect_set, [("h1", ("Lima", "Porto"))]),
    (operations.share_of_total, [("Private room", 1, 25.0), ("private ROOM", 1, 25.0), (None, 2, 50.0)]),
    (operations.union_all, [("wifi", "1"), ("breakfast", "1")]),
    (operations.round_half_up, [("1", 10.3), ("2", 600.0), ("3", None), ("4", 20.0)]),
    (operations.percent_ratio, [("Porto", 100.0), (None, 0.0), ("Lima", 100.0)]),
    (operations.contains_text, [("1",), ("2",)]),
    (operations.array_exists, [("1", True), ("2", False), ("3", False), ("4", False)]),
    (operations.keyword_flags, [("1", True, True, False), ("3", False, False, True)]),
    (operations.label_rank_query, [("1", "Flexible", 2), ("2", "strict", 4), ("3", "mystery", None), ("4", None, None)]),
    (operations.default_missing_query, [("1", "Ana", ("WiFi", "Breakfast")), ("2", "N/A", ()), ("3", "N/A", ("Cable TV", None)), ("4", "", ())]),
]

ORDERED = [
    (operations.sort_desc, [("Porto", 2), ("Lima", 1), (None, 1)]),
    (operations.top_k, [("2", 600.0), ("4", 20.0), ("1", 10.25)]),
    (operations.top_k_multi, [("3", None, 20), ("2", "a", 5), ("1", "b", 5)]),
    (operations.sort_by_label, [("flexible", 1), ("strict", 1), ("mystery", 1), (None, 1)]),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("listings"))
    spark.createDataFrame(LISTINGS, LISTING).write.parquet(os.path.join(root, "listings.parquet"))
    return root


@pytest.mark.parametrize("query,expected", UNORDERED, ids=[c[0].__name__ for c in UNORDERED])
def test_rows(spark, folder, query, expected):
    assert sorted(rows_of(query(spark, folder)), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("query,expected", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_rows_in_order(spark, folder, query, expected):
    assert rows_of(query(spark, folder)) == expected


def test_join_of_two_datasets(spark, folder):
    joined = operations.join_two_way(spark, folder)
    assert joined.columns == ["_id", "availability", "address"]
    got = rows_of(joined.select("_id", "availability.availability_365", "address.market"))
    assert sorted(got) == [("1", 10, "Porto"), ("2", None, "Porto"), ("3", 0, None), ("4", 365, "Lima")]


def test_collection_scan_returns_every_document_whole(spark, folder):
    got = jobs.collection_scan(spark, folder)
    assert got.columns == LISTING.names
    assert sorted(rows_of(got), key=str) == sorted(rows_of(spark.createDataFrame(LISTINGS, LISTING)), key=str)
