"""Hand-built rows for edge cases of the listing reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Row

from staylens.plans import amenity_reports, hosts, markets, quality
from staylens.schema import LISTING
from tests.conftest import rows_of


def _frame(spark, rows):
    out = []
    for r in rows:
        base = {f.name: None for f in LISTING.fields}
        base.update(r)
        out.append(Row(**base))
    return spark.createDataFrame(out, LISTING)


def _addr(market=None, coords=None):
    loc = None if coords is None else {"type": "Point", "coordinates": coords, "is_location_exact": True}
    return {"street": None, "suburb": None, "government_area": None, "market": market, "country": None,
            "country_code": None, "location": loc}


def _host(host_id, name):
    h = {f: None for f in ["host_id", "host_url", "host_name", "host_location", "host_response_time",
                           "host_is_superhost", "host_has_profile_pic", "host_identity_verified",
                           "host_listings_count", "host_total_listings_count", "host_verifications"]}
    h.update(host_id=host_id, host_name=name)
    return h


def test_keywords_match_percent_and_underscore_literally(spark):
    df = _frame(spark, [
        {"_id": "1", "address": _addr("M"), "description": "100% quiet_zone"},
        {"_id": "2", "address": _addr("M"), "description": "quietXzone 100"},
        {"_id": "3", "address": _addr("M"), "description": None},
    ])
    got = rows_of(markets.keyword_listings_by_market(df, ["100%", "quiet_zone", "beach"]))
    assert sorted(got) == [("M", "100%", 1, 2), ("M", "beach", 0, 2), ("M", "quiet_zone", 1, 2)]


def test_stay_limits_as_text(spark):
    values = ["3", " 3", "3 ", "1 week", "+3", "-2", "", None, "99999999999999999999", "007"]
    df = _frame(spark, [{"_id": str(i), "minimum_nights": v} for i, v in enumerate(values)])
    got = {r[0]: (r[1], r[2]) for r in rows_of(quality.stay_limit_profile(df))}
    assert got == {"3": (3, 1), " 3": (3, 1), "3 ": (3, 1), "1 week": (None, 1), "+3": (None, 1), "-2": (None, 1),
                   "": (None, 1), None: (None, 1), "99999999999999999999": (None, 1), "007": (7, 1)}


def test_geo_cells_floor_negative_coordinates(spark):
    df = _frame(spark, [
        {"_id": "1", "address": _addr("M", [-8.6, 41.1]), "price": Decimal("10.00")},
        {"_id": "2", "address": _addr("M", [-8.0, 41.9]), "price": None},
        {"_id": "3", "address": _addr("M", [-0.5, -0.5]), "price": Decimal("1.005")},
        {"_id": "4", "address": _addr("M", [1.0])},
        {"_id": "5", "address": _addr("M", [None, 2.0])},
    ])
    got = sorted(rows_of(markets.listing_geo_grid(df)))
    assert got == [(-9, 41, 1, 1, 10.0), (-8, 41, 1, 0, None), (-1, -1, 1, 1, 1.01)]


def test_amenity_labels_count_once_per_listing_and_keep_the_empty_label(spark):
    df = _frame(spark, [
        {"_id": "1", "amenities": ["Wifi", "Wifi", "", None]},
        {"_id": "2", "amenities": ["wifi"]},
        {"_id": "3", "amenities": []},
        {"_id": "4", "amenities": None},
    ])
    got = sorted(rows_of(amenity_reports.amenity_frequency(df)))
    assert got == [("", 1, 50.0), ("Wifi", 1, 50.0), ("wifi", 1, 50.0)]


def test_namesakes_compare_names_exactly(spark):
    df = _frame(spark, [
        {"_id": "1", "host": _host("a", "Yara")},
        {"_id": "2", "host": _host("b", "Yara")},
        {"_id": "3", "host": _host("c", " Yara")},
        {"_id": "4", "host": _host("d", "")},
        {"_id": "5", "host": _host("e", "")},
        {"_id": "6", "host": _host(None, "Yara")},
    ])
    got = sorted(rows_of(hosts.host_namesake_groups(df)))
    assert got == [("", 2, 2, 0), ("Yara", 2, 2, 0)]
