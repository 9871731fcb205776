"""Export decoders against a plain-Python reading of every document."""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone
from decimal import Decimal, InvalidOperation

import pytest

from staylens.plans import exports
from staylens.sources.tables import export_docs
from tests.conftest import rows_of, tables_dir

_PLAIN = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$")
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _parse(doc):
    try:
        v = json.loads(doc, parse_float=Decimal)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, Decimal)):
        return str(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _money(v):
    if isinstance(v, dict):
        v = v.get("$numberDecimal")
    s = _text(v)
    if s is None or not _PLAIN.match(s):
        return None
    try:
        return float(Decimal(s).quantize(Decimal("0.01")))
    except InvalidOperation:
        return None


def _whole(v):
    if isinstance(v, dict):
        v = v.get("$numberInt", v.get("$numberLong"))
    if isinstance(v, bool) or v is None:
        return None
    try:
        return int(v)
    except (TypeError, ValueError):
        return None


def _date(v):
    if not isinstance(v, dict) or "$date" not in v:
        return None
    d = v["$date"]
    if isinstance(d, dict):
        d = d.get("$numberLong")
    if d is None:
        return None
    if isinstance(d, (int, Decimal)) or (isinstance(d, str) and re.match(r"^[+-]?[0-9]+$", d)):
        return (_EPOCH + timedelta(milliseconds=int(d))).replace(tzinfo=None)
    return datetime.fromisoformat(d.replace("Z", "+00:00")).astimezone(timezone.utc).replace(tzinfo=None)


def _get(obj, *path):
    for p in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(p)
    return obj


def _kept(rows, file):
    for line_id, f, doc in rows:
        if f != file:
            continue
        d = _parse(doc)
        if d is None or "_id" not in d or d["_id"] is None:
            continue
        yield line_id, d


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_fact_decoding_matches_python(spark, scale):
    df = export_docs(spark, tables_dir(scale))
    raw = [tuple(r) for r in df.select("line_id", "file", "doc").collect()]
    want = {}
    for line_id, d in _kept(raw, exports.FACTS_FILE):
        reviews = d.get("reviews")
        want[line_id] = (
            line_id, _text(d["_id"]), _date(d.get("last_scraped")), _date(d.get("first_review")),
            _whole(d.get("accommodates")), _whole(d.get("number_of_reviews")), _money(d.get("price")),
            _whole(_get(d, "availability", "availability_365")), _whole(_get(d, "review_scores", "review_scores_rating")),
            len(reviews) if isinstance(reviews, list) else None,
        )
    got = {r[0]: r for r in rows_of(exports.decode_fact_docs(df))}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_dimension_decoding_matches_python(spark, scale):
    df = export_docs(spark, tables_dir(scale))
    raw = [tuple(r) for r in df.select("line_id", "file", "doc").collect()]
    want = {}
    for line_id, d in _kept(raw, exports.DIMENSIONS_FILE):
        amenities = d.get("amenities")
        host = d.get("host") if isinstance(d.get("host"), dict) else {}
        flag = host.get("host_is_superhost")
        want[line_id] = (
            line_id, _text(d["_id"]), _text(d.get("cancellation_policy")), _text(d.get("summary")),
            tuple(_text(a) for a in amenities) if isinstance(amenities, list) else None,
            _text(_get(d, "address", "market")), _text(_get(d, "address", "country")),
            _text(host.get("host_id")), _text(host.get("host_name")), flag if isinstance(flag, bool) else None,
            _whole(host.get("host_listings_count")), _text(d.get("minimum_nights")),
        )
    got = {r[0]: r for r in rows_of(exports.decode_dimension_docs(df))}
    assert got == want
