"""Export document checks and decoders."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staylens.plans import exports
from staylens.sources.collection import infer_documents
from staylens.sources.tables import export_docs as read_exports
from tests.conftest import assert_same_rows, duck_rows, rows_of, tables_dir

SQL_CASES = [
    (exports.export_quarantine, exports.EXPORT_QUARANTINE_SQL),
    (exports.export_key_audit, exports.EXPORT_KEY_AUDIT_SQL),
    (exports.export_field_presence, exports.EXPORT_FIELD_PRESENCE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("fn,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_export_checks_match_sql(spark, fn, sql, scale):
    tdir = tables_dir(scale)
    got = rows_of(fn(read_exports(spark, tdir)))
    assert_same_rows(got, duck_rows(sql, tdir, ["export_docs"]))


def _docs(spark, docs):
    return spark.createDataFrame(
        [(i, f, d) for i, (f, d) in enumerate(docs, start=1)], "line_id bigint, file string, doc string"
    )


F_DIM = exports.DIMENSIONS_FILE
F_FACT = exports.FACTS_FILE


def test_quarantine_reasons_and_numeric_keys(spark):
    # Made-up export rows: one cut off mid-text, one array, one without a key,
    # one with a null key, one numeric key and one ordinary key.
    df = _docs(spark, [
        (F_FACT, '{"_id": "0001", "price": '),
        (F_FACT, '[1, 2]'),
        (F_FACT, '{"price": 3}'),
        (F_DIM, '{"_id": null}'),
        (F_DIM, '{"_id": 427}'),
        (F_DIM, '{"_id": "0000000427"}'),
    ])
    assert sorted(rows_of(exports.export_quarantine(df))) == [
        (1, F_FACT, "unparseable"), (2, F_FACT, "unparseable"), (3, F_FACT, "missing_key"), (4, F_DIM, "null_key")]
    audit = {r[0]: r[1:] for r in rows_of(exports.export_key_audit(df))}
    assert audit[F_DIM] == (3, 0, 0, 1, 1, 2, 0)
    assert audit[F_FACT] == (3, 2, 1, 0, 0, 0, 0)


def test_fact_decoding_of_wrapped_values(spark):
    # Made-up fact documents covering each wrapper form.
    df = _docs(spark, [
        (F_FACT, '{"_id": "a", "price": {"$numberDecimal": "80.00"}, "last_scraped": {"$date": "2019-02-16T05:00:00Z"},'
                 ' "accommodates": {"$numberInt": "4"}, "reviews": [{"date": {"$date": 1550293200000}}]}'),
        (F_FACT, '{"_id": 7, "price": 81.5, "last_scraped": {"$date": {"$numberLong": "1550293200000"}}, "accommodates": 2}'),
        (F_FACT, '{"_id": "c", "price": "82.25", "last_scraped": {"$date": 1550293200000}, "reviews": null}'),
        (F_FACT, '{"_id": "d", "price": "NaN", "review_scores": {}}'),
        (F_FACT, '{"_id": "e", "price": "abc"}'),
        (F_FACT, '{"_id": "f", "price": "80,5"}'),
        (F_FACT, '{"_id": "g", "price": ""}'),
        (F_FACT, '{"_id": "h", "price": null, "legacy_rank": 3}'),
    ])
    got = {r[1]: r for r in rows_of(exports.decode_fact_docs(df))}
    when = datetime(2019, 2, 16, 5, 0, 0)
    assert got["a"][6] == float(Decimal("80.00")) and got["a"][2] == when and got["a"][4] == 4
    assert got["a"][9] == 1
    assert got["7"][6] == 81.5 and got["7"][2] == when and got["7"][4] == 2
    assert got["c"][6] == 82.25 and got["c"][2] == when and got["c"][9] is None
    for k in "defgh":
        assert got[k][6] is None
    assert got["d"][8] is None


def test_dimension_decoding_keeps_arrays_and_turns_numbers_into_text(spark):
    df = _docs(spark, [
        (F_DIM, '{"_id": 42, "amenities": ["Wifi", null, "Wifi"], "minimum_nights": 3,'
                ' "address": {"market": "X"}, "host": {"host_id": "9", "host_listings_count": {"$numberInt": "4"}}}'),
        (F_DIM, '{"_id": "b", "address": null}'),
    ])
    got = {r[1]: r for r in rows_of(exports.decode_dimension_docs(df))}
    assert got["42"][4] == ("Wifi", None, "Wifi") and got["42"][11] == "3" and got["42"][5] == "X"
    assert got["42"][10] == 4
    assert got["b"][5] is None and got["b"][4] is None


def test_snapshot_drift_counts(spark, sf001):
    from staylens.sources.tables import listings

    got = rows_of(exports.export_snapshot_drift(read_exports(spark, sf001), listings(spark, sf001)))
    assert len(got) == 6
    by_file = {}
    for file, field, compared, changed, unmatched in got:
        by_file.setdefault(file, set()).add((compared, unmatched))
        assert 0 <= changed <= compared
    assert all(len(v) == 1 for v in by_file.values())


def test_snapshot_drift_counts_each_difference_once(spark):
    """Made-up listings and documents; one document is exported twice and one listing is gone."""
    current = spark.createDataFrame(
        [("a", "strict", ("X",), ("1",), Decimal("80.00"), 5, (100,)), ("b", None, ("Y",), ("2",), None, 0, (None,))],
        "_id string, cancellation_policy string, address struct<market:string>, host struct<host_id:string>, price decimal(18,2),"
        " number_of_reviews long, availability struct<availability_365:long>",
    )
    moved = '{"_id": "a", "cancellation_policy": "strict", "address": {"market": "Z"}, "host": {"host_id": "1"}}'
    docs = _docs(spark, [
        (F_DIM, moved), (F_DIM, moved),
        (F_DIM, '{"_id": "b", "cancellation_policy": "flexible", "address": null, "host": {"host_id": "2"}}'),
        (F_DIM, '{"_id": "gone"}'), (F_DIM, '{"_id": null}'),
        (F_FACT, '{"_id": "a", "price": {"$numberDecimal": "80.00"}, "number_of_reviews": 6, "availability": {"availability_365": 100}}'),
        (F_FACT, '{"_id": "b"}'),
    ])
    assert sorted(rows_of(exports.export_snapshot_drift(docs, current))) == sorted([
        (F_DIM, "cancellation_policy", 2, 1, 1), (F_DIM, "market", 2, 2, 1), (F_DIM, "host_id", 2, 0, 1),
        (F_FACT, "price", 2, 0, 0), (F_FACT, "number_of_reviews", 2, 2, 0), (F_FACT, "availability_365", 2, 0, 0),
    ])


def nested_fields(documents: list[tuple]) -> dict:
    """Paths of made-up documents, counted value by value."""
    found: dict = {}

    def visit(file, line, path, value):
        kind = 0 if value is None else 3 if isinstance(value, bool) else 1 if isinstance(value, str) else 4 if isinstance(value, dict) else 5 if isinstance(value, list) else 2
        if path:
            docs, kinds = found.setdefault((file, path), (set(), [0] * 6))
            docs.add(line)
            kinds[kind] += 1
        inside = value.items() if isinstance(value, dict) else [("*", x) for x in value] if isinstance(value, list) else []
        for name, member in inside:
            escaped = name if isinstance(value, list) else name.replace("~", "~0").replace("/", "~1").replace("*", "~2")
            visit(file, line, f"{path}/{escaped}", member)

    for line, (file, document) in enumerate(documents, start=1):
        visit(file, line, "", json.loads(document))
    return {key: (len(docs), *kinds) for key, (docs, kinds) in found.items()}


SHAPES = [
    (F_FACT, '{"_id": "a", "price": 3, "Price": {"$numberDecimal": "1.50"}, "deep": [[{"x": null}, {"x": true}], []]}'),
    (F_FACT, '{"price": "4", "a/b": 1, "~*": [1.5, 1e300], "none": null}'),
    (F_DIM, '{"_id": 12345678901234567890, "deep": {"x": {"y": {"z": {}}}}}'),
    (F_DIM, '{}'),
]


def test_nested_schema_finds_fields_at_any_depth(spark, tmp_path):
    docs = _docs(spark, [*SHAPES, (F_FACT, "[1]"), (F_FACT, '{"cut": ')])
    got = exports.export_nested_schema(docs, f"{tmp_path}/table", f"{tmp_path}/bad")
    assert {tuple(r[:2]): tuple(r[2:]) for r in got.collect()} == nested_fields(SHAPES)
    stored = spark.read.parquet(f"{tmp_path}/table").select("line_id", F.to_json("doc").alias("doc")).collect()
    assert {r.line_id: json.loads(r.doc) for r in stored} == {i: json.loads(d) for i, (_, d) in enumerate(SHAPES, start=1)}
    assert sorted(r.line_id for r in spark.read.parquet(f"{tmp_path}/bad").collect()) == [5, 6]
    with pytest.raises(ValueError, match="no document"):
        exports.export_nested_schema(docs.where("line_id > 4"), f"{tmp_path}/none", f"{tmp_path}/worse")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nested_schema_of_the_export(spark, tmp_path, scale):
    docs = read_exports(spark, tables_dir(scale))
    got = exports.export_nested_schema(docs, f"{tmp_path}/table", f"{tmp_path}/bad")
    bad = {r.line_id for r in exports.export_quarantine(docs).where("reason = 'unparseable'").collect()}
    want = nested_fields([(r.file, r.doc) for r in docs.collect() if r.line_id not in bad])
    assert {tuple(r[:2]): tuple(r[2:]) for r in got.collect()} == want


def test_documents_of_all_shapes_load_with_every_field(spark, tmp_path):
    docs = _docs(spark, [*SHAPES, (F_FACT, "[1]")])
    got = infer_documents(docs, f"{tmp_path}/bad")
    prices = [c for c in got.columns if c.lower().startswith("price")]
    assert len(prices) == 2 and got.count() == 4
    assert sorted(r[0] for r in got.select(F.count(prices[0]) + F.count(prices[1])).collect()) == [3]
    assert [r.line_id for r in spark.read.parquet(f"{tmp_path}/bad").collect()] == [5]


def test_a_document_too_large_to_parse_stops_the_job(spark):
    large = F.concat(F.lit('{"_id": "a", "summary": "'), F.repeat(F.lit("x"), F.lit(140_000_000)), F.lit('"}'))
    docs = spark.range(1).select(F.lit(7).alias("line_id"), F.lit(F_DIM).alias("file"), large.alias("doc"))
    with pytest.raises(Exception, match="line_id 7"):
        exports.export_quarantine(docs).collect()
