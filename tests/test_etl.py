"""Split, sinks and scans, round trips, and the audited table refresh."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from staylens.operators.split import normalize_key, split, split_catalog
from staylens.plans import etl, publishing, reports
from staylens.schema import LISTING, dataset_schema
from staylens.sources import published
from staylens.sources.catalog_csv import read_catalog_csv, write_catalog_csv
from staylens.sources.extjson import read_extjson, read_extjson_array, read_written_extjson, write_extjson
from staylens.sources.tables import export_docs, listings
from tests.conftest import rows_of, tables_dir


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="staylens-etl-")


def _listing(**kw):
    base = {f.name: None for f in LISTING.fields}
    base.update(kw)
    return Row(**base)


HOSTILE_NAMES = [
    'Ático "427",\nvista',
    "  outer spaces  ",
    "tab\tand\r\ncarriage",
    "comma, inside",
    "",
    "café ☕ 東京",
    '"',
]


def test_catalog_csv_keeps_text_byte_for_byte(spark):
    rows = [_listing(_id=f"00{i}", name=n, property_type="") for i, n in enumerate(HOSTILE_NAMES)]
    rows.append(_listing(_id="007", name=None))
    catalog = split(spark.createDataFrame(rows, LISTING))["catalog"]
    path = os.path.join(_scratch(), "catalog")
    write_catalog_csv(catalog, path)
    back = read_catalog_csv(spark, path, dataset_schema("catalog"))
    got = {r["_id"]: r["name"] for r in back.collect()}
    assert got["007"] is None
    for i, n in enumerate(HOSTILE_NAMES):
        assert got[f"00{i}"] in (n, None if n == "" else n)
    assert set(got) == {f"00{i}" for i in range(len(HOSTILE_NAMES))} | {"007"}


def test_extjson_round_trip_and_null_wrappers(spark):
    addr = {"street": None, "suburb": None, "government_area": None, "market": "Café ☕", "country": None,
            "country_code": None, "location": {"type": "Point", "coordinates": [-8.6109, 41.1496], "is_location_exact": True}}
    review = {"_id": "r1", "date": datetime(2019, 2, 16, 5, 0, 0, 123456), "listing_id": "007",
              "reviewer_id": "9", "reviewer_name": "Zoë", "comments": "multi\nline"}
    rows = [
        _listing(_id="007", price=Decimal("80.00"), last_scraped=datetime(2020, 1, 1, 0, 0, 0, 1),
                 address=addr, reviews=[review, None], amenities=["Wifi", None, ""]),
        _listing(_id="008", price=None, reviews=[], amenities=None),
    ]
    df = spark.createDataFrame(rows, LISTING)
    facts = split(df)["facts"]
    path = os.path.join(_scratch(), "facts")
    write_extjson(facts, path)
    lines = [json.loads(line) for p in os.listdir(path) if p.endswith(".json")
             for line in open(os.path.join(path, p), encoding="utf-8") if line.strip()]
    by_key = {d["_id"]: d for d in lines}
    assert by_key["007"]["price"] == {"$numberDecimal": "80.00"}
    assert "price" not in by_key["008"]
    assert by_key["007"]["reviews"][0]["date"] == {"$date": "2019-02-16T05:00:00.123456Z"}
    for reader in (read_extjson, read_written_extjson):
        back = reader(spark, path, dataset_schema("facts"))
        assert sorted(rows_of(back)) == sorted(rows_of(facts))
    dims = split(df)["dimensions"]
    dpath = os.path.join(_scratch(), "dims")
    write_extjson(dims, dpath)
    assert sorted(rows_of(read_extjson(spark, dpath, dataset_schema("dimensions")))) == sorted(rows_of(dims))


def test_indented_json_array_scan(spark):
    path = os.path.join(_scratch(), "array")
    os.makedirs(path)
    docs = [{"_id": "1", "price": {"$numberDecimal": "10.50"}, "last_scraped": {"$date": "2020-01-01T00:00:00Z"}},
            {"_id": "2", "price": "", "last_scraped": {"$date": {"$numberLong": "1577836800000"}}}]
    with open(os.path.join(path, "facts.json"), "w", encoding="utf-8") as f:
        json.dump(docs, f, indent=2)
    got = sorted(rows_of(read_extjson_array(spark, path, dataset_schema("facts")).select("_id", "price", "last_scraped")))
    assert got == [("1", 10.5, datetime(2020, 1, 1)), ("2", None, datetime(2020, 1, 1))]


def test_key_normalization(spark):
    df = spark.createDataFrame([(7,), (None,)], "_id int")
    assert [r[0] for r in df.where("_id IS NOT NULL").select(normalize_key(df)).collect()] == ["7"]
    with pytest.raises(Exception):
        df.select(normalize_key(df)).collect()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_round_trip_law(spark, scale):
    df = listings(spark, tables_dir(scale))
    n = df.count()
    got = rows_of(etl.split_roundtrip(df, _scratch()))
    assert sorted(got) == sorted((d, n, n, 0) for d in ("catalog", "dimensions", "facts"))


def test_round_trip_notices_a_changed_record(spark, sf001):
    df = listings(spark, sf001)
    parts = split(df)
    changed = parts["facts"].withColumn("price", F.when(F.col("_id") == F.lit("0000000001"), F.lit(None)).otherwise(F.col("price")))
    got = etl._differing(parts["facts"], changed, empty_is_null=False).first()
    assert (got["written"], got["read"], got["differing"]) == (df.count(), df.count(), 1)


def test_etl_split_counts(spark, sf001):
    df = listings(spark, sf001)
    n = df.count()
    assert sorted(rows_of(etl.etl_split(df, _scratch()))) == [("catalog", n, n), ("dimensions", n, n), ("facts", n, n)]


def test_refresh_is_repeatable_and_failures_keep_old_data(spark, sf001):
    docs = export_docs(spark, sf001)
    root = _scratch()
    table = os.path.join(root, "dims")
    first = rows_of(publishing.publish_dimensions(docs, table, os.path.join(root, "q1")))
    before = sorted(rows_of(published.read_published(spark, table)))
    second = rows_of(publishing.publish_dimensions(docs, table, os.path.join(root, "q2")))
    assert first == second
    assert sorted(rows_of(published.read_published(spark, table))) == before
    read, rejected, repeats, written, keys = first[0]
    assert read == rejected + repeats + written and written == keys
    # Made-up documents: an empty source, then two different documents sharing a key.
    empty = docs.where("false")
    with pytest.raises(publishing.PublishError):
        publishing.publish_dimensions(empty, table, os.path.join(root, "q3"))
    clash = spark.createDataFrame(
        [(1, "listings_dimensions.json", '{"_id": "1", "summary": "a"}'),
         (2, "listings_dimensions.json", '{"_id": "1", "summary": "b"}')],
        "line_id bigint, file string, doc string")
    with pytest.raises(publishing.PublishError):
        publishing.publish_dimensions(clash, table, os.path.join(root, "q4"))
    assert sorted(rows_of(published.read_published(spark, table))) == before


def test_report_batch_rows(spark, sf001):
    df = listings(spark, sf001)
    root = _scratch()
    got = dict(rows_of(etl.report_batch(df, root)))
    for name, rows in got.items():
        kept = rows_of(spark.read.parquet(etl.report_path(root, name)))
        assert len(kept) == rows
        assert sorted(kept, key=str) == sorted(rows_of(reports.REPORTS[name](df)), key=str)
    assert got["amenity_coverage"] == 4
    assert got["price_by_type_country"] <= 15 and got["most_reviewed_listings"] <= 10
    assert got["flexible_policy_share"] <= 15 and got["superhost_portfolios"] <= 20
    assert set(got) == {"price_by_type_country", "availability_by_market", "most_reviewed_listings",
                        "flexible_policy_share", "superhost_portfolios", "amenity_coverage"}
    with pytest.raises(ValueError):
        etl.report_batch(df, _scratch(), ["no_such_report"])


def test_an_error_in_any_column_of_a_report_fails_the_batch(spark, sf001, monkeypatch):
    failing = lambda df: df.select("_id", F.raise_error(F.lit("no average")).alias("avg_price"))
    monkeypatch.setitem(reports.REPORTS, "price_by_type_country", failing)
    with pytest.raises(Exception, match="no average"):
        etl.report_batch(listings(spark, sf001), _scratch(), ["price_by_type_country"])


def test_load_audit_finds_lost_repeated_and_unknown_keys(spark):
    source = spark.createDataFrame([("1",), ("2",), ("3",)], "_id string")
    assert rows_of(published.load_audit(source, source, "_id")) == [(3, 3, 3)]
    for stored in (["1", "2"], ["1", "2", "2"], ["1", "2", "4"], ["1", "2", None]):
        with pytest.raises(ValueError):
            published.load_audit(source, spark.createDataFrame([(k,) for k in stored], "_id string"), "_id")
    with pytest.raises(ValueError, match="empty"):
        published.load_audit(source.where("false"), source.where("false"), "_id")


def test_catalog_has_no_empty_text(spark):
    docs = spark.createDataFrame([("1", "", "Loft"), ("2", " ", None)], "_id string, name string, property_type string")
    got = rows_of(split_catalog(docs).select("_id", "name", "property_type"))
    assert sorted(got, key=str) == [("1", None, "Loft"), ("2", " ", None)]


def test_infer_documents_unions_fields_and_skips_bad_text(spark):
    from staylens.sources.collection import infer_documents

    # Made-up documents: differing shapes, an indented one, and one cut off mid-text.
    docs = spark.createDataFrame(
        [(1, "f", '{"_id": "1", "price": {"$numberDecimal": "80.00"}}'),
         (2, "f", '{\n  "_id": "2",\n  "legacy_rank": 3\n}'),
         (3, "f", '{"_id": "3", "price": ')],
        "line_id int, file string, doc string")
    got = infer_documents(docs, os.path.join(_scratch(), "rejected"))
    assert set(got.columns) == {"_id", "price", "legacy_rank"}
    assert sorted(r["_id"] for r in got.collect()) == ["1", "2"]


def test_refresh_audit_and_rejections(spark, sf001):
    df = split(listings(spark, sf001))["dimensions"]
    table = os.path.join(_scratch(), "dims")
    n = df.count()
    assert rows_of(published.refresh(df, table, "_id")) == [(n, n, n)]
    assert rows_of(published.refresh(df, table, "_id")) == [(n, n, n)]
    live = published.current_version(spark, table)
    with pytest.raises(ValueError):
        published.refresh(df.unionByName(df.limit(1)), table, "_id")
    with pytest.raises(ValueError):
        published.refresh(df.where("false"), table, "_id")
    assert published.current_version(spark, table) == live


def test_split_then_join_restores_every_listing(spark, sf001):
    from staylens.operators.split import reassemble

    df = listings(spark, sf001)
    parts = split(df)
    back = reassemble(parts["catalog"], parts["facts"], parts["dimensions"]).select(*df.columns)
    assert sorted(rows_of(back), key=str) == sorted(rows_of(df), key=str)


def test_join_drops_a_listing_missing_from_one_side(spark, sf001):
    from staylens.operators.split import reassemble

    parts = split(listings(spark, sf001))
    facts = parts["facts"].where(F.col("_id") != "0000000001")
    got = {r["_id"] for r in reassemble(parts["catalog"], facts, parts["dimensions"]).select("_id").collect()}
    assert "0000000001" not in got
    assert len(got) == parts["catalog"].count() - 1


def test_projection_types_absent_fields_and_drops_unlisted(spark):
    from staylens.operators.split import project_fields

    df = spark.createDataFrame([("1", "x", 5)], "_id string, name string, legacy_rank int")
    out = project_fields(df, ["name", "price"])
    assert out.columns == ["_id", "name", "price"]
    assert dict(out.dtypes)["price"] == "decimal(18,2)"
    assert rows_of(out) == [("1", "x", None)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_from_written_files_equal_reports_from_the_collection(spark, scale):
    from staylens.plans import reports

    df = listings(spark, tables_dir(scale))
    root = _scratch()
    etl.write_split(df, os.path.join(root, "split"))
    loaded = etl.read_split(spark, os.path.join(root, "split"))
    published.publish(loaded["dimensions"], os.path.join(root, "dims"), published.unique_key_audit("_id"))
    frame = etl.load_for_reports(
        loaded["catalog"], loaded["facts"], published.read_published(spark, os.path.join(root, "dims")))
    for name, report in reports.REPORTS.items():
        assert rows_of(report(frame)) == rows_of(report(df)), name


def test_split_from_an_extended_json_collection(spark, sf001):
    df = listings(spark, sf001)
    root = _scratch()
    write_extjson(df, os.path.join(root, "collection"))
    n = df.count()
    got = rows_of(etl.etl_split_from_collection(spark, os.path.join(root, "collection"), "json", os.path.join(root, "out")))
    assert sorted(got) == [("catalog", n, n), ("dimensions", n, n), ("facts", n, n)]
    staged = spark.read.parquet(os.path.join(root, "out", "_collection"))
    assert sorted(rows_of(staged.select(*df.columns)), key=str) == sorted(rows_of(df), key=str)


def test_published_documents_keep_unlisted_fields(spark):
    # Made-up dimension documents; the second carries a field no schema lists.
    docs = spark.createDataFrame(
        [(1, "listings_dimensions.json", '{"_id": "1", "summary": null}'),
         (2, "listings_dimensions.json", '{"_id": "2", "legacy_rank": {"$numberInt": "3"}, "a.b": 1,'
          ' "host": {"host_name": "A", "host_about": "x"}, "address": {"location": {"floor": null}}}')],
        "line_id bigint, file string, doc string")
    root = _scratch()
    audit = rows_of(publishing.publish_dimensions(docs, os.path.join(root, "t"), os.path.join(root, "q")))
    assert audit == [(2, 0, 0, 2, 2)]
    table = {r["_id"]: r for r in published.read_published(spark, os.path.join(root, "t")).collect()}
    assert table["1"]["unlisted_fields"] == {}
    assert json.loads(table["2"]["unlisted_fields"]["legacy_rank"]) == {"$numberInt": "3"}
    nested = {k: v for k, v in table["2"]["unlisted_fields"].items() if k != "legacy_rank"}
    assert nested == {"a\\.b": "1", "host.host_about": '"x"', "address.location.floor": "null"}
    assert table["2"]["host"]["host_name"] == "A" and table["1"]["summary"] is None


def test_random_nested_rows_survive_extended_json(spark):
    import random
    from datetime import timedelta

    from pyspark.sql import types as T

    rnd = random.Random(17)
    # Made-up text with quotes, escapes, control characters, accents, CJK and emoji.
    alphabet = ['a', 'Z', ' ', '"', '\\', '\n', '\r', '\t', ',', 'é', 'ç', '東', '京', '☕', '😀', '{', '}', '$', '‑']
    schema = T.StructType([
        T.StructField("_id", T.StringType()),
        T.StructField("price", T.DecimalType(18, 2)),
        T.StructField("when", T.TimestampType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("inner", T.StructType([
            T.StructField("n", T.LongType()), T.StructField("x", T.DoubleType()),
            T.StructField("d", T.DecimalType(18, 2)), T.StructField("flag", T.BooleanType()),
            T.StructField("dates", T.ArrayType(T.TimestampType())),
        ])),
    ])

    def text():
        return "".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12)))

    def maybe(v):
        return None if rnd.random() < 0.15 else v

    base = datetime(1970, 1, 1)
    rows = []
    for i in range(300):
        when = base + timedelta(microseconds=rnd.randint(-2 * 10**15, 4 * 10**15))
        rows.append((
            f"{i:05d}",
            maybe(Decimal(rnd.randint(-10**17 + 1, 10**17 - 1)) / 100),
            maybe(when),
            maybe([maybe(text()) for _ in range(rnd.randint(0, 4))]),
            maybe((maybe(rnd.randint(-2**63, 2**63 - 1)), maybe(rnd.uniform(-1e300, 1e300)),
                   maybe(Decimal(rnd.randint(0, 10**6)) / 100), maybe(rnd.random() < 0.5),
                   maybe([maybe(when + timedelta(days=k)) for k in range(rnd.randint(0, 3))]))),
        ))
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(_scratch(), "random")
    write_extjson(df, path)
    want = sorted(rows_of(df), key=str)
    assert sorted(rows_of(read_written_extjson(spark, path, schema)), key=str) == want
    assert sorted(rows_of(read_extjson(spark, path, schema)), key=str) == want
