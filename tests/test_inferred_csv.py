"""CSV files without declared types."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staylens.sources.inferred_csv import infer_csv_types, read_inferred_csv, write_scalar_csv
from staylens.sources.tables import listings as read_listings
from tests.conftest import assert_same_rows, rows_of, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listings_come_back_with_their_values(spark, tmp_path, scale):
    listings = read_listings(spark, tables_dir(scale))
    write_scalar_csv(listings, f"{tmp_path}/csv")
    table, report = read_inferred_csv(spark, f"{tmp_path}/csv", "_id")
    types = {r["column_name"]: r["type"] for r in report.collect()}
    assert types["_id"] == "string" and types["price"] == "decimal(18,2)" and types["last_scraped"] == "timestamp"
    flat = listings.select(*table.columns)
    # The file does not tell an empty text from a missing one.
    as_text = lambda t: t.select(*[F.when(F.col(c).cast("string") != "", F.col(c).cast("string")).alias(c) for c in table.columns])
    assert_same_rows(rows_of(as_text(table)), rows_of(as_text(flat)))
    filled = as_text(flat).agg(*[F.count(c).alias(c) for c in table.columns]).first().asDict()
    assert {r["column_name"]: r["filled"] for r in report.collect()} == filled


CELLS = {
    "boolean": (["true", "false", None], ["true", "True"], ["1", "false"]),
    "bigint": (["-12", "0", "9223372036854775807"], ["007"], [" 3"], ["+3"], ["-0"], ["1 week"], ["9223372036854775808"], ["3\n"]),
    "decimal(18,2)": (["80.00", "-0.50"], ["80.0"], ["80.00", "7"], [".50"], ["1e2"], ["12345678901234567.00"]),
    "timestamp": (["2019-03-01T12:00:00.000000Z"], ["2019-03-01"], ["2019-03-01T12:00:00Z"], ["2019-02-30T12:00:00.000000Z"]),
}


@pytest.mark.parametrize("kind", CELLS)
def test_a_type_fits_only_when_every_cell_survives(spark, kind):
    def found(cells):
        return infer_csv_types(spark.createDataFrame([(c,) for c in cells], "`a.b` string")).first()

    good, *bad = CELLS[kind]
    assert found(good)["type"] == kind
    assert {tuple(cells): found(cells)["type"] for cells in bad} == {tuple(cells): "string" for cells in bad}


def test_hard_texts_and_empty_tables(spark, tmp_path):
    # Made-up texts with everything that CSV treats specially.
    texts = ['say "hi", now', "two\r\nlines", "a\rb", " padded ", '"', "#x", "\\", "\\\"", "a,b", "\t", "007", "é ", "", None, "x" * 200_000]
    moment = dt.datetime(2020, 7, 1, 3, 4, 5, 678901)
    rows = [(f"{i:03}", t, Decimal("1.50"), True, moment, None, [1]) for i, t in enumerate(texts)]
    data = spark.createDataFrame(rows, "_id string, `a text` string, price decimal(18,2), ok boolean, seen timestamp, never string, parts array<int>")
    write_scalar_csv(data, f"{tmp_path}/hard")
    table, report = read_inferred_csv(spark, f"{tmp_path}/hard", "_id")
    assert rows_of(report) == [("_id", "string", 15), ("a text", "string", 13), ("price", "decimal(18,2)", 15), ("ok", "boolean", 15), ("seen", "timestamp", 15), ("never", "string", 0)]
    assert_same_rows(rows_of(table), rows_of(data.drop("parts").replace("", None, ["a text"])))
    write_scalar_csv(data.where("false"), f"{tmp_path}/empty")
    table, report = read_inferred_csv(spark, f"{tmp_path}/empty", "_id")
    assert rows_of(table) == [] and {(r["type"], r["filled"]) for r in report.collect()} == {("string", 0)}
