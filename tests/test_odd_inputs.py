"""Odd values that exports and listings may hold; all made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.plans.exports import classify
from staylens.plans.quality import stay_limit_profile
from staylens.sources.extjson import decode_decimal


def test_a_row_with_anything_beside_one_document_is_unparseable(spark):
    docs = ['{"_id":"1"}', ' {"_id":"1"} ', '{"_id":"1"} trailing', '{"_id":"1"}{"_id":"2"}', '{"_id":"1"},"x":{"_id":"2"}', "[1]", '{"_id":', None]
    rows = spark.createDataFrame([(i, "f", d) for i, d in enumerate(docs)], "line_id long, file string, doc string")
    kept = {r.line_id for r in classify(rows).where("reason is null").collect()}
    assert kept == {0, 1}


def test_prices_as_numbers_and_text(spark):
    docs = ["1e7", "80.5", '"80.00"', '"80.00\\n"', '"1e7"', '{"$numberDecimal":"80.00"}', '"abc"', "null"]
    rows = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "i int, d string").withColumn("v", F.try_parse_json("d"))
    got = [r[0] for r in rows.orderBy("i").select(decode_decimal(F.col("v"), T.DecimalType(18, 2))).collect()]
    assert got == [Decimal("10000000.00"), Decimal("80.50"), Decimal("80.00"), None, None, Decimal("80.00"), None, None]


def test_stay_limits_are_digits_alone(spark):
    rows = spark.createDataFrame([("3",), (" 4 ",), ("3\n",), ("x",), (None,)], "minimum_nights string")
    assert {r.raw: r.nights for r in stay_limit_profile(rows).collect()} == {"3": 3, " 4 ": 4, "3\n": None, "x": None, None: None}
