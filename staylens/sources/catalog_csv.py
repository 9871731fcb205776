"""Catalog CSV: a header row, RFC 4180 quoting, values kept byte for byte.

Quotes are doubled rather than backslash-escaped, fields holding line breaks
are quoted and read back with ``multiLine``, and whitespace trimming is off in
both directions. The key is always read as text, so ``007`` stays ``007``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_catalog_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV part files; a null becomes an empty cell."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_catalog_csv(spark: SparkSession, path: str, schema: T.StructType, **options: str) -> DataFrame:
    """Read catalog CSV with a declared schema (no inference)."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true", mode="FAILFAST", **options).csv(path)
