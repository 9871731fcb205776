"""CSV files whose column types nobody declared.

Every cell is first read as text. A column then gets the narrowest type that keeps
all its filled cells: each must give the same text again when it is read as that type
and written. So ``007`` or `` 3`` keep a column text, and loading loses nothing but the
difference between an empty text and a missing one, which the file does not hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.sources.catalog_csv import CSV_OPTIONS, read_catalog_csv
from staylens.sources.extjson import iso_utc

_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def write_scalar_csv(df: DataFrame, path: str) -> None:
    """Write the columns that are neither structs, arrays nor maps, with a header.

    Timestamps are written in UTC with microseconds; nulls and empty texts leave the cell empty.
    """
    nested = (T.StructType, T.ArrayType, T.MapType)
    scalars = [f"`{f.name}`" for f in df.schema.fields if not isinstance(f.dataType, nested)]
    df.select(*scalars).write.options(**CSV_OPTIONS, **_TIMES, emptyValue="").csv(path)


def infer_csv_types(cells: DataFrame, text_columns: Sequence[str] = ()) -> DataFrame:
    """(column_name, type, filled) for each column of ``cells``, a table of texts.

    ``type`` is the first of boolean, bigint, decimal(18,2) and timestamp that keeps all filled
    cells, else string. ``text_columns`` and columns without filled cells are string.
    """
    value = F.col("value")
    written = {
        "boolean": F.when(value.isin("true", "false"), value),
        "bigint": value.try_cast("bigint").cast("string"),
        "decimal(18,2)": value.try_cast("decimal(18,2)").cast("string"),
        "timestamp": iso_utc(value.try_cast("timestamp")),
    }
    named = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in cells.columns])
    # One row for each column without a value keeps the columns of an empty file.
    columns = cells.sparkSession.createDataFrame([(c, None) for c in cells.columns], "column_name string, value string")
    counts = cells.select(F.inline(named)).unionByName(columns).groupBy("column_name").agg(
        F.count("value").alias("filled"), *(F.count_if(text == value).alias(kind) for kind, text in written.items())
    )
    typed = (F.col("filled") > 0) & ~F.col("column_name").isin(*text_columns)
    fitting = F.coalesce(*(F.when(typed & (F.col(f"`{kind}`") == F.col("filled")), kind) for kind in written), F.lit("string"))
    return counts.select("column_name", fitting.alias("type"), "filled")


def read_inferred_csv(spark: SparkSession, path: str, key: str) -> tuple[DataFrame, DataFrame]:
    """The table in ``path`` with the types found, and the report of ``infer_csv_types``.

    The file is read twice, once to find the types. ``key`` always stays text.
    """
    names = spark.read.options(**CSV_OPTIONS, multiLine="true").csv(path).columns
    cells = read_catalog_csv(spark, path, T.StructType([T.StructField(c, T.StringType()) for c in names]))
    found = infer_csv_types(cells, [key])
    # The report has one row for each column of the file.
    types = {r["column_name"]: r for r in found.collect()}
    schema = T.StructType([T.StructField(c, T.DataType.fromDDL(types[c]["type"])) for c in names])
    report = spark.createDataFrame([types[c] for c in names], found.schema)
    return read_catalog_csv(spark, path, schema, **_TIMES), report
