"""Scans of a document collection export.

A collection is exported as JSON Lines or Parquet and scanned in parallel.
When documents differ in shape and no schema is given, the union of their fields
is aggregated from the parsed documents, and every document is read into that
nested schema.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.session import cut_lineage
from staylens.sources.extjson import parse_documents


def read_collection(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """Every document of a collection export, with no filter or projection."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def union_schema(documents: DataFrame) -> T.StructType | None:
    """The union of the fields of all parsed documents ``v``; None without any.

    Values of differing kinds stay VARIANT; a field that is always null becomes text.
    """
    found = documents.agg(F.schema_of_variant_agg("v")).first()[0]
    if not found or not found.startswith("OBJECT<"):
        return None
    ddl = re.sub(r"\bVOID\b(?=[,>])", "STRING", found.replace("OBJECT<>", "VARIANT").replace("OBJECT<", "STRUCT<"))
    return T.DataType.fromDDL(ddl)


def _plain(v: Column, dtype: T.DataType) -> Column:
    """``v`` as ``dtype``, fields by their exact names; of names that differ only in case the
    later ones get a number, as Spark tells columns apart without regard to case."""
    if isinstance(dtype, T.StructType):
        fields, used = [], set()
        for field in dtype.fields:
            name = field.name
            while name.lower() in used:
                name = f"{field.name}_{len(used)}"
            used.add(name.lower())
            fields.append(_plain(_member(v, field.name), field.dataType).alias(name))
        return F.when(v.isNotNull() & ~F.is_variant_null(v), F.struct(*fields))
    if isinstance(dtype, T.ArrayType):
        return F.transform(F.try_variant_get(v, "$", "array<variant>"), lambda x: _plain(x, dtype.elementType))
    return v if isinstance(dtype, T.VariantType) else F.try_variant_get(v, "$", dtype.simpleString())


def _member(v: Column, name: str) -> Column:
    return F.get(F.map_values(F.map_filter(F.try_variant_get(v, "$", "map<string,variant>"), lambda k, _: k == name)), F.lit(0))


def infer_documents(docs: DataFrame, quarantine_dir: str) -> DataFrame:
    """JSON documents (line_id, file, doc) of differing shapes as one nested table, whose
    schema is the union of their fields.

    Rows that do not parse as one JSON object go to ``quarantine_dir`` with their line_id
    and reason. Fails when no document is left.
    """
    rows = cut_lineage(parse_documents(docs))
    rows.where("v is null").select("line_id", "file", F.lit("unparseable").alias("reason")).write.parquet(quarantine_dir)
    schema = union_schema(rows.where("v is not null"))
    if schema is None:
        raise ValueError("no document to load")
    table = rows.where("v is not null").select(_plain(F.col("v"), schema).alias("d"))
    return table.select("d.*")
