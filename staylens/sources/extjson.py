"""Extended JSON: encoding typed columns for writing, and decoding documents.

Documents are parsed with Spark's VARIANT type and decoded against a declared
schema, field by field, entirely inside the JVM:

- decimals come from ``{"$numberDecimal": "80.00"}``, a bare number, or a bare
  string holding a plain decimal number; anything else (``NaN``, ``abc``, a
  decimal comma, an empty string) decodes to null;
- timestamps come from ``{"$date": "<ISO-8601>"}``,
  ``{"$date": {"$numberLong": "<ms>"}}`` or ``{"$date": <ms>}``;
- whole numbers come bare or as ``{"$numberInt": ...}`` / ``{"$numberLong": ...}``;
- text keeps strings as they are and turns a bare number into its digits.

Writing wraps decimals and timestamps the same way and omits null fields, so a
missing value is never written as ``{}``. Files are JSON Lines, which Spark
splits across tasks; a single indented JSON array can still be read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MICROS_PER_DAY = 86_400_000_000
_PLAIN_DECIMAL = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
_WHOLE = r"\A[+-]?[0-9]+\z"


#: A larger document that does not parse may be valid and only too large for a VARIANT.
MOST_CHECKED_BYTES = 32 << 20


def parse_documents(docs: DataFrame) -> DataFrame:
    """``docs`` (line_id, file, doc) with each document as VARIANT ``v``, null where the text is
    not one JSON object. Fails with the line_id of a document too large to tell."""
    # Wrapped with a closing field, a row parses only if it holds exactly one document.
    wrapped = F.try_parse_json(F.concat(F.lit('{"doc":'), "doc", F.lit(',"end":1}')))
    single = F.size(F.try_variant_get(wrapped, "$", "map<string,variant>")) == 2
    parsed = docs.select("line_id", "file", "doc", F.when(single, F.try_variant_get(wrapped, "$.doc", "variant")).alias("v"))
    too_large = F.raise_error(F.concat(F.lit("document too large to parse: line_id "), F.col("line_id").cast("string")))
    checked = F.when(F.col("v").isNull() & (F.octet_length("doc") > MOST_CHECKED_BYTES), too_large.cast("variant")).otherwise(F.col("v"))
    return parsed.select("line_id", "file", "doc", F.when(F.col("doc").rlike(r"^\s*\{"), checked).alias("v"))


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f'$["{name}"]', "variant")


def _as_text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def present(v: Column) -> Column:
    """The variant exists and is not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def decode_decimal(v: Column, dtype: T.DecimalType) -> Column:
    wrapped = F.try_variant_get(v, '$["$numberDecimal"]', "string")
    text = F.coalesce(wrapped, _as_text(v))
    # A JSON number may be written with an exponent, which the text form does not allow.
    number = F.when(F.schema_of_variant(v) != "STRING", F.try_variant_get(v, "$", dtype.simpleString()))
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast(dtype)).otherwise(number)


def decode_timestamp(v: Column) -> Column:
    date = _field(v, "$date")
    as_long = F.try_variant_get(date, '$["$numberLong"]', "string")
    text = F.coalesce(as_long, _as_text(date), _as_text(v))
    millis = F.timestamp_millis(text.try_cast("bigint"))
    return F.when(text.rlike(_WHOLE), millis).otherwise(text.try_cast("timestamp"))


def decode_whole(v: Column, dtype: T.DataType) -> Column:
    wrapped = F.coalesce(
        F.try_variant_get(v, '$["$numberInt"]', "string"), F.try_variant_get(v, '$["$numberLong"]', "string")
    )
    return F.coalesce(wrapped.try_cast(dtype), F.try_variant_get(v, "$", dtype.simpleString()))


def decode(v: Column, dtype: T.DataType) -> Column:
    """Decode a VARIANT value into ``dtype``; absent or JSON null gives null."""
    if isinstance(dtype, T.StructType):
        fields = [decode(_field(v, f.name), f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(present(v) & F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.struct(*fields))
    if isinstance(dtype, T.ArrayType):
        items = F.try_variant_get(v, "$", "array<variant>")
        return F.transform(items, lambda x: decode(x, dtype.elementType))
    if isinstance(dtype, T.DecimalType):
        return decode_decimal(v, dtype)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return decode_timestamp(v)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return decode_whole(v, dtype)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        wrapped = F.try_variant_get(v, '$["$numberDouble"]', "string")
        return F.coalesce(wrapped.try_cast(dtype), F.try_variant_get(v, "$", dtype.simpleString()))
    if isinstance(dtype, T.StringType):
        return _as_text(v)
    if isinstance(dtype, T.BooleanType):
        return F.try_variant_get(v, "$", "boolean")
    if isinstance(dtype, T.VariantType):
        return F.when(present(v), v)
    return F.try_variant_get(v, "$", dtype.simpleString())


def decode_document(v: Column, schema: T.StructType) -> list[Column]:
    """Top-level columns of ``schema`` decoded from a parsed document."""
    return [decode(_field(v, f.name), f.dataType).alias(f.name) for f in schema.fields]


_UTC_ZONES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "Zulu", "Universal", "Etc/Universal"}


def _session_is_utc() -> bool:
    spark = SparkSession.getActiveSession()
    return spark is not None and spark.conf.get("spark.sql.session.timeZone") in _UTC_ZONES


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text of a timestamp in UTC with microseconds, whatever the session zone.

    In a UTC session Spark's formatter already renders UTC wall time; in any
    other zone the text is assembled from the microseconds since the epoch.
    """
    if _session_is_utc():
        return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    m = F.unix_micros(ts)
    day = F.floor(m / F.lit(_MICROS_PER_DAY))
    rem = m - day * F.lit(_MICROS_PER_DAY)

    def part(unit: int, modulo: int, width: int) -> Column:
        return F.lpad(F.pmod(F.floor(rem / F.lit(unit)), F.lit(modulo)).cast("string"), width, "0")

    return F.concat(
        F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"),
        F.lit("T"),
        part(3_600_000_000, 24, 2),
        F.lit(":"),
        part(60_000_000, 60, 2),
        F.lit(":"),
        part(1_000_000, 60, 2),
        F.lit("."),
        part(1, 1_000_000, 6),
        F.lit("Z"),
    )


def encode(c: Column, dtype: T.DataType) -> Column:
    """Wrap typed values for Extended JSON; nulls stay null (and are omitted)."""
    if isinstance(dtype, T.StructType):
        return F.when(c.isNotNull(), F.struct(*[encode(c.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]))
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: encode(x, dtype.elementType))
    if isinstance(dtype, T.DecimalType):
        return F.when(c.isNotNull(), F.struct(c.cast("string").alias("$numberDecimal")))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.when(c.isNotNull(), F.struct(iso_utc(c).alias("$date")))
    return c


def encode_frame(df: DataFrame) -> DataFrame:
    return df.select(*[encode(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


def write_extjson(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with Extended JSON Lines (UTF-8, non-ASCII kept)."""
    encode_frame(df).write.mode("overwrite").option("ignoreNullFields", "true").json(path)


def wire_type(dtype: T.DataType) -> T.DataType:
    """The JSON shape ``encode`` gives a type: decimals and timestamps wrapped."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, wire_type(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(wire_type(dtype.elementType), True)
    if isinstance(dtype, T.DecimalType):
        return T.StructType([T.StructField("$numberDecimal", T.StringType(), True)])
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return T.StructType([T.StructField("$date", T.StringType(), True)])
    return dtype


def unwrap(c: Column, dtype: T.DataType) -> Column:
    """Inverse of ``encode`` for values read with ``wire_type``."""
    if isinstance(dtype, T.StructType):
        return F.when(c.isNotNull(), F.struct(*[unwrap(c.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]))
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: unwrap(x, dtype.elementType))
    if isinstance(dtype, T.DecimalType):
        return c.getField("$numberDecimal").try_cast(dtype)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return c.getField("$date").try_cast("timestamp")
    return c


def read_written_extjson(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Extended JSON Lines written by ``write_extjson``.

    Their wrapper shapes are fixed, so Spark's own JSON reader parses them with
    a schema derived from the declared one (and prunes unread fields); the
    wrappers are then unwrapped. Files from other writers, whose wrappers vary
    from value to value, go through ``read_extjson``.
    """
    wire = T.StructType([T.StructField(f.name, wire_type(f.dataType), True) for f in schema.fields])
    raw = spark.read.schema(wire).option("mode", "FAILFAST").json(path)
    return raw.select(*[unwrap(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema.fields])


def read_extjson(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Extended JSON Lines of any wrapper shape and decode them against a declared schema."""
    v = F.parse_json(F.col("value"))
    return spark.read.text(path).where(F.length(F.trim("value")) > 0).select(*decode_document(v, schema))


def read_extjson_array(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files that each hold one (possibly indented) JSON array of documents.

    Such a file cannot be split, so each file is one task; prefer JSON Lines.
    """
    docs = spark.read.text(path, wholetext=True).select(
        F.explode(F.try_variant_get(F.parse_json("value"), "$", "array<variant>")).alias("v")
    )
    return docs.select(*decode_document(F.col("v"), schema))
