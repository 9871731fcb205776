"""Checks and decoders for the dimension and fact export files.

Each export row holds one document as text. Rows are parsed once with Spark's
VARIANT type; a row is set aside when it does not parse as one JSON object,
has no ``_id``, or has a null ``_id``. A numeric ``_id`` is kept and becomes
its decimal digits, so ``427`` and ``0000000427`` are different keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.session import cut_lineage
from staylens.sources.extjson import decode_document, parse_documents, present

DIMENSIONS_FILE = "listings_dimensions.json"
FACTS_FILE = "listings_facts.json"

_S, _L, _B = T.StringType(), T.LongType(), T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The fields the dimension and fact documents of the export carry.
DIMENSION_DOC = _struct(
    ("_id", _S),
    ("cancellation_policy", _S),
    ("summary", _S),
    ("amenities", T.ArrayType(_S)),
    ("address", _struct(("market", _S), ("country", _S))),
    ("host", _struct(("host_id", _S), ("host_name", _S), ("host_is_superhost", _B), ("host_listings_count", _L))),
    ("minimum_nights", _S),
)

FACT_DOC = _struct(
    ("_id", _S),
    ("last_scraped", T.TimestampType()),
    ("first_review", T.TimestampType()),
    ("accommodates", _L),
    ("number_of_reviews", _L),
    ("price", T.DecimalType(18, 2)),
    ("availability", _struct(("availability_365", _L))),
    ("review_scores", _struct(("review_scores_rating", _L))),
    ("reviews", T.ArrayType(_struct(("_id", _S), ("date", T.TimestampType()), ("comments", _S)))),
)

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def key_variant(v: Column) -> Column:
    return F.try_variant_get(v, '$["_id"]', "variant")


def classify(export_docs: DataFrame) -> DataFrame:
    """Every export row with its parsed document ``v``, its key text and the
    reason it is set aside (null when it is kept)."""
    parsed = parse_documents(export_docs)
    is_object = F.col("v").isNotNull()
    kv = key_variant(F.col("v"))
    reason = (
        F.when(~is_object, F.lit("unparseable"))
        .when(kv.isNull(), F.lit("missing_key"))
        .when(F.is_variant_null(kv), F.lit("null_key"))
    )
    return parsed.select(
        "line_id",
        "file",
        "doc",
        "v",
        reason.alias("reason"),
        F.when(reason.isNull(), F.try_variant_get(kv, "$", "string")).alias("key"),
        F.coalesce(
            F.when(reason.isNull() & present(kv), F.schema_of_variant(kv).rlike(_NUMBER_TYPES)), F.lit(False)
        ).alias("numeric_key"),
    )


def export_quarantine(export_docs: DataFrame) -> DataFrame:
    """The rows a load must set aside, each with its reason."""
    return classify(export_docs).where(F.col("reason").isNotNull()).select("line_id", "file", "reason")


def export_key_audit(export_docs: DataFrame) -> DataFrame:
    """Per file: documents, rows set aside by reason, numeric keys, distinct keys
    and keys that occur in more than one row."""
    c = classify(export_docs)
    per_file = c.groupBy("file").agg(
        F.count(F.lit(1)).alias("docs"),
        F.count_if(F.col("reason") == "unparseable").alias("unparseable"),
        F.count_if(F.col("reason") == "missing_key").alias("missing_key"),
        F.count_if(F.col("reason") == "null_key").alias("null_key"),
        F.count_if("numeric_key").alias("numeric_keys"),
    )
    per_key = c.where(F.col("reason").isNull()).groupBy("file", "key").agg(F.count(F.lit(1)).alias("n"))
    keys = per_key.groupBy("file").agg(
        F.count(F.lit(1)).alias("distinct_keys"), F.count_if(F.col("n") > 1).alias("repeated_keys")
    )
    out = per_file.join(keys, "file", "left")
    return out.select(
        "file", "docs", "unparseable", "missing_key", "null_key", "numeric_keys",
        F.coalesce("distinct_keys", F.lit(0)).alias("distinct_keys"),
        F.coalesce("repeated_keys", F.lit(0)).alias("repeated_keys"),
    )


def export_field_presence(export_docs: DataFrame) -> DataFrame:
    """Per file and top-level field: documents holding the field, and those
    where it is JSON null. Rows that do not parse as an object are skipped."""
    c = classify(export_docs).where(F.col("reason").isNull() | (F.col("reason") != "unparseable"))
    entries = c.select(
        "file", F.explode(F.try_variant_get("v", "$", "map<string,variant>")).alias("field", "value")
    )
    return entries.groupBy("file", "field").agg(
        F.count(F.lit(1)).alias("docs_present"),
        F.count_if(F.is_variant_null("value")).alias("docs_null"),
    )


_KINDS = ("nulls", "texts", "numbers", "booleans", "objects", "arrays")


def nested_fields(documents: DataFrame) -> DataFrame:
    """Per file and path: documents with the field, and its values by kind.

    A path is made of ``/`` and a name for each field, and ``/*`` for the elements of an
    array. ``documents`` has line_id, file and the parsed document ``v``. Values are opened
    level by level, so documents may be of any depth.
    """
    as_object, as_array = (F.try_variant_get("v", "$", kind) for kind in ("map<string,variant>", "array<variant>"))
    name = F.replace(F.replace(F.replace("name", F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")), F.lit("*"), F.lit("~2"))
    level, levels = documents.select("file", "line_id", F.lit("").alias("path"), "v"), []
    while True:
        members = level.select("file", "line_id", "path", F.explode(as_object).alias("name", "v")).withColumn("path", F.concat("path", F.lit("/"), name))
        elements = level.select("file", "line_id", F.concat("path", F.lit("/*")).alias("path"), F.explode(as_array).alias("v"))
        level = cut_lineage(members.select(*level.columns).unionByName(elements))
        if level.isEmpty():
            break
        scalar = F.schema_of_variant("v")
        kind = (
            F.when(F.is_variant_null("v"), "nulls").when(as_object.isNotNull(), "objects").when(as_array.isNotNull(), "arrays")
            .when(scalar == "STRING", "texts").when(scalar == "BOOLEAN", "booleans").otherwise("numbers")
        )
        levels.append(level.select("file", "path", "line_id", kind.alias("kind")))
    if not levels:
        return documents.select("file", F.lit("").alias("path"), *(F.lit(0).cast("bigint").alias(c) for c in ("docs", *_KINDS))).limit(0)
    values = reduce(DataFrame.unionByName, levels)
    by_document = values.groupBy("file", "path", "line_id").agg(*(F.count_if(F.col("kind") == k).alias(k) for k in _KINDS))
    return by_document.groupBy("file", "path").agg(F.count("*").alias("docs"), *(F.sum(k).alias(k) for k in _KINDS))


def export_nested_schema(export_docs: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Every field of the exported documents at any depth, with the kinds of its values.

    The documents are written to ``table_dir`` as VARIANT, which keeps all fields and values
    whatever their names; rows that are not one JSON object go to ``quarantine_dir``. Fails
    when no document is left.
    """
    parsed = parse_documents(export_docs)
    parsed.where("v is null").select("line_id", "file").write.parquet(quarantine_dir)
    parsed.where("v is not null").select("line_id", "file", F.col("v").alias("doc")).write.parquet(table_dir)
    documents = export_docs.sparkSession.read.parquet(table_dir)
    if documents.isEmpty():
        raise ValueError("no document to load")
    return nested_fields(documents.withColumnRenamed("doc", "v"))


def kept_documents(export_docs: DataFrame, file: str) -> DataFrame:
    """Rows of one export file that are not set aside."""
    return classify(export_docs).where((F.col("file") == file) & F.col("reason").isNull())


def decode_dimension_docs(export_docs: DataFrame) -> DataFrame:
    """Every kept dimension document as typed, flattened columns; repeats kept."""
    rows = kept_documents(export_docs, DIMENSIONS_FILE)
    v = F.col("v")
    cols = dict(zip([f.name for f in DIMENSION_DOC.fields], decode_document(v, DIMENSION_DOC)))
    d = rows.select("line_id", *cols.values())
    return d.select(
        "line_id",
        "_id",
        "cancellation_policy",
        "summary",
        "amenities",
        F.col("address.market").alias("market"),
        F.col("address.country").alias("country"),
        F.col("host.host_id").alias("host_id"),
        F.col("host.host_name").alias("host_name"),
        F.col("host.host_is_superhost").alias("host_is_superhost"),
        F.col("host.host_listings_count").alias("host_listings_count"),
        "minimum_nights",
    )


def decode_fact_docs(export_docs: DataFrame) -> DataFrame:
    """Every kept fact document as typed columns; repeats kept."""
    rows = kept_documents(export_docs, FACTS_FILE)
    d = rows.select("line_id", *decode_document(F.col("v"), FACT_DOC))
    return d.select(
        "line_id",
        "_id",
        "last_scraped",
        "first_review",
        "accommodates",
        "number_of_reviews",
        "price",
        F.col("availability.availability_365").alias("availability_365"),
        F.col("review_scores.review_scores_rating").alias("review_scores_rating"),
        F.when(F.col("reviews").isNotNull(), F.size("reviews")).cast("int").alias("review_count"),
    )


def export_snapshot_drift(export_docs: DataFrame, listings: DataFrame) -> DataFrame:
    """Per file and field: kept documents matched to a listing by key, how many
    of them differ from the listing (a null on one side is a difference), and
    how many match no listing. Identical repeated documents count once."""
    current = listings.select(
        F.col("_id").alias("key"),
        F.col("cancellation_policy").alias("l_cancellation_policy"),
        F.col("address.market").alias("l_market"),
        F.col("host.host_id").alias("l_host_id"),
        F.col("price").alias("l_price"),
        F.col("number_of_reviews").alias("l_number_of_reviews"),
        F.col("availability.availability_365").alias("l_availability_365"),
        F.lit(True).alias("matched"),
    )
    dims = decode_dimension_docs(_distinct_docs(export_docs, DIMENSIONS_FILE)).select(
        F.lit(DIMENSIONS_FILE).alias("file"),
        F.col("_id").alias("key"),
        "cancellation_policy",
        "market",
        "host_id",
        F.lit(None).cast("decimal(18,2)").alias("price"),
        F.lit(None).cast("bigint").alias("number_of_reviews"),
        F.lit(None).cast("bigint").alias("availability_365"),
    )
    facts = decode_fact_docs(_distinct_docs(export_docs, FACTS_FILE)).select(
        F.lit(FACTS_FILE).alias("file"),
        F.col("_id").alias("key"),
        F.lit(None).cast("string").alias("cancellation_policy"),
        F.lit(None).cast("string").alias("market"),
        F.lit(None).cast("string").alias("host_id"),
        "price",
        "number_of_reviews",
        "availability_365",
    )
    docs = dims.unionByName(facts).join(current, "key", "left")
    matched = F.coalesce(F.col("matched"), F.lit(False))

    def changed(field: str) -> Column:
        return F.count_if(matched & ~F.col(field).eqNullSafe(F.col(f"l_{field}")))

    fields = ["cancellation_policy", "market", "host_id", "price", "number_of_reviews", "availability_365"]
    wide = docs.groupBy("file").agg(
        F.count_if(matched).alias("compared"),
        F.count_if(~matched).alias("unmatched"),
        *[changed(f).alias(f"changed_{f}") for f in fields],
    )
    per_file = {DIMENSIONS_FILE: fields[:3], FACTS_FILE: fields[3:]}
    rows = wide.select(
        "file",
        "compared",
        "unmatched",
        F.explode(
            F.when(
                F.col("file") == DIMENSIONS_FILE,
                F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"changed_{f}").alias("changed")) for f in per_file[DIMENSIONS_FILE]]),
            ).otherwise(
                F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"changed_{f}").alias("changed")) for f in per_file[FACTS_FILE]])
            )
        ).alias("c"),
    )
    return rows.select("file", F.col("c.field").alias("field"), "compared", F.col("c.changed").alias("changed"), "unmatched")


def _distinct_docs(export_docs: DataFrame, file: str) -> DataFrame:
    """Export rows of one file with identical document text counted once (the
    smallest line id stands for its copies)."""
    rows = export_docs.where(F.col("file") == file)
    return rows.groupBy("file", "doc").agg(F.min("line_id").alias("line_id"))


def decode_for_publish(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Kept documents decoded against a full dataset schema.

    Fields no schema lists are kept in one ``unlisted_fields`` column, a map
    from the field's path to its JSON text (empty when there are none), so
    the published table has the same schema whatever the documents hold, and
    no field list has to be gathered first. A path joins names and array
    positions (from 0) with dots, as in ``host.about`` or ``reviews.0.language``;
    a dot within a name is written ``\\.``.
    """
    v = F.col("v")
    unlisted = F.map_from_entries(_unlisted(v, schema, F.lit("")))
    return rows.select(*decode_document(v, schema), unlisted.alias("unlisted_fields"))


def _unlisted(v: Column, dtype: T.DataType, prefix: Column) -> Column:
    """(path, JSON text) of each field in ``v`` that ``dtype`` does not list, at any depth."""
    none = F.array().cast("array<struct<path:string,value:string>>")
    if isinstance(dtype, T.ArrayType):
        if not isinstance(dtype.elementType, (T.StructType, T.ArrayType)):
            return none
        items = F.try_variant_get(v, "$", "array<variant>")
        below = F.transform(
            items, lambda x, i: _unlisted(x, dtype.elementType, F.concat(prefix, i.cast("string"), F.lit(".")))
        )
        return F.coalesce(F.flatten(below), none)
    known = [f.name for f in dtype.fields]
    others = F.map_filter(F.try_variant_get(v, "$", "map<string,variant>"), lambda name, x: ~name.isin(*known))
    here = F.transform(
        F.map_entries(others),
        lambda e: F.struct(
            F.concat(prefix, F.replace(e["key"], F.lit("."), F.lit("\\."))).alias("path"),
            F.to_json(e["value"]).alias("value"),
        ),
    )
    below = [
        _unlisted(F.try_variant_get(v, f'$["{f.name}"]', "variant"), f.dataType, F.concat(prefix, F.lit(f"{f.name}.")))
        for f in dtype.fields
        if isinstance(f.dataType, (T.StructType, T.ArrayType))
    ]
    return F.concat(F.coalesce(here, none), *below)


__all__ = [
    "classify",
    "decode_dimension_docs",
    "decode_fact_docs",
    "export_field_presence",
    "export_key_audit",
    "export_quarantine",
    "export_snapshot_drift",
]


_CLASSIFIED_SQL = """
WITH r AS (
  SELECT line_id, file, CASE WHEN coalesce(json_valid(doc), false) THEN doc END AS vdoc FROM export_docs
), c AS (
  SELECT line_id, file, vdoc AS doc,
         CASE WHEN vdoc IS NULL OR json_type(vdoc) <> 'OBJECT' THEN 'unparseable'
              WHEN NOT json_exists(vdoc, '$._id') THEN 'missing_key'
              WHEN json_type(vdoc, '$._id') = 'NULL' THEN 'null_key' END AS reason
  FROM r
)"""

EXPORT_QUARANTINE_SQL = _CLASSIFIED_SQL + """
SELECT line_id, file, reason FROM c WHERE reason IS NOT NULL
"""

EXPORT_KEY_AUDIT_SQL = _CLASSIFIED_SQL + """,
k AS (SELECT file, json_extract_string(doc, '$._id') AS key, count(*) AS n FROM c WHERE reason IS NULL GROUP BY 1, 2),
kf AS (SELECT file, count(*) AS distinct_keys, count(*) FILTER (WHERE n > 1) AS repeated_keys FROM k GROUP BY 1)
SELECT c.file, count(*) AS docs,
       count(*) FILTER (WHERE reason = 'unparseable') AS unparseable,
       count(*) FILTER (WHERE reason = 'missing_key') AS missing_key,
       count(*) FILTER (WHERE reason = 'null_key') AS null_key,
       count(*) FILTER (WHERE reason IS NULL AND json_type(doc, '$._id') IN ('UBIGINT', 'BIGINT', 'DOUBLE')) AS numeric_keys,
       coalesce(any_value(kf.distinct_keys), 0) AS distinct_keys, coalesce(any_value(kf.repeated_keys), 0) AS repeated_keys
FROM c LEFT JOIN kf USING (file)
GROUP BY c.file
"""

EXPORT_FIELD_PRESENCE_SQL = _CLASSIFIED_SQL + """
SELECT file, field, count(*) AS docs_present,
       count(*) FILTER (WHERE json_type(doc, '$."' || field || '"') = 'NULL') AS docs_null
FROM (SELECT file, doc, unnest(json_keys(doc)) AS field FROM c WHERE reason IS NULL OR reason <> 'unparseable')
GROUP BY 1, 2
"""
