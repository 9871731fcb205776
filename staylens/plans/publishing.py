"""Publishing decoded exports as whole-table replacements, with an audit.

A load decodes one export file, sets aside rows that cannot be loaded (with
their line id and reason), counts identical documents once, writes a new
version of the table, audits it, and only then makes it live. It fails, and
leaves the previous version live, when nothing remains or when two different
documents share a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.latest import latest_per_key
from staylens.plans.exports import DIMENSIONS_FILE, FACTS_FILE, classify, decode_dimension_docs, decode_for_publish
from staylens.plans.quality import dimension_preview
from staylens.schema import dataset_schema
from staylens.session import cut_lineage
from staylens.sources.changed import apply_changes, read_changed, row_changes
from staylens.sources.published import publish, read_published, unique_key_audit

AUDIT_COLUMNS = "docs_read bigint, docs_rejected bigint, repeats_dropped bigint, docs_written bigint, keys_stored bigint"


class PublishError(RuntimeError):
    """The new version was rejected; the previous one stays live."""


def publish_export(export_docs: DataFrame, file: str, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Decode one export file and replace the table in ``table_dir``; returns the audit row."""
    dataset = "dimensions" if file == DIMENSIONS_FILE else "facts"
    schema = dataset_schema(dataset)
    rows = classify(export_docs.where(F.col("file") == file))
    rows.where(F.col("reason").isNotNull()).select("line_id", "file", "reason").write.mode("errorifexists").parquet(
        quarantine_dir
    )
    # Counted without parsing the documents once more.
    read = export_docs.where(F.col("file") == file).count()
    rejected = export_docs.sparkSession.read.parquet(quarantine_dir).count()
    kept = rows.where(F.col("reason").isNull())
    distinct_docs = kept.dropDuplicates(["doc"])
    decoded = decode_for_publish(distinct_docs, schema)
    stored = {}

    def audit(written: DataFrame) -> None:
        got = written.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("_id").alias("k")).first()
        stored.update(n=got["n"], k=got["k"])
        if got["n"] == 0:
            raise PublishError(f"no loadable document in {file}")
        if got["k"] != got["n"]:
            raise PublishError(f"{got['n'] - got['k']} keys of {file} hold different documents")

    publish(decoded, table_dir, audit)
    row = (read, rejected, read - rejected - stored["n"], stored["n"], stored["k"])
    return export_docs.sparkSession.createDataFrame([row], AUDIT_COLUMNS)


def publish_dimensions(export_docs: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Replace the published dimension table from the dimension export."""
    return publish_export(export_docs, DIMENSIONS_FILE, table_dir, quarantine_dir)


def publish_facts(export_docs: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Replace the published fact table from the fact export."""
    return publish_export(export_docs, FACTS_FILE, table_dir, quarantine_dir)


def preview_published(spark, table_dir: str, n: int = 1) -> DataFrame:
    """The repeatable preview of a published dimension table."""
    return dimension_preview(read_published(spark, table_dir), n)


#: The compared fields of a listing's dimensions, and where the collection holds them.
FLAT_DIMENSIONS = {
    "cancellation_policy": "cancellation_policy",
    "summary": "summary",
    "amenities": "amenities",
    "minimum_nights": "minimum_nights",
    "market": "address.market",
    "country": "address.country",
    "host_id": "host.host_id",
    "host_name": "host.host_name",
    "host_is_superhost": "host.host_is_superhost",
    "host_listings_count": "host.host_listings_count",
}


def publish_flat_dimensions(export_docs: DataFrame, table_dir: str) -> None:
    """Publish the exported dimensions as a table that takes in changes; of documents with one
    key the last line counts."""
    documents = decode_dimension_docs(export_docs)
    newest = latest_per_key(documents, "_id", [F.col("line_id")], list(FLAT_DIMENSIONS))
    publish(newest, f"{table_dir}/base", unique_key_audit("_id"))


def publish_dimension_changes(listings: DataFrame, table_dir: str) -> DataFrame:
    """Bring the table of ``publish_flat_dimensions`` up to date with the collection.

    Only listings that were added, changed or removed are written. Returns them as
    (_id, change, changed_fields). Fails on an empty collection, as that would remove every row.
    """
    if listings.isEmpty():
        raise PublishError("the collection is empty")
    wanted = listings.select("_id", *(F.col(path).alias(name) for name, path in FLAT_DIMENSIONS.items()))
    changes = cut_lineage(row_changes(read_changed(listings.sparkSession, table_dir, "_id"), wanted, "_id"))
    apply_changes(changes, table_dir, "_id")
    return changes.drop("row")
