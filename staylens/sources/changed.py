"""Published tables that take in changes without being written anew.

A table has two parts, each published by itself: ``base`` with whole rows, and ``changes``
with one entry for each key that changed since, holding its new row or none where it was
removed. Reading puts the two together. When the changes grow beyond a share of the base
they are folded into it. Applying an entry twice gives the same rows, so the table reads the
same at every moment of a fold, and after a failure at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.sources.published import current_version, publish, read_published, unique_key_audit

#: Changes are folded into the base above this share of its rows.
FOLD_SHARE = 0.1


def row_changes(stored: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """What turns ``stored`` into ``wanted``: (key, change, changed_fields, row).

    ``change`` is insert, delete or update. ``changed_fields`` names the differing fields of an
    update in ascending order; two nulls are equal. ``row`` holds the wanted fields, null for a
    delete. Equal rows are left out. Both tables have the columns of ``wanted`` and unique keys.
    """
    fields = sorted(c for c in wanted.columns if c != key)
    old, new = (t.select(key, F.struct(*fields).alias(name)) for t, name in ((stored, "old"), (wanted, "row")))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"row.{c}")), F.lit(c)) for c in fields]))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("row").isNull(), "delete").when(F.size(differing) > 0, "update")
    changed = old.join(new, key, "full_outer").select(key, change.alias("change"), differing.alias("changed_fields"), "row")
    return changed.where("change is not null").withColumn("changed_fields", F.when(F.col("change") == "update", F.col("changed_fields")))


def read_changed(spark: SparkSession, table_dir: str, key: str) -> DataFrame:
    """The table as it is now."""
    base = read_published(spark, f"{table_dir}/base")
    if current_version(spark, f"{table_dir}/changes") is None:
        return base
    changes = read_published(spark, f"{table_dir}/changes")
    rows = changes.where("row is not null").select(key, "row.*")
    return base.join(changes, key, "left_anti").unionByName(rows)


def apply_changes(changes: DataFrame, table_dir: str, key: str) -> None:
    """Take the entries of ``row_changes`` into the table; rows of other keys are not written.

    Fails, and leaves the table as it was, when a key is null or has two entries.
    """
    spark, folder = changes.sparkSession, f"{table_dir}/changes"
    entries = changes.select(key, "row")
    if entries.isEmpty():
        return
    if current_version(spark, folder) is not None:
        entries = read_published(spark, folder).join(entries, key, "left_anti").unionByName(entries)
    publish(entries, folder, unique_key_audit(key))
    if read_published(spark, folder).count() > FOLD_SHARE * read_published(spark, f"{table_dir}/base").count():
        publish(read_changed(spark, table_dir, key), f"{table_dir}/base", unique_key_audit(key))
        publish(read_published(spark, folder).limit(0), folder)
