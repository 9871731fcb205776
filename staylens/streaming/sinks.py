"""Idempotent micro-batch sinks.

Each micro-batch is written to its own ``batch_id=<n>`` folder in overwrite
mode, so a batch replayed after a failure or restart replaces its own output
instead of adding to it. Together with the query's checkpoint (source
offsets and operator state) this gives exactly-once results.

An *update log* holds, for every key, the rows a stateful aggregation emitted
when the key changed; the current table keeps each key's row from its latest
batch. The log is compacted into a published table while the stream runs, so a read
touches that table and the newest batches only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.latest import latest_per_key
from staylens.sources.published import current_version, publish, read_published

BATCH = "batch_id"


def batch_folder(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the same batch overwrites them."""
    df.write.mode("overwrite").parquet(batch_folder(table_dir, batch_id))


def batch_writer(table_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch to ``table_dir``."""

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, table_dir, batch_id)

    return sink


def read_batches(spark: SparkSession, table_dir: str) -> DataFrame:
    """All rows written so far, with the batch that wrote them."""
    return spark.read.parquet(table_dir)


def compacted_dir(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}-compacted"


def _latest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key's row from its latest batch, with that batch."""
    values = [c for c in log.columns if c not in keys]
    packed = log.withColumn("__key", F.struct(*keys))
    latest = latest_per_key(packed, "__key", [F.col(BATCH)], values)
    return latest.select(*[F.col(f"__key.{k}").alias(k) for k in keys], *values)


def _rows_since(spark: SparkSession, table_dir: str) -> DataFrame:
    """The compacted rows and those of the batches since; older batches are not read.

    The newest compacted batch is read again, which changes nothing.
    """
    log = read_batches(spark, table_dir)
    if current_version(spark, compacted_dir(table_dir)) is None:
        return log
    base = read_published(spark, compacted_dir(table_dir))
    newest = base.agg(F.max(BATCH)).first()[0]
    return base.unionByName(log.where(F.col(BATCH) >= (0 if newest is None else newest)))


def compact(spark: SparkSession, table_dir: str, keys: Sequence[str]) -> None:
    """Publish each key's current row of an update log, so that later reads start there.

    The switch is atomic, and compacting again gives the same rows, so a failure or restart
    at any point changes no result.
    """
    publish(_latest(_rows_since(spark, table_dir), keys), compacted_dir(table_dir))


def update_log_writer(table_dir: str, keys: Sequence[str], compact_every: int) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for an update log, compacted after every ``compact_every`` batches."""

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, table_dir, batch_id)
        if (batch_id + 1) % compact_every == 0:
            compact(df.sparkSession, table_dir, keys)

    return sink


def current_rows(spark: SparkSession, table_dir: str, keys: Sequence[str]) -> DataFrame:
    """For an update log: each key's row from the latest batch that touched it."""
    return _latest(_rows_since(spark, table_dir), keys).drop(BATCH)
