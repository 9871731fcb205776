"""Published tables replaced as a whole, with the old version readable until the switch.

A table lives in a folder holding one sub-folder per version and a small
``_CURRENT`` marker naming the live version. A refresh writes a new version
beside the old one, audits it, and only then rewrites the marker, so a failed
write or audit leaves the previous version live and unchanged. Readers resolve
the marker first. The marker is written through Hadoop's FileSystem API, so the
table may live on any store the cluster reaches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MARKER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Name of the live version folder, or None when nothing is published yet."""
    fs, _, jvm = _fs(spark, table_dir)
    marker = jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{MARKER}")
    if not fs.exists(marker):
        return None
    stream = fs.open(marker)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine().strip()
    finally:
        stream.close()


def _write_marker(spark: SparkSession, table_dir: str, version: str) -> None:
    fs, _, jvm = _fs(spark, table_dir)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{table_dir}/.{MARKER}-{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(version.encode("utf-8")))
    finally:
        out.close()
    marker = jvm.org.apache.hadoop.fs.Path(f"{table_dir}/{MARKER}")
    # An overwriting rename replaces the marker in one step, so readers see
    # either the old version or the new one.
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        marker.toUri(), spark.sparkContext._jsc.hadoopConfiguration()
    )
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(tmp, marker, options)


def read_published(spark: SparkSession, table_dir: str) -> DataFrame:
    """The live version of a published table."""
    version = current_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"nothing published in {table_dir}")
    return spark.read.parquet(f"{table_dir}/{version}")


def publish(
    df: DataFrame,
    table_dir: str,
    audit: Callable[[DataFrame], None] | None = None,
) -> str:
    """Write ``df`` as a new version, run ``audit`` on what was written, then switch.

    ``audit`` raises to reject the version; the previous version then stays
    live. Returns the new version's name.
    """
    spark = df.sparkSession
    version = f"v-{uuid.uuid4().hex}"
    path = f"{table_dir}/{version}"
    df.write.mode("errorifexists").parquet(path)
    if audit is not None:
        audit(spark.read.parquet(path))
    _write_marker(spark, table_dir, version)
    return version


def unique_key_audit(key: str) -> Callable[[DataFrame], None]:
    """An audit that rejects an empty version or one with a null or repeated key."""

    def audit(written: DataFrame) -> None:
        from pyspark.sql import functions as F

        got = written.agg(
            F.count(F.lit(1)).alias("n"), F.count(key).alias("keyed"), F.count_distinct(key).alias("k")
        ).first()
        if got["n"] == 0:
            raise ValueError("refusing to publish an empty table")
        if got["keyed"] != got["n"]:
            raise ValueError(f"{got['n'] - got['keyed']} rows without {key}")
        if got["k"] != got["n"]:
            raise ValueError(f"{got['n'] - got['k']} repeated values of {key}")

    return audit


AUDIT_SCHEMA = "records_read bigint, records_written bigint, keys_stored bigint"


def key_audit(df: DataFrame, key: str) -> DataFrame:
    """One row: records, records with a key, and distinct keys."""
    from pyspark.sql import functions as F

    return df.agg(
        F.count(F.lit(1)).alias("records"), F.count(key).alias("keyed"), F.count_distinct(key).alias("distinct_keys")
    )


def load_audit(source: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """One row comparing a stored table with the records it was loaded from.

    Fails when the source is empty, when records were lost or added, or when a
    stored key is null, repeated or not in the source.
    """
    read, written = key_audit(source, key).first(), key_audit(stored, key).first()
    unknown = stored.join(source, key, "left_anti").count()
    row = (read["records"], written["records"], written["distinct_keys"])
    if not row[0]:
        raise ValueError("the source is empty")
    if len(set(row)) > 1 or unknown:
        raise ValueError(f"{row[0]} records read, {row[1]} stored under {row[2]} keys, {unknown} of them not in the source")
    return source.sparkSession.createDataFrame([row], "source_records bigint, stored_records bigint, stored_keys bigint")


def refresh(df: DataFrame, table_dir: str, key: str) -> DataFrame:
    """Replace a published table with ``df`` as a whole and return the audit row.

    The new version is written beside the live one and audited (not empty, no
    null or repeated key, as many records stored as read) before the switch;
    any failure leaves the previous version live.
    """
    read = key_audit(df, key).first()
    unique = unique_key_audit(key)

    def audit(written: DataFrame):
        records = written.count()
        if records != read["records"]:
            raise ValueError(f"read {read['records']} records but {records} were written")
        return unique(written)

    publish(df, table_dir, audit)
    stored = key_audit(read_published(df.sparkSession, table_dir), key).first()
    row = (read["records"], stored["records"], stored["distinct_keys"])
    return df.sparkSession.createDataFrame([row], AUDIT_SCHEMA)
