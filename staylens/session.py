"""Where jobs keep their outputs and lineage cuts.

Jobs that write tables or checkpoint state need a folder every executor can
reach. The cluster names it in ``spark.checkpoint.dir``; jobs read it from the
session. Where it is unset, a folder under the warehouse, which executors share
too, takes its place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, without a trailing slash."""
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def cut_lineage(table: DataFrame) -> DataFrame:
    """``table`` computed once and read back from the shared checkpoint folder."""
    checkpoint_root(table.sparkSession)
    return table.checkpoint()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/staylens/{name}-{uuid.uuid4().hex}"
