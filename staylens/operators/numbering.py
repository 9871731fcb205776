"""Consecutive numbers for the rows of a table, given in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.session import cut_lineage


def numbered(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """``rows`` with a column ``name``: their places from 1 in the order of the columns ``order``.

    Rows must differ in these columns, so equal tables get equal numbers. Each partition
    numbers a range of its own; only the sizes of the partitions meet in one place.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id()
    placed = cut_lineage(ranged.select("*", F.shiftright(place, 33).alias("__part"), place.bitwiseAND((1 << 33) - 1).alias("__at")))
    sizes = placed.groupBy("__part").agg(F.count("*").alias("__size"))
    before = F.sum("__size").over(Window.orderBy("__part")) - F.col("__size")
    offsets = sizes.select("__part", before.alias("__before"))
    return placed.join(F.broadcast(offsets), "__part").select(*rows.columns, (F.col("__before") + F.col("__at") + 1).alias(name))
