"""Top-k rows per group without sorting a whole group in one task.

A window partitioned by a hot group (one market may hold a quarter of all
listings) would sort that whole group in a single task. For a rank filter
``row_number() <= k`` Spark plans a partial group limit before the shuffle:
every map task keeps only its own top k of each group, so at most
``k x map tasks`` rows of a group are shuffled and sorted. That holds up to
``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default); for
larger k each group is first cut into hashed slices, ranked per slice, and
only the slice winners are ranked per group. Both ways are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP_LIMIT_THRESHOLD = 1000


def _rank_and_keep(df: DataFrame, partition: Sequence, order: Sequence[Column], k: int, rank_col: str) -> DataFrame:
    ranked = df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*partition).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= k)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    spread_col: str,
    buckets: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order), with a rank column.

    ``spread_col`` (a unique key) slices groups when k is above the partial
    group-limit threshold.
    """
    if k > GROUP_LIMIT_THRESHOLD:
        sliced = df.withColumn("__slice", F.pmod(F.xxhash64(F.col(spread_col)), F.lit(buckets)))
        df = _rank_and_keep(sliced, [*group_cols, "__slice"], order, k, "__r1").drop("__r1", "__slice")
    return _rank_and_keep(df, group_cols, order, k, rank_col)
