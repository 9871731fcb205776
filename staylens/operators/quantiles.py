"""Exact per-group medians and quantiles without gathering a group's rows in one place.

Rows are first counted per (group, value); a running count over the distinct
values of each group then locates the middle rank(s). Only distinct values per
group travel to the window, so a hot group costs its number of distinct values,
not its number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, group_cols: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """One row per group: the median of non-null ``value``; the mean of the two
    middle values when the count is even. Decimal inputs stay exact (one more
    decimal place)."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("__n"))
    w_all = Window.partitionBy(*group_cols)
    w_run = w_all.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = counts.select(
        *group_cols,
        value,
        (F.sum("__n").over(w_run) - F.col("__n")).alias("__before"),
        F.sum("__n").over(w_run).alias("__upto"),
        F.sum("__n").over(w_all).alias("__total"),
    )
    lo_rank = F.floor((F.col("__total") + 1) / 2)
    hi_rank = F.floor(F.col("__total") / 2) + 1

    def covers(rank):
        return (F.col("__before") < rank) & (rank <= F.col("__upto"))

    picked = spans.groupBy(*group_cols).agg(
        F.max(F.when(covers(lo_rank), F.col(value))).alias("__lo"),
        F.max(F.when(covers(hi_rank), F.col(value))).alias("__hi"),
    )
    return picked.select(*group_cols, ((F.col("__lo") + F.col("__hi")) / F.lit(2)).alias(out))


def rank_quantiles(
    df: DataFrame, group_cols: Sequence[str], value: str, quantiles: dict[str, float], tolerance: float = 0.01
) -> DataFrame:
    """One row per group: ``count`` and, for each named quantile q, a value of
    the group whose count of values at or below it lies within
    [(q - tolerance) x n, (q + tolerance) x n + 1] whenever any value does.

    The candidate is the value holding rank ceil(q x n). When a block of tied
    values pushes its cumulative count past the upper bound, the next smaller
    distinct value is taken if it still meets the lower bound. Like
    ``exact_median`` this works on per-value counts, so its cost per group is
    the number of distinct values.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("__n"))
    w_all = Window.partitionBy(*group_cols)
    w_ord = w_all.orderBy(value)
    w_run = w_ord.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = counts.select(
        *group_cols,
        value,
        (F.sum("__n").over(w_run) - F.col("__n")).alias("__before"),
        F.sum("__n").over(w_run).alias("__upto"),
        F.sum("__n").over(w_all).alias("__total"),
        F.lag(value).over(w_ord).alias("__prev"),
    )
    aggs = [F.max("__total").alias("count")]
    for name, q in quantiles.items():
        n = F.col("__total")
        rank = F.greatest(F.ceil(n * F.lit(q)), F.lit(1))
        holds = (F.col("__before") < rank) & (rank <= F.col("__upto"))
        too_high = F.col("__upto") > n * F.lit(q + tolerance) + 1
        prev_ok = F.col("__prev").isNotNull() & (F.col("__before") >= n * F.lit(q - tolerance))
        pick = F.when(too_high & prev_ok, F.col("__prev")).otherwise(F.col(value))
        aggs.append(F.max(F.when(holds, pick)).alias(name))
    return spans.groupBy(*group_cols).agg(*aggs)
