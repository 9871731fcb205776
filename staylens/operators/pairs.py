"""Most frequent co-occurring pairs in sets, computed exactly with pruning.

Counting every pair of every set costs the square of the set sizes. A pair is
never more frequent than its rarer member, which gives an exact pruning rule.
Pairs among the most frequent items are counted first; the k-th of them holds
in ``least`` sets. No pair in that many sets or more has a member in fewer, so
a second count among the items in at least ``least`` sets gives the answer.

Item frequencies stay in a table. The pair list of a set is built by Spark's
array functions inside the task, and pair counts merge map-side before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import cut_lineage


def _pairs_of(sorted_items):
    """All (a, b) with a before b in a sorted array, as an array of structs."""
    n = F.size(sorted_items)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.greatest(n - 2, F.lit(-1))),
            lambda i: F.transform(
                F.slice(sorted_items, i + 2, F.greatest(n - i - 1, F.lit(1))),
                lambda y: F.struct(F.element_at(sorted_items, i + 1).alias("first"), y.alias("second")),
            ),
        )
    )


def count_pairs(sets: DataFrame, col: str) -> DataFrame:
    """(first, second, listings) for every pair present; ``col`` holds sorted distinct items."""
    with_pairs = sets.where(F.size(col) >= 2).select(F.explode(_pairs_of(F.col(col))).alias("p"))
    return with_pairs.groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second")).agg(
        F.count(F.lit(1)).alias("listings")
    )


def _top_pairs_among(sets: DataFrame, col: str, kept: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent pairs of the items in ``kept``."""
    # Numbered before the explode, in a step of its own: within one select each item would get a number.
    numbered = sets.withColumn("set", F.monotonically_increasing_id())
    items = numbered.select("set", F.explode(col).alias("item"))
    cut = items.join(kept, "item", "left_semi").groupBy("set").agg(F.array_sort(F.collect_list("item")).alias(col))
    return count_pairs(cut, col).orderBy(F.desc("listings"), "first", "second").limit(k)


def top_pairs(sets: DataFrame, col: str, k: int, start_items: int = 256) -> DataFrame:
    """The ``k`` (at least 1) most frequent pairs, ties by first then second ascending.

    ``col`` holds arrays of distinct, sorted items. ``start_items`` is the number
    of items in the first count; it changes the work, never the result.
    """
    sets = sets.where(F.size(col) >= 2).select(col)
    items = cut_lineage(
        sets.select(F.explode(col).alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    )
    common = items.orderBy(F.desc("n"), "item").limit(start_items)
    found = _top_pairs_among(sets, col, common, k).agg(
        F.count(F.lit(1)).alias("pairs"), F.min("listings").alias("least")
    ).first()
    least = found["least"] if found["pairs"] == k else 1
    return _top_pairs_among(sets, col, items.where(F.col("n") >= least), k)
