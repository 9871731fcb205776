"""The previous row of the same key in a total order, safe for hot keys.

``lag`` over a window partitioned by the key sorts all rows of a key in one
task, and one key may hold a large share of all rows. Here the order is cut
into periods (months, say): a window covers one period of one key, and the
first row of a period takes the last row of the key's period before it, from a
table with one row per key and period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame, key: str, order: Sequence[Column], values: Sequence[str], period: Column
) -> DataFrame:
    """``df`` with ``has_prev`` and ``prev_<value>`` columns from the key's previous row.

    ``order`` is a total order within a key, nulls first; ``period`` never
    decreases along it. Rows with a null key form one key.
    """
    rows = df.withColumn("__period", period)
    last = rows.groupBy(F.col(key).alias("__key"), F.col("__period").alias("__of")).agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("__last")
    )
    earlier = last.select(
        "__key", "__of", F.lag("__last").over(Window.partitionBy("__key").orderBy("__of")).alias("__before")
    )
    within = Window.partitionBy(key, "__period").orderBy(*order)
    stepped = rows.withColumn("__prev", F.lag(F.struct(*values)).over(within))
    same = F.col(key).eqNullSafe(F.col("__key")) & F.col("__period").eqNullSafe(F.col("__of"))
    previous = F.coalesce("__prev", "__before")
    return stepped.join(earlier, same).select(
        *df.columns, previous.isNotNull().alias("has_prev"), *[previous[v].alias(f"prev_{v}") for v in values]
    )
