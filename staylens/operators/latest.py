"""Latest version per key, as a partial aggregation.

Picking the newest version of each key with a window would sort every key's
versions in one task; ``max_by`` over an ordering struct merges map-side
instead, so a key with very many versions costs no more than any other. The
result does not depend on input order or batching: applying the same versions
again, in any split, picks the same winner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: Sequence[Column], keep: Sequence[str]) -> DataFrame:
    """One row per ``key``: the ``keep`` columns of the row with the greatest ``order``.

    ``order`` is compared left to right; it must be total within a key (end it
    with a unique column) for the winner to be deterministic.
    """
    record = F.struct(*[F.col(c).alias(c) for c in keep])
    ordering = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)])
    picked = df.groupBy(key).agg(F.max_by(record, ordering).alias("__r"))
    return picked.select(key, *[F.col(f"__r.{c}").alias(c) for c in keep])
