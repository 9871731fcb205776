"""Text predicates used by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def non_empty(c: Column) -> Column:
    """Non-null and not the empty string; a lone space passes."""
    return c.isNotNull() & (c != F.lit(""))


def contains_any(text: Column, words: Sequence[str]) -> Column:
    """Whether ``text`` contains any of ``words`` as a plain substring.

    ``%`` and ``_`` in a word stay literal. Null text gives null.
    """
    cond = None
    for w in words:
        term = text.contains(F.lit(w))
        cond = term if cond is None else (cond | term)
    return cond if cond is not None else F.lit(False)


def array_has_keyword(arr: Column, words: Sequence[str]) -> Column:
    """True when some element, lower-cased, contains one of ``words``; never null.

    Null elements never match and a null or empty array gives false.
    """
    return F.coalesce(
        F.exists(arr, lambda x: F.coalesce(contains_any(F.lower(x), words), F.lit(False))),
        F.lit(False),
    )


def label_rank(label: Column, labels: Sequence[str]) -> Column:
    """Position (1-based) of ``label`` in a fixed list; null for unknown labels."""
    expr = None
    for i, v in enumerate(labels, start=1):
        expr = F.when(label == F.lit(v), F.lit(i)) if expr is None else expr.when(label == F.lit(v), F.lit(i))
    return expr


def default_missing(c: Column, default) -> Column:
    """``c``, or ``default`` when it is null."""
    return F.coalesce(c, F.lit(default))
