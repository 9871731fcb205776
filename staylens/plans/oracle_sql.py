"""Building blocks for the DuckDB SQL that tests compare the reports with.

Rounding in the SQL uses whole numbers: ``(2*c + n) // (2*n)`` for the mean of
``n`` values summing to ``c`` hundredths, which rounds halves away from zero
exactly, as the Spark side does.
"""

from __future__ import annotations


def mean2(value: str, value_places: int = 2) -> str:
    """DuckDB: exact mean of ``value`` rounded to 2 places, halves away from zero."""
    c = f"CAST(sum({value} * {10 ** value_places}) AS HUGEINT) * 100"
    n = f"CAST(count({value}) AS HUGEINT) * {10 ** value_places}"
    return (
        f"CASE WHEN count({value}) = 0 THEN NULL ELSE "
        f"CAST(sign({c}) * ((2 * abs({c}) + {n}) // (2 * {n})) AS DOUBLE) / 100.0 END"
    )


def pct2(part: str, whole: str) -> str:
    """DuckDB: part x 100 / whole rounded to 2 places, halves away from zero."""
    a = f"CAST({part} AS HUGEINT) * 10000"
    b = f"CAST({whole} AS HUGEINT)"
    return f"CAST((2 * {a} + {b}) // (2 * {b}) AS DOUBLE) / 100.0"
