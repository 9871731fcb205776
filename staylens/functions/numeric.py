"""Exact rounding of means and ratios.

Averages of money are rounded to two places with halves away from zero. A
double average can land on the wrong side of a half, so the mean is computed
from an exact integer sum and count, and only the rounded result becomes a
double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def round_half_up_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """numerator / denominator rounded to ``places`` decimals, halves away from zero.

    Both operands are whole numbers (longs or integral decimals). The quotient is
    formed with exact integer arithmetic; the result is a double (the nearest
    one to the rounded value while it is below 2**53 units of the last place),
    or null when either side is null or the denominator is zero.
    """
    n = numerator.cast(_WIDE) * F.lit(10**places).cast(_WIDE)
    d = denominator.cast(_WIDE)
    a = (F.abs(n) * F.lit(2) + F.abs(d)).cast(_WIDE)
    b = (F.abs(d) * F.lit(2)).cast(_WIDE)
    magnitude = ((a - a % b) / b).cast(_WIDE)
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(
        signed.cast("double") / F.lit(float(10**places))
    )


def mean_half_up(value: Column, places: int = 2, value_places: int = 2) -> Column:
    """Aggregate: exact mean of the non-null values, rounded to ``places`` decimals.

    ``value_places`` is how many decimals ``value`` carries (2 for money, 0 for
    whole numbers). Null when the group has no value.
    """
    scaled_sum = F.sum((value * F.lit(10**value_places)).cast(_WIDE))
    scaled_count = F.count(value) * F.lit(10**value_places)
    return round_half_up_ratio(scaled_sum, scaled_count, places)


def percent_half_up(part: Column, whole: Column, places: int = 2) -> Column:
    """part x 100 / whole, rounded to ``places`` decimals with halves away from zero."""
    return round_half_up_ratio(part.cast(_WIDE) * F.lit(100), whole, places)


def round_money(value: Column, places: int = 2) -> Column:
    """A decimal rounded to ``places``, halves away from zero, as a double."""
    return F.round(value, places).cast("double")
