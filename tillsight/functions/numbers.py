"""Decimal money types and exact ratio comparisons that avoid floating-point error."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"
WIDE_MONEY = "decimal(38,2)"


def money_sum(amount: Column | str) -> Column:
    """Sum non-null amounts (null if none), cast to `MONEY` so re-aggregation keeps the type."""
    return F.sum(amount).cast(MONEY)


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to `MONEY`, replacing null with zero."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY)


def as_fraction(number: float | Fraction) -> Fraction:
    """Convert to a fraction via the string form, so 0.07 is 7/100, not the nearest double."""
    return Fraction(str(number))


def min_count_for_share(share: float | Fraction, total: int, floor: int = 1) -> int:
    """Return the smallest count that is at least `share` of `total` and at least `floor`."""
    return max(floor, math.ceil(as_fraction(share) * total))


def share_at_least(count: str, total: str, min_share: float | Fraction) -> Column:
    """Check `count / total >= min_share` exactly. `count` and `total` are SQL expressions."""
    threshold = as_fraction(min_share)
    return F.expr(
        f"{_wide_decimal_sql(count)} * {threshold.denominator} >= {_wide_decimal_sql(total)} * {threshold.numerator}"
    )


def lift_at_least(
    count_ab: str, count_a: str, count_b: str, total: str, min_lift: float
) -> Column:
    """Check `count_ab * total / (count_a * count_b) >= min_lift`.

    The comparison is exact, so perfectly independent items meet a threshold of 1.
    """
    return share_at_least(
        f"{_wide_decimal_sql(count_ab)} * {total}",
        f"{_wide_decimal_sql(count_a)} * {count_b}",
        min_lift,
    )


def sortable_ratio(count: str, total: str) -> Column:
    """Compute `count / total` to 25 decimals, enough to sort ratios of counts in the trillions."""
    return F.expr(f"CAST({count} AS DECIMAL(13,0)) / CAST({total} AS DECIMAL(24,0))")


def _wide_decimal_sql(count: str) -> str:
    return f"CAST({count} AS DECIMAL(38,0))"
