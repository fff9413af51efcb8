"""Exact money arithmetic on decimals.

Amounts are summed as decimals (never doubles) and ratios are rounded half up, away from
zero, which is what Spark's decimal ``round`` does.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Result type of money totals and money ratios.
MONEY = DecimalType(18, 2)


def money_sum(col: Column | str) -> Column:
    """Exact sum of a money column as ``decimal(18,2)``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(MONEY)


def divide_half_up(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half up to ``scale`` places as ``decimal(18,scale)``.

    The numerator has at most ``scale`` places and the denominator is a whole number.  Both are
    divided as whole numbers of the smallest unit, so the result is rounded once; a zero or null
    denominator gives null.
    """
    whole = DecimalType(38, 0)
    units = (numerator.cast(DecimalType(28, scale)) * F.lit(10**scale)).cast(whole)
    by = denominator.cast(whole)
    twice = F.call_function("div", 2 * F.abs(units) + F.abs(by), 2 * F.abs(by))
    rounded = F.when(F.signum(units) * F.signum(by) < 0, -twice).otherwise(twice)
    return F.when(by != 0, (rounded.cast(whole) * F.lit(Decimal(1).scaleb(-scale))).cast(DecimalType(18, scale)))
