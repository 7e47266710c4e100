"""Exact ratio and rounding helpers.

Every reported ratio is a ratio of sums computed after grouping, rounded
half-up, and NULL when the denominator is zero.  Counts are widened to
decimal before dividing so the division is exact decimal arithmetic rather
than floating point (a double would turn 1.005 into 1.00).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def exact(col: Column | str) -> Column:
    """A whole-number column as decimal(20,0), so later division stays exact."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(DecimalType(20, 0))


def ratio(num: Column, den: Column, scale: int, precision: int = 18, times: int | None = None) -> Column:
    """round_half_up(num * times / den, scale) as decimal(precision, scale); NULL if den is 0."""
    numerator = num * F.lit(times) if times is not None else num
    quotient = F.try_divide(numerator, den)
    return F.round(quotient, scale).cast(DecimalType(precision, scale))


def pct_change(delta: Column, base: Column, scale: int = 1) -> Column:
    """100 * delta / base rounded half-up; NULL when the base is 0."""
    return ratio(delta, base, scale, times=100)


def round_to(col: Column, scale: int, precision: int) -> Column:
    return F.round(col, scale).cast(DecimalType(precision, scale))
