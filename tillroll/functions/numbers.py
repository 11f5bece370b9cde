"""Exact sums, means and percentages.

Floating-point and fixed-scale decimal division both lose precision, which can round ties
incorrectly. These helpers round using the integer quotient and its remainder instead.
"""

from decimal import Decimal
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    greatest,
    lit,
    log1p,
    nullif,
    when,
)


class RoundingMode(Enum):
    """Tie-breaking rule for rounding: half-up or half-even."""

    UP = "away from zero"
    EVEN = "to the even digit"


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def rounded_ratio(
    numerator: Column,
    denominator: Column,
    scale: int,
    mode: RoundingMode = RoundingMode.EVEN,
) -> Column:
    """Divide counts or amounts to an exactly rounded decimal; return null on division by zero."""
    dividend = F.abs(numerator).cast("decimal(30,2)")
    divisor = nullif(F.abs(denominator).cast("decimal(30,2)"), lit(0))
    # Adding half the divisor before truncating rounds ties away from zero.
    shifted = dividend * (2 * 10**scale) + divisor
    unscaled_value = call_function("div", shifted, divisor * 2)
    if mode is RoundingMode.EVEN:
        tie_rounded_to_odd = shifted % (divisor * 4) == divisor * 2
        unscaled_value = unscaled_value - tie_rounded_to_odd.cast("int")
    sign = when((numerator < 0) != (denominator < 0), -1).otherwise(1)
    return unscaled_value * sign * lit(Decimal(1).scaleb(-scale))


def percentage(
    part: Column, total: Column, scale: int, mode: RoundingMode = RoundingMode.EVEN
) -> Column:
    """Return ``part`` as an exactly rounded percentage of ``total``, or null if ``total`` is 0."""
    return rounded_ratio(part * 100, total, scale, mode)


def rounded_mean(
    column: str, scale: int, mode: RoundingMode = RoundingMode.EVEN
) -> Column:
    """Return the exactly rounded mean of the non-null values, or null if there are none."""
    return rounded_ratio(F.sum(column), count(column), scale, mode)


def log_scale(value: Column) -> Column:
    """Compute ln(1 + value) for long-tailed metrics, clipping negative values to 0."""
    return log1p(greatest(value.cast("double"), lit(0.0)))
