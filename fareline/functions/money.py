"""Exact money arithmetic.

Spark keeps decimal products exact as long as the result fits 38 digits:
``decimal(21,9) * decimal(16,9)`` is ``decimal(38,18)``, so a converted price
is rounded once, to cents, half away from zero. Means of money columns are
computed from exact sums and counts with integer arithmetic, so a mean rounded
to nine places is never rounded twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareline.schemas import EUR, MEAN, RATE


def default_rate() -> Column:
    """The rate used when no exchange rate matches: exactly 1."""
    return F.lit(1).cast(RATE)


def to_eur(price: Column, rate: Column) -> Column:
    """``round(price * rate, 2)`` half away from zero, as ``decimal(21,2)``."""
    return F.round(price * rate, 2).cast(EUR)


def exact_mean(total: Column, count: Column, scale: int = 9) -> Column:
    """``total / count`` rounded half away from zero to ``scale`` places.

    ``total`` is a decimal with at most ``scale`` places and ``count`` a whole
    number; NULL when either is NULL or the count is 0. The quotient is formed
    from whole numbers (``total`` shifted to ``scale`` places) with an exact
    remainder, so no intermediate rounding happens.
    """
    numer = (total * F.lit(10**scale)).cast("decimal(38,0)")
    denom = count.cast("decimal(38,0)")
    magnitude = F.abs(numer)
    remainder = magnitude % denom
    whole = ((magnitude - remainder) / denom).cast("decimal(38,0)")
    rounded = whole + F.when(remainder * 2 >= denom, F.lit(1)).otherwise(F.lit(0))
    signed = F.when(numer < 0, -rounded).otherwise(rounded)
    # decimal(28,0) * decimal(p,scale) stays within 38 digits, so the shift is exact.
    unit = F.lit(Decimal(1).scaleb(-scale))
    value = (signed.cast("decimal(28,0)") * unit).cast(MEAN)
    return F.when(denom.isNull() | (denom == 0) | numer.isNull(), F.lit(None).cast(MEAN)).otherwise(value)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Floating-point ratio, NULL when either side is NULL or the divisor is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
