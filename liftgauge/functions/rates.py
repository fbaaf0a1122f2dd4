"""Ratio helpers that return null when undefined, rather than an error, NaN or infinity."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, rint, try_divide, try_multiply, when

from liftgauge.functions.numbers import finite_or_null


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning null for a null input, a zero denominator or a non-finite result."""
    return finite_or_null(try_divide(numerator, denominator))


def percent(part: Column | str, total: Column | str, decimals: int) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half away from zero.

    Scaling before dividing ensures that an exact tie such as 12.35 still rounds as a tie.
    """
    return F.round(safe_divide(try_multiply(part, lit(100.0)), total), decimals)


def percent_change(before: Column, after: Column) -> Column:
    """Return the unrounded percentage change from ``before`` to ``after``."""
    return safe_divide(100.0 * (after - before), before)


def to_hundredths(value: Column) -> Column:
    """Scale by 100, giving an exact integer when the value has at most two decimal places.

    Integer addition in doubles is exact up to 2**53. Sums of cents are therefore independent of row
    order, corrections cancel to exactly zero and equal ratios tie, all at the speed of a double sum.
    Values with more decimal places are scaled without rounding.
    """
    scaled = value * 100
    rounded = rint(scaled)
    return when(rounded / 100 == value, rounded).otherwise(scaled)
