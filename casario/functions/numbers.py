"""Expressions for sums and ratios.

Monetary amounts are summed as decimals, so totals do not depend on partitioning. They are cast to
double only for a final division.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from casario.schema import MONEY_TOTAL


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to the range [`low`, `high`], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def total(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return zero_if_null(F.sum(value))


def sum_money(value: Column | str) -> Column:
    """Sum like `total`, casting to a fixed decimal type so re-aggregation does not widen it."""
    return total(value).cast(MONEY_TOTAL)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is 0."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded percentage, or null if either operand is null or the denominator is 0."""
    return safe_divide(_to_column(numerator).cast("double") * 100, denominator)


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the percentage rounded to two decimal places, with ties rounded away from zero.

    Rounding uses decimals because a double stores a value like 1.005 just below the midpoint.
    """
    decimal_type = "decimal(21,2)"
    ratio = F.try_divide(
        _to_column(numerator).cast(decimal_type),
        _to_column(denominator).cast(decimal_type),
    )
    return (F.round(ratio, 4) * 100).cast("double")
