"""Sums, percentages and rounding that avoid floating-point error.

A mean of exactly 3.725, or a rating exactly on a bin edge, must be rounded or binned the same way
regardless of partitioning. Results that are rounded or compared are therefore computed with
decimal arithmetic.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bround, coalesce, lit, try_divide, when

from venuelens.functions.text import ColumnOrName, as_column

# Sized so that Spark's precision rules keep every digit through a few sums and small factors.
WORKING_DECIMAL = "decimal(28,12)"
SUMMED_DECIMAL = "decimal(17,10)"
TOTAL_DECIMAL = "decimal(32,10)"
COUNT_DECIMAL = "decimal(15,0)"


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), as_column(value))


def total(value: ColumnOrName) -> Column:
    """Aggregate function: return the sum, or zero if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a percentage, or null if the denominator is zero."""
    return try_divide(as_column(numerator) * 100.0, denominator)


def exact_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio of two counts as a decimal percentage that is safe to round."""
    return (
        as_column(numerator).cast(COUNT_DECIMAL)
        * 100
        / as_column(denominator).cast(COUNT_DECIMAL)
    )


def exact_mean(value: ColumnOrName, frequency: ColumnOrName | None = None) -> Column:
    """Aggregate function: return the mean of non-null decimals, safe to round.

    The built-in `avg` keeps too few digits.
    """
    value_sum, count = F.sum(value), F.count("*")
    if frequency is not None:
        value_sum = F.sum(as_column(value) * as_column(frequency).cast(COUNT_DECIMAL))
        count = F.sum(frequency)
    return try_divide(value_sum.cast(TOTAL_DECIMAL), count.cast(COUNT_DECIMAL))


def round_half_up(value: Column, digits: int) -> Column:
    """Round with ties away from zero (HALF_UP) and cast to double."""
    return F.round(value, digits).cast("double")


def round_half_even(value: Column, digits: int) -> Column:
    """Round with ties to even (HALF_EVEN) and cast to double."""
    return bround(value, digits).cast("double")


def half_even_mean(value: ColumnOrName, frequency: ColumnOrName, digits: int) -> Column:
    """Aggregate function: return the frequency-weighted mean of doubles, rounded half to even.

    Values are treated as short decimals, with a floating-point fallback if any does not fit.
    """
    decimal_value = as_column(value).try_cast(SUMMED_DECIMAL)
    float_mean = F.sum(as_column(value) * as_column(frequency)) / F.sum(frequency)
    all_fit_decimal = F.count(decimal_value) == F.count(value)
    return when(
        all_fit_decimal, round_half_even(exact_mean(decimal_value, frequency), digits)
    ).otherwise(round_half_even(float_mean, digits))


def evaluate_as_decimal(
    formula: Callable[..., Column], *operands: ColumnOrName
) -> Column:
    """Evaluate a formula over doubles using decimal arithmetic and return a double.

    Falls back to floating point if any operand cannot be cast losslessly to `WORKING_DECIMAL`.
    """
    doubles = [as_column(operand) for operand in operands]
    decimals = [value.try_cast(WORKING_DECIMAL) for value in doubles]
    is_lossless = array(*decimals).cast("array<double>") == array(*doubles)
    return when(is_lossless, formula(*decimals).cast("double")).otherwise(
        formula(*doubles)
    )
