"""Parsers that convert rating strings ('4.1/5') and cost strings ('1,200') to numbers.

Reports, statistics and models each use their own parsing rule, and the rules disagree on edge
cases. They are kept separate so that each output stays comparable with historical results. Every
parser returns null for unparseable input; `plans.quality` shows where they differ.
"""

from pyspark.sql import Column
from pyspark.sql.functions import substring, substring_index, when

from venuelens.functions.text import ColumnOrName, as_column, number, remove_substring

RATE, COST = "rate", "approx_cost_for_two"

RATING_DECIMAL = "decimal(3,2)"
COST_DECIMAL = "decimal(10,2)"


def lenient_rating(rate: ColumnOrName = RATE) -> Column:
    """Parse the rating, ignoring everything from the first slash onwards."""
    return number(substring_index(rate, "/", 1))


def strict_rating(rate: ColumnOrName = RATE) -> Column:
    """Parse the rating after removing '/5'; null if the string contains a dash."""
    return when(~as_column(rate).contains("-"), number(remove_substring(rate, "/5")))


def suffix_decimal_rating(rate: ColumnOrName = RATE) -> Column:
    """Parse the rating as decimal(3,2) after removing '/5'; null on overflow."""
    return number(remove_substring(rate, "/5"), RATING_DECIMAL)


def prefix_decimal_rating(rate: ColumnOrName = RATE) -> Column:
    """Parse the first three characters (e.g. '4.1') as decimal(3,2); null on overflow."""
    return number(substring(rate, 1, 3), RATING_DECIMAL)


def lenient_cost(cost: ColumnOrName = COST) -> Column:
    """Parse the cost after removing thousands separators."""
    return number(remove_substring(cost, ","))


def strict_cost(cost: ColumnOrName = COST) -> Column:
    """Parse the cost like `lenient_cost`, but return null if the string contains a dash."""
    return when(~as_column(cost).contains("-"), lenient_cost(cost))


def fixed_point_cost(cost: ColumnOrName = COST) -> Column:
    """Parse the cost as decimal(10,2) after removing thousands separators; null on overflow."""
    return number(remove_substring(cost, ","), COST_DECIMAL)


def cost_without_comma_removal(cost: ColumnOrName = COST) -> Column:
    """Parse the cost as is, so '1,200' becomes null. The deployed model is trained on this rule."""
    return number(cost)
