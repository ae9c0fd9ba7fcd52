"""Frequency tables (tallies): DataFrames in which each row represents `frequency` identical rows.

The rating and cost columns have only a few hundred distinct strings, regardless of the number of
listings. Aggregating before parsing moves the parsing, and all downstream arithmetic, out of the
scan. Operators that accept a frequency table also accept raw rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, try_divide, when

from venuelens.functions.text import ColumnOrName, as_column
from venuelens.operators.reshaping import all_present, shared


def tally(frame: DataFrame, *columns: ColumnOrName, **agg_exprs: Column) -> DataFrame:
    """Group by `columns` and compute each group's `frequency` and any additional aggregates."""
    # Spark hashes and copies one struct much faster than several separate string columns.
    grouped = frame.groupBy(struct(*columns).alias("_key"))
    agg_exprs = {"frequency": F.sum(row_weight(frame)), **agg_exprs}
    counts_df = grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    return shared(counts_df.select("_key.*", *agg_exprs))


def value_counts_per_column(
    frame: DataFrame, columns: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Count each column's values separately in one scan, using grouping sets.

    In the rows for a given column, the other `columns` are null.
    """
    grouped = frame.groupingSets(
        [[*within, name] for name in columns], *within, *columns
    )
    return shared(grouped.agg(F.sum(row_weight(frame)).alias("frequency")))


def value_counts_by_group(
    frame: DataFrame, keys: Sequence[str], value: ColumnOrName
) -> DataFrame:
    """Build a frequency table of a numeric `value` per group, dropping null keys and values."""
    counts_df = tally(frame, *keys, as_column(value).cast("double").alias("value"))
    return counts_df.filter(all_present([*keys, "value"]))


def row_weight(frame: DataFrame) -> Column:
    """Return each row's weight: the `frequency` column if present, otherwise 1."""
    return col("frequency") if "frequency" in frame.columns else lit(1)


def weighted_count(condition: Column | None = None) -> Column:
    """Return an aggregate that sums `frequency`, optionally only where `condition` is true."""
    weight = (
        col("frequency") if condition is None else when(condition, col("frequency"))
    )
    return coalesce(F.sum(weight), lit(0))


def weighted_mean(value: ColumnOrName) -> Column:
    """Return an aggregate for the frequency-weighted mean of the non-null values."""
    value = as_column(value)
    return try_divide(
        F.sum(value * col("frequency")), weighted_count(value.isNotNull())
    )
