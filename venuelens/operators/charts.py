"""Aggregations for box plots, histograms and density curves.

Each operator takes a frequency table (see `tallies.value_counts_by_group`), so its cost scales with
the number of distinct values rather than the number of rows.
"""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    first,
    least,
    lit,
    sequence,
    try_divide,
    try_mod,
    when,
)

from venuelens.functions.arithmetic import evaluate_as_decimal, total
from venuelens.operators.joins import with_summary
from venuelens.operators.quantiles import QUARTILES, quantiles
from venuelens.operators.statistics import moments

IQR_MULTIPLIER = Decimal("1.5")
CURVE_MARGIN_BANDWIDTHS = 3
NEGLIGIBLE_COUNT = 1e-9


def box_plot(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's size, quartiles, whiskers and outlier count using Tukey's fences."""
    multiplier = lit(IQR_MULTIPLIER)
    quartiles_df = quantiles(counts_df, keys, QUARTILES).withColumns(
        {
            "low_fence": evaluate_as_decimal(
                lambda q1, q3: q1 - (q3 - q1) * multiplier, "q1", "q3"
            ),
            "high_fence": evaluate_as_decimal(
                lambda q1, q3: q3 + (q3 - q1) * multiplier, "q1", "q3"
            ),
        }
    )
    within_fences = col("value").between(col("low_fence"), col("high_fence"))
    return (
        with_summary(counts_df, quartiles_df, keys)
        .groupBy(*keys)
        .agg(
            F.sum("frequency").alias("n"),
            *(first(name).alias(name) for name in QUARTILES),
            F.min(when(within_fences, col("value"))).alias("whisker_low"),
            F.max(when(within_fences, col("value"))).alias("whisker_high"),
            total(when(~within_fences, col("frequency"))).alias("outliers"),
        )
    )


def histogram(
    counts_df: DataFrame, keys: Sequence[str], bins: int, count_col: str
) -> DataFrame:
    """Count values in equal-width bins spanning each group's range, including empty bins.

    Bins include their lower edge, and the last bin also includes its upper edge. A constant group
    has only bin 0, with both edges equal to its value.
    """

    def get_bin_index(value: Column, low: Column, high: Column) -> Column:
        scaled, span = (value - low) * bins, high - low
        return F.round(try_divide(scaled - try_mod(scaled, span), span))

    def get_bin_edge(index: Column) -> Column:
        steps = index.cast("decimal(5,0)")
        edge = evaluate_as_decimal(
            lambda low, high: low + (high - low) * steps / bins, "low", "high"
        )
        return when(index == bins, col("high")).otherwise(edge)

    ranges_df = counts_df.groupBy(*keys).agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    last_bin = when(col("low") < col("high"), bins - 1).otherwise(0)
    bin_index = least(
        evaluate_as_decimal(get_bin_index, "value", "low", "high").cast("int"), last_bin
    )
    binned_df = (
        with_summary(counts_df, ranges_df, keys)
        .withColumn("bin", bin_index)
        .drop("value")
    )
    all_bins_df = ranges_df.filter(col("low").isNotNull()).select(
        "*", explode(sequence(lit(0), last_bin)).alias("bin"), lit(0).alias("frequency")
    )
    return (
        binned_df.unionByName(all_bins_df)
        .groupBy(*ranges_df.columns, "bin")
        .agg(F.sum("frequency").alias(count_col))
        .select(
            *keys,
            "bin",
            get_bin_edge(col("bin")).alias("bin_low"),
            get_bin_edge(col("bin") + 1).alias("bin_high"),
            count_col,
        )
    )


def smoothed_histogram(counts_df: DataFrame, bins: int, count_col: str) -> DataFrame:
    """Compute a histogram with expected counts from the kernel density at each bin centre.

    Returns no rows if there are fewer than two distinct values.
    """
    bin_width = (col("maximum") - col("minimum")) / bins
    density_df = _kernel_density(
        counts_df, [], bins, col("minimum") + (col("point") + 0.5) * bin_width
    )
    expected_count = col("n") * bin_width * col("density")
    smoothed_df = density_df.select(
        col("point").alias("bin"),
        when(expected_count < NEGLIGIBLE_COUNT, 0.0)
        .otherwise(expected_count)
        .alias("smoothed"),
    )
    return histogram(counts_df, [], bins, count_col).join(smoothed_df, "bin")


def density_curve(
    counts_df: DataFrame, keys: Sequence[str], num_points: int, value_col: str
) -> DataFrame:
    """Evaluate each group's Gaussian kernel density on a uniform grid over its padded range."""
    margin = CURVE_MARGIN_BANDWIDTHS * col("bandwidth")
    start = col("minimum") - margin
    end = col("maximum") + margin
    grid_value = start + (end - start) * col("point") / (num_points - 1)
    density_df = _kernel_density(counts_df, keys, num_points, grid_value)
    return density_df.select(*keys, "point", col("place").alias(value_col), "density")


def _kernel_density(
    counts_df: DataFrame, keys: Sequence[str], num_points: int, grid_value: Column
) -> DataFrame:
    # Use Scott's rule for the bandwidth. Constant groups have no bandwidth and are excluded.
    stats_df = (
        moments(counts_df, keys)
        .filter(col("minimum") < col("maximum"))
        .withColumn("bandwidth", col("std") * F.pow("n", -0.2))
        .select(*keys, "n", "minimum", "maximum", "bandwidth")
    )
    distance = (col("place") - col("value")) / col("bandwidth")
    kernel_sum = F.sum(col("frequency") * exp(-0.5 * distance * distance))
    return (
        with_summary(counts_df, stats_df, keys)
        .filter(col("bandwidth").isNotNull())
        .withColumn("point", explode(sequence(lit(0), lit(num_points - 1))))
        .withColumn("place", grid_value)
        .groupBy(*stats_df.columns, "point", "place")
        .agg(
            (kernel_sum / (col("n") * col("bandwidth") * math.sqrt(2 * math.pi))).alias(
                "density"
            )
        )
    )
