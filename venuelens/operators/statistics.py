"""Summary statistics, correlation matrices and the two-sample t-test."""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    covar_pop,
    explode,
    lit,
    map_from_arrays,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from venuelens.functions.student_t import two_sided_p_value
from venuelens.operators.joins import with_summary
from venuelens.operators.tallies import value_counts_by_group


def moments(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute n, mean, minimum, maximum, variance, std and skewness of `value` per group.

    The input is a frequency table. `variance` is the population variance and `std` is the sample
    standard deviation. Skewness is bias-corrected, requires at least three values, and is 0 for a
    constant group. Deviations from the mean are summed in a second pass, because raw power sums
    suffer from catastrophic cancellation.
    """
    value = col("value")
    frequency = col("frequency")
    n = col("n")
    stats_df = counts_df.groupBy(*keys).agg(
        F.sum(frequency).alias("n"),
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean"),
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
    )
    deviation = when(col("minimum") < col("maximum"), value - col("mean")).otherwise(
        0.0
    )
    m2, m3 = (F.sum(frequency * F.pow(deviation, power)) / n for power in (2, 3))
    biased_skewness = coalesce(try_divide(m3, F.pow(m2, 1.5)), lit(0.0))
    return (
        with_summary(counts_df, stats_df, keys)
        .groupBy(*stats_df.columns)
        .agg(
            m2.alias("variance"),
            when(n > 1, sqrt(m2 * n / (n - 1))).alias("std"),
            when(n > 2, sqrt(n * (n - 1.0)) / (n - 2) * biased_skewness).alias(
                "skewness"
            ),
        )
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], with_gaps: Collection[str] = ()
) -> DataFrame:
    """Compute the Pearson `correlation` of each (`feature_a`, `feature_b`) pair in one aggregation.

    Each pair uses the rows where both columns are non-null, and is null if either is constant on
    those rows. `with_gaps` lists the partially null columns. Pairs of other columns reuse
    per-column standard deviations, which reduces the number of aggregate expressions.
    """

    def stddev_or_null(value: Column) -> Column:
        return when(F.min(value) < F.max(value), stddev_pop(value))

    stddevs = {name: stddev_or_null(col(name)) for name in columns}

    def pairwise_stddev(name: str, other: str) -> Column:
        if other not in with_gaps:
            return stddevs[name]
        return stddev_or_null(when(col(other).isNotNull(), col(name)))

    matrix = {(name, name): when(stddevs[name].isNotNull(), 1.0) for name in columns}
    for a, b in combinations(columns, 2):
        # The built-in `corr` fails on a constant column when ANSI mode is on.
        stddev_product = pairwise_stddev(a, b) * pairwise_stddev(b, a)
        matrix[a, b] = matrix[b, a] = try_divide(covar_pop(a, b), stddev_product)

    names = lit(list(columns))
    rows = (
        map_from_arrays(names, array(*(matrix[a, b] for b in columns))) for a in columns
    )
    return (
        df.agg(map_from_arrays(names, array(*rows)).alias("matrix"))
        .select(explode("matrix").alias("feature_a", "row"))
        .select("feature_a", explode("row").alias("feature_b", "correlation"))
    )


@dataclass(frozen=True)
class Sample:
    """Size, mean and sample variance of one group in a two-sample test."""

    n: int = 0
    mean: float | None = None
    variance: float = 0.0


@dataclass(frozen=True)
class WelchTest:
    """Samples and results of Welch's t-test. The results are None if the test is undefined."""

    first: Sample
    second: Sample
    t_statistic: float | None = None
    degrees_of_freedom: float | None = None
    p_value: float | None = None


def welch_test(
    df: DataFrame, group_col: str, labels: tuple[str, str], value_col: str
) -> WelchTest:
    """Test whether two groups have different means, without assuming equal variances."""
    counts_df = value_counts_by_group(
        df.filter(col(group_col).isin(*labels)), [group_col], value_col
    )
    variance = coalesce(F.pow("std", 2), lit(0.0))
    summary_df = moments(counts_df, [group_col]).select(
        group_col, "n", "mean", variance
    )
    samples = {label: Sample(*stats) for label, *stats in summary_df.collect()}
    first, second = (samples.get(label, Sample()) for label in labels)
    if min(first.n, second.n) < 2 or first.variance == second.variance == 0:
        return WelchTest(first, second)
    a = first.variance / first.n
    b = second.variance / second.n
    t_statistic = (first.mean - second.mean) / math.sqrt(a + b)
    dof = (a + b) ** 2 / (a**2 / (first.n - 1) + b**2 / (second.n - 1))
    return WelchTest(
        first, second, t_statistic, dof, two_sided_p_value(t_statistic, dof)
    )
