"""Exact quantiles in bounded memory.

Spark's `percentile` and `median` collect every distinct value of a group in one task. These
operators count values in parallel and then look up only the two ranks that bracket a quantile.
Values must be finite or null.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, when

from venuelens.functions.arithmetic import evaluate_as_decimal
from venuelens.functions.text import ColumnOrName, as_column
from venuelens.operators.ranking import magnitude_band, with_running_total
from venuelens.operators.reshaping import stack_columns
from venuelens.operators.tallies import row_weight

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
NARROWING_BANDS = 4096

# Scale factor for a fallback sum, small enough that summing doubles cannot overflow.
SAFE_SCALE = 2.0**-64


def quantiles(
    counts_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute named, linearly interpolated quantiles from `tallies.value_counts_by_group`."""

    def quantile_expr(probability: float) -> Column:
        rank = (col("total") - 1) * lit(Decimal(str(probability)))
        lower = F.min(when(col("running") > floor(rank), col("value")))
        upper = F.min(when(col("running") > ceil(rank), col("value")))
        return evaluate_as_decimal(
            lambda low, high: low + (high - low) * F.max(rank % 1), lower, upper
        )

    grouped = _with_cumulative_counts(counts_df, keys).groupBy(*keys)
    return grouped.agg(
        *(quantile_expr(p).alias(name) for name, p in probabilities.items())
    )


def nearest_rank_quantiles(
    counts_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute each group's size `n` and its named nearest-rank quantiles.

    Each quantile is the smallest value whose cumulative fraction of rows reaches the probability.
    """

    def quantile_expr(probability: float) -> Column:
        reaches_rank = col("running") >= col("total") * lit(Decimal(str(probability)))
        return F.min(when(reaches_rank, col("value")))

    agg_exprs = (quantile_expr(p).alias(name) for name, p in probabilities.items())
    return (
        _with_cumulative_counts(counts_df, keys)
        .groupBy(*keys)
        .agg(F.sum("frequency").alias("n"), *agg_exprs)
    )


@dataclass(frozen=True)
class Distribution:
    """A column's distribution, summarised by the count, min and max of narrow buckets (`bands`).

    A rank usually falls in a single-valued bucket and is resolved without another pass. Otherwise
    only that bucket is subdivided, narrowing the search range by a few thousand times per pass.
    """

    values: DataFrame
    bands: Sequence[Row]

    @property
    def size(self) -> int:
        """The number of non-null values."""
        return sum(bucket.size for bucket in self.bands)

    def mean(self, default: float | None = None) -> float | None:
        """Return the mean, or `default` if there are no values."""
        size = self.size
        terms = (
            (
                bucket.sum / size
                if math.isfinite(bucket.sum)
                else bucket.safe_sum / size / SAFE_SCALE
            )
            for bucket in self.bands
        )
        return math.fsum(terms) if size else default

    def quantile(
        self, probability: float, default: float | None = None
    ) -> float | None:
        """Return the linearly interpolated quantile, or `default` if there are no values."""
        if not self.bands:
            return default
        rank = (self.size - 1) * Decimal(str(probability))
        bounds = self.values_at([math.floor(rank), math.ceil(rank)])
        low, high = (Decimal(str(value)) for value in bounds)
        return float(low + (high - low) * (rank % 1))

    def values_at(self, ranks: Sequence[int]) -> list:
        """Return the values at the given 0-based ranks, which must be in ascending order."""
        results, start = [], 0
        for bucket in self.bands:
            local_ranks = [
                rank - start for rank in ranks if start <= rank < start + bucket.size
            ]
            if bucket.low == bucket.high or set(local_ranks) <= {0, bucket.size - 1}:
                results += [bucket.high if rank else bucket.low for rank in local_ranks]
            else:
                results += self._narrowed_to(bucket).values_at(local_ranks)
            start += bucket.size
        return results

    def _narrowed_to(self, bucket: Row) -> "Distribution":
        values_df = self.values.filter(col("value").between(bucket.low, bucket.high))
        sub_bucket = floor(
            (col("value") - bucket.low) / (bucket.high - bucket.low) * NARROWING_BANDS
        )
        return Distribution(values_df, _collect_bands(values_df, sub_bucket))


def compute_distributions(
    df: DataFrame,
    columns: Mapping[str, ColumnOrName],
    bucket_fn: Callable[[str], Column] = magnitude_band,
) -> dict[str, Distribution]:
    """Compute distributions of same-typed columns in one pass over rows or a frequency table."""
    frequency = row_weight(df).alias("frequency")
    values_df = df.select(stack_columns(columns, "column", "value"), frequency)
    buckets = _collect_bands(
        values_df.filter(col("value").isNotNull()), "column", bucket_fn("value")
    )
    return {
        name: Distribution(
            df.select(as_column(column).alias("value"), frequency),
            [row for row in buckets if row.column == name],
        )
        for name, column in columns.items()
    }


def _with_cumulative_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return with_running_total(
        counts_df, keys, magnitude_band("value"), ["value"], "frequency"
    )


def _collect_bands(values_df: DataFrame, *group_cols: ColumnOrName) -> list[Row]:
    # Safe to collect: the bucketing function bounds the number of buckets regardless of row count.
    buckets_df = values_df.groupBy(*group_cols).agg(
        F.sum("frequency").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum(col("value").cast("double") * col("frequency")).alias("sum"),
        F.sum(col("value") * SAFE_SCALE * col("frequency")).alias("safe_sum"),
    )
    return sorted(buckets_df.collect(), key=lambda bucket: bucket.low)
