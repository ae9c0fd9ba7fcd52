"""Top-k, running totals and row numbers that never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lit,
    log2,
    row_number,
    signum,
    spark_partition_id,
)

from venuelens.functions.text import ColumnOrName, as_column
from venuelens.operators.reshaping import shared
from venuelens.operators.tallies import row_weight
from venuelens.sources.workspace import checkpoint_df

BANDS_PER_DOUBLING = 2048
MERGE_LANES = 256


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top k rows with a 1-based `position`. `order_by` must be a total order."""
    position = row_number().over(Window.orderBy(*order_by))
    return (
        df.orderBy(*order_by).limit(k).select(position.alias("position"), *df.columns)
    )


def most_frequent(df: DataFrame, column: str, count_col: str, k: int) -> DataFrame:
    """Return the k most frequent non-null values, breaking ties in code-point order.

    Accepts raw rows or a frequency table.
    """
    grouped = df.filter(col(column).isNotNull()).groupBy(column)
    counts_df = grouped.agg(F.sum(row_weight(df)).alias(count_col))
    return top_k(counts_df, [desc(count_col), column], k)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return each group's top k rows with a 1-based `position`. `order_by` must be a total order.

    Spark limits each input partition to k rows per group before the shuffle. With hundreds of
    thousands of partitions that is still many rows, so they are first merged in intermediate
    buckets. The final task for a group then receives at most k rows per bucket.
    """

    def keep_top_k(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("position", position).filter(col("position") <= k)

    bucketed_df = df.withColumn("_lane", spark_partition_id() % MERGE_LANES)
    return keep_top_k(
        keep_top_k(bucketed_df, *keys, "_lane").drop("_lane", "position"), *keys
    )


def magnitude_band(
    value: ColumnOrName, per_doubling: int = BANDS_PER_DOUBLING
) -> Column:
    """Map a finite value to a monotonically non-decreasing, log-scale bucket index.

    Buckets are about 0.03% wide by default, so they work at any scale without scanning the data,
    and only a few million cover the full range of doubles.
    """
    value = as_column(value).cast("double")
    return floor(signum(value) * log2(F.abs(value) + 1) * per_doubling)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[ColumnOrName],
    weight: ColumnOrName,
) -> DataFrame:
    """Add each group's inclusive cumulative sum of `weight` as `running`, and its sum as `total`.

    Rows tied in `order_by` share a running total. `bucket` must be non-decreasing along `order_by`,
    and neither it nor the keys may be null. Rows are sorted only within their bucket; the task that
    handles a whole group receives just one subtotal per bucket.
    """
    bucket_keys = [*keys, "_band"]
    bucketed_df = shared(
        df.withColumns({"_band": bucket, "_weight": as_column(weight)})
    )
    group_window = Window.partitionBy(*keys)
    weight_sum = F.sum("_weight")
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(weight_sum.alias("_weight"))
        .select(
            *bucket_keys,
            (weight_sum.over(group_window.orderBy("_band")) - col("_weight")).alias(
                "_earlier"
            ),
            weight_sum.over(group_window).alias("total"),
        )
    )
    running_total = col("_earlier") + weight_sum.over(
        Window.partitionBy(*bucket_keys).orderBy(*order_by)
    )
    return bucketed_df.join(offsets_df, bucket_keys).select(
        *df.columns, running_total.alias("running"), "total"
    )


def number_in_bands(
    df: DataFrame, keys: Sequence[str], bucket: Column, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a 1-based row number per group as `position`. `order_by` must be a total order."""
    numbered_df = with_running_total(df, keys, bucket, order_by, lit(1))
    return numbered_df.select(*df.columns, col("running").alias("position"))


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a 1-based row number per group as `position`, for orderings with no natural buckets.

    Range partitions serve as buckets. Their boundaries are sampled, so the partitioned data is
    checkpointed to keep them stable across task retries.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    return number_in_bands(
        checkpoint_df(partitioned_df), keys, col("_range"), order_by
    ).drop("_range")
