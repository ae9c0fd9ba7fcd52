"""One-pass estimates in fixed memory, where an exact answer would need a large shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

from venuelens.operators.ranking import MERGE_LANES


def frequent_values(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return each `value` found in at least `share` of the non-null rows, with a count `estimate`.

    Values with a relative frequency below `share / 2` are never returned, and the estimation error
    is at most `share / 2` of the row count. Only sketches are shuffled, and they are merged in two
    stages.
    """
    tolerance = share / 2
    # A frequent-items sketch only overestimates, by at most 3.5 * row count / `max_tracked`.
    max_tracked = lit(math.ceil(4 / tolerance))
    max_reported = lit(math.ceil(1 / tolerance))
    partial_sketches_df = (
        df.filter(col(column).isNotNull())
        .groupBy(spark_partition_id() % MERGE_LANES)
        .agg(
            count("*").alias("rows"),
            call_function("approx_top_k_accumulate", column, max_tracked).alias(
                "sketch"
            ),
        )
    )
    merged_df = partial_sketches_df.groupBy(lit(True)).agg(
        F.sum("rows").alias("rows"),
        call_function("approx_top_k_combine", "sketch", max_tracked).alias("sketch"),
    )
    estimates = call_function("approx_top_k_estimate", "sketch", max_reported)
    return (
        merged_df.select("rows", inline(estimates))
        .filter(col("count") >= share * col("rows"))
        .select(col("item").alias("value"), col("count").alias("estimate"))
    )
