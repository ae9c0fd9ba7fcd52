"""Deduplicate a stream, with no limit on the lateness or number of duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, struct


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives. Use update mode.

    `dropDuplicates` would shuffle every duplicate of a row to the same task, whereas partial
    aggregation combines duplicates before the shuffle. The aggregation emits every row seen in a
    batch, and a row is new if its earliest and latest batch timestamps are equal.
    """
    # In a stream, current_timestamp() is the batch start time, which is preserved on replay.
    timestamped_df = df.select(
        struct("*").alias("row"), current_timestamp().alias("batch")
    )
    seen_df = timestamped_df.groupBy("row").agg(
        (F.min("batch") == F.max("batch")).alias("is_new")
    )
    return seen_df.filter("is_new").select("row.*")
