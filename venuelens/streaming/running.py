"""Start streaming queries with checkpointing and an off-heap RocksDB state store."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Duplicates can arrive arbitrarily late, so state never expires and may not fit in memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def table_folder(output: str) -> str:
    """Return the path of a streaming job's output table."""
    return f"{output}/table"


def checkpoint_folder(output: str) -> str:
    """Return a streaming job's checkpoint location, which holds its offsets and state."""
    return f"{output}/progress"


def start(
    spark: SparkSession, writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start the query, resuming from this output's checkpoint if there is one.

    With a trigger `interval` such as '1 minute', the query runs indefinitely. Without one, it
    processes all available data and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _temporary_conf_defaults(spark, STATE_SETTINGS):
        return writer.trigger(**trigger).start(
            checkpointLocation=checkpoint_folder(output)
        )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    # A streaming query copies the session config on start, so it can be restored right after.
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
