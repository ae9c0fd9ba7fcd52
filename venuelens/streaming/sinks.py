"""Parquet sinks for `foreachBatch` with exactly-once semantics.

On restart, Spark replays the last micro-batch unless it was committed. All sinks are idempotent
under such a replay, and none exposes a partially written batch.
"""

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from venuelens.errors import SetupError
from venuelens.sources import filesystem
from venuelens.sources.publishing import (
    COMPLETE_MARKER,
    find_latest_version,
    new_version,
)


def append_partition(
    batch_df: DataFrame, path: str, batch_id: int, partition_by: str
) -> None:
    """Append a stateless stream's micro-batch to a plain Parquet table as a new `batch` partition.

    The partition is written to a hidden staging folder and then renamed, so other streams can read
    the table. Like streaming checkpoints, this requires storage with atomic renames.
    """
    spark = batch_df.sparkSession
    partition_path = f"{path}/batch={batch_id}"
    if not filesystem.exists(spark, partition_path):
        staging_path = f"{path}/_unfinished-{uuid.uuid4().hex}"
        batch_df.write.partitionBy(partition_by).parquet(staging_path)
        filesystem.rename(spark, staging_path, partition_path)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one published folder per micro-batch."""

    path: str
    schema: str

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the micro-batch, unless it has already been committed."""
        spark = batch_df.sparkSession
        batch_path = f"{self.path}/batch-{batch_id:09d}"
        if find_latest_version(spark, batch_path):
            # A replayed batch must still be evaluated so that Spark commits the stream's state.
            batch_df.write.save(format="noop", mode="append")
            return
        with new_version(spark, batch_path) as folder:
            batch_df.write.parquet(folder)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the rows of all committed micro-batches."""
        folders = filesystem.find_folders_containing(
            spark, f"{self.path}/batch-*/*/{COMPLETE_MARKER}"
        )
        return spark.read.schema(self.schema).parquet(*folders)


@dataclass(frozen=True)
class SummaryTable:
    """A table with one row per key, published as a new version on each micro-batch.

    If `keep_versions` is set, this instance retains only that many of the versions it published.
    """

    path: str
    schema: str
    key: str
    keep_versions: int | None = None
    _published: list[str] = field(default_factory=list, init=False, repr=False)

    def __post_init__(self):
        if self.keep_versions is not None and self.keep_versions < 1:
            raise SetupError("A table has to keep at least its current version.")

    def upsert(self, updates_df: DataFrame, _batch_id: int) -> None:
        """Replace rows with matching keys and insert rows with new keys."""
        spark = updates_df.sparkSession
        with new_version(spark, self.path) as folder:
            updates_df.write.parquet(folder)
            updated_keys = (
                spark.read.schema(self.schema).parquet(folder).select(self.key)
            )
            unchanged_df = self.read(spark).join(updated_keys, self.key, "left_anti")
            unchanged_df.hint("rebalance").write.parquet(folder, mode="append")
        if self.keep_versions:
            self._published.append(folder)
            if len(self._published) > self.keep_versions:
                filesystem.remove_folder(spark, self._published.pop(0))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current version, or return an empty DataFrame before the first micro-batch."""
        folder = find_latest_version(spark, self.path)
        return spark.read.schema(self.schema).parquet(*([folder] if folder else []))
