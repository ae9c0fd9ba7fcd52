"""Publish a job's output atomically, so that readers never see missing or partial data.

Each run writes a new numbered version under the output folder and adds a completion marker as its
last step. Readers use the latest complete version, so a failed run leaves the previous result in
place, and all tables of a run change together. A run never deletes versions published by other
runs: expiring them is left to the storage retention policy.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from venuelens.concurrency import run_concurrently
from venuelens.errors import MissingInputError
from venuelens.operators.reshaping import literal_frame, union_all
from venuelens.sources import filesystem
from venuelens.sources.workspace import write_and_read_back

VERSION_PREFIX = "version-"
COMPLETE_MARKER = "_PUBLISHED"

# Maps table names to DataFrame builders, each called just before its table is written.
Outputs = Mapping[str, Callable[[], DataFrame]]


@contextmanager
def new_version(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a new version folder, and commit it as the current version if the block succeeds."""
    versions = filesystem.list_folder_names(spark, output, VERSION_PREFIX)
    latest_version = int(versions[-1].removeprefix(VERSION_PREFIX)) if versions else 0
    # The timestamp avoids collisions between concurrent runs; max() keeps versions monotonic even
    # if a clock moves backwards.
    next_version = max(
        latest_version + 1, int(f"{datetime.now(timezone.utc):%Y%m%d%H%M%S%f}")
    )
    folder = f"{output}/{VERSION_PREFIX}{next_version}"
    yield folder
    filesystem.create_file(spark, f"{folder}/{COMPLETE_MARKER}")


def find_latest_version(spark: SparkSession, output: str) -> str | None:
    """Return the folder of the latest complete version, or None if there is none."""
    for name in reversed(filesystem.list_folder_names(spark, output, VERSION_PREFIX)):
        if filesystem.exists(spark, f"{output}/{name}/{COMPLETE_MARKER}"):
            return f"{output}/{name}"
    return None


def get_current_version(spark: SparkSession, output: str) -> str:
    """Return the folder of the latest complete version, or raise `MissingInputError`."""
    folder = find_latest_version(spark, output)
    if folder is None:
        raise MissingInputError(f"Nothing has been published at {output}.")
    return folder


def read_published(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read the named table from the current version of a job's output."""
    return spark.read.parquet(f"{get_current_version(spark, output)}/{name}")


def write_tables(
    spark: SparkSession, folder: str, outputs: Outputs
) -> dict[str, DataFrame]:
    """Build and write tables concurrently, and return DataFrames backed by the written files."""

    def write_table(name: str) -> DataFrame:
        return write_and_read_back(outputs[name](), f"{folder}/{name}")

    write_tasks = (partial(write_table, name) for name in outputs)
    return dict(zip(outputs, run_concurrently(spark, write_tasks)))


def publish_tables(
    spark: SparkSession, output: str, outputs: Outputs
) -> dict[str, DataFrame]:
    """Write several tables as one new version of the output."""
    with new_version(spark, output) as folder:
        return write_tables(spark, folder, outputs)


def count_table_rows(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return each table's name in `name_col` and its `row_count`, including empty tables."""
    spark = next(iter(tables.values())).sparkSession
    zeros = literal_frame(
        spark, [(name, 0) for name in tables], **{name_col: "string", "n": "int"}
    )
    tagged_dfs = [
        df.select(lit(name).alias(name_col), lit(1).alias("n"))
        for name, df in tables.items()
    ]
    return (
        union_all([zeros, *tagged_dfs])
        .groupBy(name_col)
        .agg(F.sum("n").alias("row_count"))
    )
