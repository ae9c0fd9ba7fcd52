"""Intermediate data, kept in the shared folder that `spark.checkpoint.dir` names.

Whatever is stored here outlives any executor, so a job that reads it back does not depend on the
machines that computed it.
"""

import atexit
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from venuelens.errors import SetupError
from venuelens.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SCRATCH_FOLDER_NAME = f"scratch-{uuid.uuid4().hex[:12]}"

_init_lock = threading.Lock()
_created_checkpoints: list[str] = []


def shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory on shared storage, setting it if needed."""
    sc = spark.sparkContext
    with _init_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            sc.setCheckpointDir(configured_dir or _local_folder(spark))
    return sc.getCheckpointDir()


def scratch_root(spark: SparkSession) -> str:
    """Return the root folder for this process's intermediate tables."""
    return f"{shared_folder(spark)}/{SCRATCH_FOLDER_NAME}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for an intermediate table."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this module's tables and checkpoints, invalidating any DataFrames backed by them."""
    if spark.sparkContext.getCheckpointDir() is not None:
        filesystem.remove_folder(spark, scratch_root(spark))
    while _created_checkpoints:
        filesystem.remove_folder(spark, _created_checkpoints.pop())


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Checkpoint a small DataFrame so that plans can reuse it without recomputing it."""
    shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    )
    if checkpoint_path.isDefined():
        _created_checkpoints.append(checkpoint_path.get())
    return checkpointed_df


def materialize_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a large DataFrame as Parquet so that later scans benefit from column pruning."""
    return write_and_read_back(df, new_scratch_path(df.sparkSession, prefix))


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet to a path that must not exist yet, and return a DataFrame that reads it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _local_folder(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise SetupError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="venuelens-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
