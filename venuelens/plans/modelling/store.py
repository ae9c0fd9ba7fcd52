"""Default storage for a data folder's models, used when the caller specifies no output path.

Output paths are keyed by training job and listings fingerprint under the application's scratch
folder, so a model is only reused for the listings it was trained on.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from venuelens.sources.listings import ListingSource
from venuelens.sources.publishing import find_latest_version
from venuelens.sources.tables import fingerprint
from venuelens.sources.workspace import scratch_root

TrainingJob = Callable[[SparkSession, ListingSource, str], dict[str, DataFrame]]


def train(spark: SparkSession, data_dir: str, job: TrainingJob) -> dict[str, DataFrame]:
    """Run the training job on the folder's listings, replacing its previous model for them."""
    return job(
        spark, ListingSource.in_folder(data_dir), _output_path(spark, data_dir, job)
    )


def ensure_trained_output(spark: SparkSession, data_dir: str, job: TrainingJob) -> str:
    """Return the job's output path for the folder's listings, training a model if none exists."""
    output = _output_path(spark, data_dir, job)
    if find_latest_version(spark, output) is None:
        job(spark, ListingSource.in_folder(data_dir), output)
    return output


def _output_path(spark: SparkSession, data_dir: str, job: TrainingJob) -> str:
    data_fingerprint = fingerprint(spark, data_dir, "listings", "listing_files")
    return f"{scratch_root(spark)}/{job.__name__}-{data_fingerprint}"
