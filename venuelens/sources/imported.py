"""Layout of the import output: one Parquet table, partitioned by each line's `outcome`.

The `accepted` partition is the listings table and the `rejected` partition is its quarantine. The
`received` partition has one row per export, including empty ones. A single write produces all three
in one pass over the exports and commits them together. A streaming import writes one such table
per `batch`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from venuelens.sources.schemas import LISTING_COLUMNS, LISTING_FIELDS

ACCEPTED = "accepted"
REJECTED = "rejected"
RECEIVED = "received"

IMPORT_SCHEMA = (
    f"file_id bigint, record_no bigint, {LISTING_FIELDS}, "
    "reasons array<string>, record string, batch bigint, outcome string"
)


def read_import(spark: SparkSession, folder: str) -> DataFrame:
    """Read all partitions of an import's output."""
    return spark.read.schema(IMPORT_SCHEMA).parquet(folder)


def accepted_folder(folder: str) -> str:
    """Return the path of a full import's `accepted` partition, which holds the listings table."""
    return f"{folder}/outcome={ACCEPTED}"


def read_accepted(spark: SparkSession, folder: str) -> DataFrame:
    """Read the accepted listings, with each row's source file ID and record number."""
    return _filter_accepted(read_import(spark, folder))


def stream_accepted(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the accepted listings of a streaming import as each micro-batch is committed."""
    return _filter_accepted(spark.readStream.schema(IMPORT_SCHEMA).parquet(folder))


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw rejected records, with the validation rules that each one failed."""
    rejected_df = read_import(spark, folder).filter(col("outcome") == REJECTED)
    return rejected_df.select("file_id", "record_no", "reasons", "record")


def _filter_accepted(import_df: DataFrame) -> DataFrame:
    accepted_df = import_df.filter(col("outcome") == ACCEPTED)
    return accepted_df.select("file_id", "record_no", *LISTING_COLUMNS)
