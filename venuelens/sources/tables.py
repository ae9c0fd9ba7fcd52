"""Readers for input tables stored as `<name>.parquet` in a single data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, lit, xxhash64

from venuelens.sources.schemas import TABLE_SCHEMAS

# Process a backlog in micro-batches of this size to limit the work lost on failure.
BATCH_BYTES = 256 << 30


def table_path(data_dir: str, name: str) -> str:
    """Return the named table's path, which may be a single file or a folder of part files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema_of: str) -> DataFrame:
    """Read Parquet with the named table's declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[schema_of]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from the data folder."""
    return read_parquet(spark, table_path(data_dir, name), name)


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the imported, uncleaned listings."""
    return read_table(spark, data_dir, "listings")


def fingerprint(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Hash the tables' file metadata for change detection, without reading file contents."""
    pattern = table_path(data_dir, f"{{{','.join(names)}}}")
    files = spark.read.load(pattern, format="binaryFile", recursiveFileLookup=True)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files.agg(F.hex(coalesce(digest, lit(0)))).first()[0]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the named table from the data folder as Parquet files are added to it."""
    return stream_parquet(spark, table_path(data_dir, name), name)


def stream_parquet(
    spark: SparkSession, path: str, schema_of: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a Parquet file or folder using the named table's declared schema."""
    # The streaming file source rejects a single file path, but accepts a glob that matches one.
    parent, sep, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(TABLE_SCHEMAS[schema_of])
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(
        f"{parent}{sep}{{{name}}}"
    )
