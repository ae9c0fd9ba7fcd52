"""Split CSV exports into records and resolve their columns by header name.

Spark's CSV reader applies one column order to all files, cannot detect an extra empty field, and
rewrites line breaks inside quotes. Exports have varying schemas and must load unchanged, so they
are parsed with regular expressions instead, still inside the JVM (see `csv_syntax`). A file yields
the same records whether it is read whole or in splits.

A table of landed exports and a folder of CSV files yield the same *export lines*: `file_id`,
`file_name`, the file's `headings`, and each raw `record` with its 1-based `record_no`. Every
export in a table, even an empty one, also has a line 0 that represents the file itself.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
    xxhash64,
)

from venuelens.operators.joins import broadcast_if_small
from venuelens.operators.ranking import number_rows
from venuelens.operators.reshaping import with_columns_evaluated_once, shared
from venuelens.sources import csv_syntax, filesystem
from venuelens.sources.large_files import reassemble_records
from venuelens.sources.schemas import EXPORT_HEADERS, LISTING_COLUMNS, NULL_TOKENS
from venuelens.sources.tables import BATCH_BYTES, read_parquet, stream_parquet
from venuelens.sources.workspace import checkpoint_df

# CSV files above this size are read in splits instead of as a single value.
WHOLE_FILE_BYTES = 32 << 20

# A table with less than this per core may have too few row groups to keep every core busy.
ROW_GROUP_BYTES = 128 << 20

# Records from exports above this size are repartitioned across tasks.
LONG_EXPORT_BYTES = 2 << 20

FILE_LISTING = "path string, modificationTime timestamp, length bigint, content binary"


def read_export_lines(
    spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read export lines from a `.parquet` table of landed exports, a CSV file or a CSV folder.

    CSV files are assigned a `file_id` in path order.
    """
    if _is_table(path):
        return _read_table_lines(read_parquet(spark, path, "listing_files"), path)
    file_metadata = (
        spark.read.format("binaryFile").load(path).select(*_file_metadata_columns())
    )
    files = number_rows(file_metadata, [], ["file_path"]).withColumnRenamed(
        "position", "file_id"
    )
    return _read_file_lines(files, [path], whole_file_bytes)


def stream_exports(spark: SparkSession, path: str) -> DataFrame:
    """Stream exports from a `.parquet` table, or the metadata of files that land in a folder."""
    if _is_table(path):
        return stream_parquet(spark, path, "listing_files")
    reader = spark.readStream.schema(FILE_LISTING).option(
        "maxBytesPerTrigger", BATCH_BYTES
    )
    return (
        reader.format("binaryFile").load(path).select("path", *_file_metadata_columns())
    )


def read_batch_lines(
    batch_df: DataFrame, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read the lines of a `stream_exports` micro-batch. A CSV file's `file_id` is its path hash."""
    if _is_table(path):
        return _read_table_lines(batch_df, path)
    files = checkpoint_df(batch_df.withColumn("file_id", xxhash64("file_path")))
    # The stream has already listed these files, so their paths fit in driver memory.
    paths = [filesystem.escape_glob(row.path) for row in files.select("path").collect()]
    return _read_file_lines(files.drop("path"), paths, whole_file_bytes)


def split_export_lines(files: DataFrame) -> DataFrame:
    """Explode `csv_text`, which holds one export per row, into export lines."""
    records = regexp_extract_all("csv_text", lit(csv_syntax.RECORD_PATTERN), 0)
    files_with_headers = _with_headers(
        files, regexp_extract("csv_text", csv_syntax.RECORD_PATTERN, 0)
    )
    numbered_records = posexplode_outer(records).alias("record_no", "record")
    return (
        files_with_headers.select(
            "file_id", "file_name", "headings", "positions", numbered_records
        )
        .filter(
            csv_syntax.fail_if_unclosed_quote(
                col("record") == csv_syntax.UNCLOSED_QUOTE, "file_name"
            )
        )
        .withColumn("record_no", coalesce("record_no", lit(0)).cast("bigint"))
    )


def with_listing_fields(lines: DataFrame) -> DataFrame:
    """Add the listing columns as strings, plus `has_extra_fields`, to export lines.

    A column is null if the file lacks it, the record ends before it, or it holds a null token.
    """
    fields = transform(
        csv_syntax.fields(when(is_record(), col("record"))), _normalize_nulls
    )
    values = {name: get("fields", col(f"positions.{name}")) for name in LISTING_COLUMNS}
    has_extra_fields = array_size("fields") > array_size("headings")
    return (
        with_columns_evaluated_once(lines, fields=fields)
        .withColumns({**values, "has_extra_fields": has_extra_fields})
        .drop("fields", "positions")
    )


def is_record() -> Column:
    """Return whether an export line is a data record."""
    return col("record_no") > 0


def get_well_formed_records(lines: DataFrame) -> DataFrame:
    """Return records with no more fields than their header, with listing columns as strings."""
    return with_listing_fields(lines.filter(is_record())).filter(
        ~col("has_extra_fields")
    )


def _is_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _file_metadata_columns() -> list[str]:
    return [f"_metadata.{name}" for name in ("file_path", "file_name", "file_size")]


def _read_file_lines(
    files: DataFrame, paths: list[str], whole_file_bytes: int
) -> DataFrame:
    reader = files.sparkSession.read
    file_lookup = broadcast_if_small(files.drop("file_size"))
    is_large = col("_metadata.file_size") > whole_file_bytes
    text = regexp_replace("value", r"\A\x{FEFF}", "").alias("csv_text")
    small_files = (
        reader.text(paths, wholetext=True)
        .filter(~is_large)
        .select("_metadata.file_path", text)
    )
    lines = split_export_lines(small_files.join(file_lookup, "file_path"))
    if files.filter(col("file_size") > whole_file_bytes).isEmpty():
        return lines
    large_file_lines = _parse_large_file_lines(
        reader.text(paths, lineSep="\n").filter(is_large)
    )
    return lines.unionByName(
        large_file_lines.join(file_lookup, "file_path").select(*lines.columns)
    )


def _read_table_lines(files: DataFrame, path: str) -> DataFrame:
    """Split exports into lines within their partitions, shuffling only the lines of long exports.

    Small tables are repartitioned first to use every core.
    """
    spark = files.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    files = files.select("file_id", "file_name", "csv_text")
    if filesystem.size(spark, path) < num_cores * ROW_GROUP_BYTES:
        files = shared(files.repartition(num_cores, "file_id"))
    is_long = coalesce(octet_length("csv_text") > LONG_EXPORT_BYTES, lit(False))
    long_export_lines = split_export_lines(files.filter(is_long)).repartition(
        "file_id", "record_no"
    )
    return split_export_lines(files.filter(~is_long)).unionByName(long_export_lines)


def _normalize_nulls(field: Column) -> Column:
    return when(~field.isin(*NULL_TOKENS), field)


def _with_headers(files: DataFrame, header: Column) -> DataFrame:
    """Add each file's `headings`, and the `positions` of the listing columns (-1 if absent)."""
    headings = when(header == "", array()).otherwise(csv_syntax.fields(header))
    positions = (
        (array_position("headings", EXPORT_HEADERS.get(name, name)) - 1)
        .cast("int")
        .alias(name)
        for name in LISTING_COLUMNS
    )
    return files.withColumn("headings", headings).withColumn(
        "positions", struct(*positions)
    )


def _parse_large_file_lines(text: DataFrame) -> DataFrame:
    records = reassemble_records(text)
    headers = _with_headers(records.filter(~is_record()), col("record"))
    file_schemas = checkpoint_df(headers.select("file_path", "headings", "positions"))
    return records.join(broadcast_if_small(file_schemas), "file_path")
