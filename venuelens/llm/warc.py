"""Archive web pages as WARC 1.1 records in seekable Zstandard bundles, and read them back.

An archive is a directory. `bundles/*.warc.zst` contain the records, grouped into independent frames
and followed by a seek table. The Parquet table `index` maps each record ID to its bundle, frame and
offset within that frame, so reading one record decompresses only one frame.

Spark serialises and parses the records; Python only handles framing and storage. Bundles are
content-addressed and written atomically, so task retries are idempotent. The index is committed
last and is the source of truth for the archive's contents. The directory must be accessible to
PyArrow from every executor, for example on a mounted disk, HDFS or an object store.
"""

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    format_string,
    lit,
    nullif,
    regexp_extract,
    replace,
    sha2,
    struct,
    to_json,
    when,
)

from venuelens.errors import SetupError
from venuelens.llm.columns import nulls_last_key, null_to_empty
from venuelens.llm.lookups import with_lookup
from venuelens.llm.seekable_zstd import FrameReader, FrameWriter
from venuelens.operators.reshaping import repartition_for_fanout
from venuelens.shipping import ship_library
from venuelens.sources import filesystem
from venuelens.sources.workspace import materialize_to_parquet

INDEX_SCHEMA = (
    "record_id string, page_id bigint, frame int, offset int, length int, bundle string"
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
BLANK_LINE = "\r\n\r\n"
MAX_RECORDS_PER_BUNDLE = 100_000
FRAMES_PER_READ = 4
READ_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ArchiveSettings:
    """Options for writing an archive.

    `captured_at` is the WARC-Date of every record. Payloads smaller than `min_revisit_bytes` are
    never deduplicated.
    """

    captured_at: str = "1970-01-01T00:00:00Z"
    min_revisit_bytes: int = 100
    frame_bytes: int = 256 << 10
    bundle_bytes: int = 32 << 20
    level: int = 3


def write_archive(
    pages_df: DataFrame, archive_dir: str, settings: ArchiveSettings = ArchiveSettings()
) -> None:
    """Write a new archive with one WARC record per (`page_id`, `url`, `html`) row.

    Among pages with the same payload, the one with the smallest ID is written as a response and the
    rest as revisits. Null IDs sort last, and rows tied for the smallest ID are all responses. Null
    HTML becomes an empty payload, a null URL becomes `about:blank`, and line breaks in URLs are
    percent-encoded. Duplicate rows produce duplicate records. Other columns are ignored, and empty
    input produces an empty archive. Raises `SetupError` if the archive already exists.
    """
    spark = pages_df.sparkSession
    if filesystem.exists(spark, f"{archive_dir}/index"):
        raise SetupError(f"{archive_dir} holds an archive already.")
    ship_library(spark)
    bundles_uri = _bundle_folder(spark, archive_dir)

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _iter_rows(batches)
        for first_row in rows:
            yield _write_bundle(chain([first_row], rows), bundles_uri, settings)

    _build_records(pages_df, settings).mapInArrow(
        write_bundles, INDEX_SCHEMA
    ).write.parquet(f"{archive_dir}/index")


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the index of `record_id` to `bundle`, `frame`, in-frame `offset` and `length`."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{archive_dir}/index")


def read_records(
    spark: SparkSession, archive_dir: str, index_df: DataFrame | None = None
) -> DataFrame:
    """Fetch and parse the records in `index_df` (default: all), reading only the frames needed.

    All columns are parsed from the record itself: `record_id`, `record_type`, `page_id`, `url`, the
    payload's `stated_digest`, `refers_to_record` and `payload` (empty for a revisit).
    """
    ship_library(spark)
    bundles_uri = _bundle_folder(spark, archive_dir)

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in _fetch_records(_iter_rows(batches), bundles_uri):
            buffer.append(_split_record(record))
            buffered_bytes += len(record)
            if buffered_bytes >= READ_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    def extract_header(name: str) -> Column:
        return nullif(regexp_extract("header", f"\r\n{name}: ([^\r]*)", 1), lit(""))

    index_df = read_index(spark, archive_dir) if index_df is None else index_df
    location_cols = ["bundle", "frame", "offset", "length"]
    frame_group = floor(col("frame") / FRAMES_PER_READ)
    sorted_df = repartition_for_fanout(
        index_df.select(*location_cols), "bundle", frame_group
    ).sortWithinPartitions(*location_cols)
    return sorted_df.mapInArrow(fetch_batches, "header string, payload binary").select(
        extract_header("WARC-Record-ID").alias("record_id"),
        extract_header("WARC-Type").alias("record_type"),
        extract_header("Page-ID").cast("bigint").alias("page_id"),
        extract_header("WARC-Target-URI").alias("url"),
        extract_header("WARC-Payload-Digest").alias("stated_digest"),
        extract_header("WARC-Refers-To").alias("refers_to_record"),
        "payload",
    )


def audit_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Verify each record's payload digest.

    Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `intact`.
    Size and SHA-256 are computed from the stored payload. A revisit uses the payload of the
    referenced response, whose page ID is `refers_to`. `intact` is true if the computed digest
    matches the one in the record header.
    """
    payload_stats = struct(
        "page_id",
        F.length("payload").cast("bigint").alias("bytes"),
        sha2("payload", 256).alias("digest"),
    )
    records_df = (
        read_records(spark, archive_dir)
        .withColumn("own", payload_stats)
        .drop("payload", "url")
    )
    records_df = materialize_to_parquet(records_df, "archive-audit")
    referenced_ids_df = records_df.select(
        col("refers_to_record").alias("record_id")
    ).distinct()
    responses_df = records_df.join(referenced_ids_df, "record_id").groupBy(
        col("record_id").alias("key")
    )
    responses_df = responses_df.agg(F.min("own").alias("own"))
    # Responses join on their own record ID to avoid skew from null join keys.
    join_key = coalesce("refers_to_record", "record_id")
    resolved_df = with_lookup(
        records_df, "response", join_key, responses_df, spread_by="record_id"
    )
    is_revisit = col("record_type") == "revisit"
    payload = when(is_revisit, col("response.own")).otherwise(col("own"))
    return resolved_df.select(
        "page_id",
        payload.bytes.alias("payload_bytes"),
        payload.digest.alias("payload_digest"),
        "record_type",
        when(is_revisit, payload.page_id).alias("refers_to"),
        concat(lit("sha256:"), payload.digest)
        .eqNullSafe(col("stated_digest"))
        .alias("intact"),
    )


def _build_records(pages_df: DataFrame, settings: ArchiveSettings) -> DataFrame:
    """Build `record_id`, `page_id` and serialised `record` per page, aggregating only digests."""
    url = coalesce("url", lit("about:blank"))
    for character in "\r\n":
        url = replace(url, lit(character), lit(quote(character)))
    payload = null_to_empty("html").cast("binary")
    captures_df = pages_df.select(
        col("page_id").cast("bigint"),
        url.alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    ).withColumn("record_id", _record_id(to_json(struct("page_id", "url", "digest"))))

    sort_key = struct(nulls_last_key("page_id").alias("page"), "record_id")
    duplicates_df = (
        captures_df.filter(F.length("payload") >= settings.min_revisit_bytes)
        .groupBy(col("digest").alias("key"))
        .agg(F.min(sort_key).alias("first"), count("*").alias("captures"))
        .filter(col("captures") > 1)
    )
    captures_df = with_lookup(
        captures_df, "same", col("digest"), duplicates_df, spread_by="page_id"
    )
    is_revisit = nulls_last_key("page_id") > col("same.first.page")
    original_id = when(is_revisit, col("same.first.record_id"))
    record = _serialise_record(original_id, settings.captured_at)
    return captures_df.select("record_id", "page_id", record.alias("record"))


def _record_id(natural_key: Column) -> Column:
    """Build a name-based (version 8) UUID, so that record IDs are deterministic across runs."""
    digest = sha2(natural_key, 256)
    groups = (
        digest.substr(start, n)
        for start, n in ((1, 8), (9, 4), (13, 3), (16, 3), (19, 12))
    )
    return format_string("<urn:uuid:%s-%s-8%s-8%s-%s>", *groups)


def _serialise_record(original_id: Column, captured_at: str) -> Column:
    """Serialise a response record, or a revisit with no payload if `original_id` is not null."""
    http_header = concat(
        lit(HTTP_HEADER_PREFIX), F.length("payload"), lit(BLANK_LINE)
    ).cast("binary")
    body = when(original_id.isNull(), col("payload")).otherwise(lit(b""))
    fields = {
        "WARC-Type": when(original_id.isNull(), "response").otherwise("revisit"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Refers-To": original_id,
        "WARC-Profile": when(original_id.isNotNull(), REVISIT_PROFILE),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines).cast("binary")
    separator = lit(BLANK_LINE.encode())
    return concat(header, separator, http_header, body, separator)


def _split_record(record: bytes) -> dict:
    separator = BLANK_LINE.encode()
    header, http_header, rest = record.split(separator, 2)
    expected_length_field = b"\r\nContent-Length: %d" % (len(http_header) + len(rest))
    if not (header.startswith(b"WARC/1.") and header.endswith(expected_length_field)):
        raise ValueError("The index does not point at a whole WARC record.")
    return {
        "header": header.decode(errors="replace"),
        "payload": rest[: -len(separator)],
    }


def _bundle_folder(spark: SparkSession, archive_dir: str) -> str:
    return quote(filesystem.qualify_path(spark, f"{archive_dir}/bundles"), safe="/:@")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for values in zip(*batch.columns):
            yield tuple(value.as_py() for value in values)


def _write_bundle(
    rows: Iterator[tuple], bundles_uri: str, settings: ArchiveSettings
) -> pa.RecordBatch:
    """Consume rows until a bundle is full, write it, and return its index entries."""
    writer = FrameWriter(settings.frame_bytes, settings.level)
    entries = []
    for record_id, page_id, record in rows:
        entries.append((record_id, page_id, *writer.add(record), len(record)))
        is_full = writer.compressed_bytes >= settings.bundle_bytes
        if is_full or len(entries) == MAX_RECORDS_PER_BUNDLE:
            break
    content = writer.finish()
    name = f"{hashlib.sha256(content).hexdigest()[:32]}.warc.zst"
    fs, bundles_dir = FileSystem.from_uri(bundles_uri)
    fs.create_dir(bundles_dir)
    temp_path = f"{bundles_dir}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    fs.move(temp_path, f"{bundles_dir}/{name}")
    types = (pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.string())
    columns = map(pa.array, [*zip(*entries), [name] * len(entries)], types)
    return pa.record_batch(
        list(columns), [field.split()[0] for field in INDEX_SCHEMA.split(",")]
    )


def _fetch_records(locations: Iterator[tuple], bundles_uri: str) -> Iterator[bytes]:
    fs, bundles_dir = FileSystem.from_uri(bundles_uri)
    for bundle, bundle_entries in groupby(locations, itemgetter(0)):
        with fs.open_input_file(f"{bundles_dir}/{bundle}") as file:
            reader = FrameReader(file)
            for frame_index, frame_entries in groupby(bundle_entries, itemgetter(1)):
                frame = reader.frame(frame_index)
                yield from (
                    frame[offset : offset + length]
                    for *_, offset, length in frame_entries
                )
