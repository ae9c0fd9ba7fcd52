"""Test WARC archives for lossless round trips and format compatibility. All pages are synthetic."""

import hashlib
import io
import re
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tests.comparing import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_same_multiset, frame, prose
from venuelens.errors import SetupError
from venuelens.llm import duckdb_sql, queries, warc
from venuelens.llm.seekable_zstd import FrameReader, FrameWriter

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
SMALL_FRAMES = warc.ArchiveSettings(frame_bytes=3000, bundle_bytes=6000)
PAYLOADS = [
    *("é" * 50, "é" * 50, "x" * 99, "x" * 99),
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n",
    prose(1, 200_000),
    *EDGE_CASE_TEXTS,
    *(prose(n % 40, 100) for n in range(120)),
]
PAGES = [(n, f"https://example.org/{n}", html) for n, html in enumerate(PAYLOADS)]
PAGES += [
    PAGES[0],
    PAGES[1],
    (None, None, "é" * 50),
    (-1, "https://example.org/\r\nPage-ID: 7", None),
]


def write_test_archive(spark, archive_dir: Path, pages=PAGES) -> str:
    pages_df = frame(spark, pages, PAGE_SCHEMA).withColumns(
        dict.fromkeys(["payload", "digest"], lit(0))
    )
    warc.write_archive(pages_df, str(archive_dir), SMALL_FRAMES)
    return str(archive_dir)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> str:
    return write_test_archive(spark, tmp_path_factory.mktemp("archive") / "with space")


def test_pages_are_stored_as_responses_or_revisits_of_first_matching_payload(
    spark, tmp_path, either_join
):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        first_id = min(
            n for n, _, other_html in PAGES if n is not None and other_html == html
        )
        type_and_ref = (
            ("revisit", first_id)
            if len(payload) >= 100 and page_id != first_id
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_ref,
                True,
            )
        )
    assert_same_multiset(
        warc.audit_archive(spark, write_test_archive(spark, tmp_path)).collect(),
        expected,
    )


def test_bundles_are_standard_zstd_streams_of_valid_warc_records(archive):
    bundles = list(Path(archive, "bundles").iterdir())
    record_count = 0
    for bundle in bundles:
        reader = zstandard.ZstdDecompressor().stream_reader(
            bundle.read_bytes(), read_across_frames=True
        )
        stream = io.BytesIO(reader.read())
        while version := stream.readline():
            header = b"".join(iter(stream.readline, b"\r\n")).decode()
            block = stream.read(
                int(re.search(r"^Content-Length: (\d+)", header, re.MULTILINE)[1])
            )
            assert (version, block[:8], stream.read(4)) == (
                b"WARC/1.1\r\n",
                b"HTTP/1.1",
                b"\r\n\r\n",
            )
            assert re.search(
                r"WARC-Record-ID: <urn:uuid:[0-9a-f-]{36}>\r\nWARC-Date: ", header
            )
            record_count += 1
    assert len(bundles) > 3 and record_count == len(PAGES)


def test_reads_record_when_other_frames_are_corrupt(spark, tmp_path):
    archive_dir = write_test_archive(spark, tmp_path)
    index_df = warc.read_index(spark, archive_dir)
    entry = index_df.filter(
        "frame > 0 AND offset > 0 AND page_id BETWEEN 14 AND 53"
    ).first()
    bundle = Path(archive_dir, "bundles", entry.bundle)
    content = bundle.read_bytes()
    bundle.write_bytes(content[:30] + bytes(20) + content[50:])
    (record,) = warc.read_records(
        spark, archive_dir, index_df.filter(index_df.record_id == entry.record_id)
    ).collect()
    assert (record.page_id, record.url, record.payload.decode()) == PAGES[entry.page_id]
    with pytest.raises(PythonException, match="ZstdError"):
        warc.read_records(spark, archive_dir).collect()


def test_write_is_deterministic_and_never_overwrites_an_archive(
    spark, archive, tmp_path
):
    def get_bundle_names(archive_dir: str) -> set[str]:
        return {bundle.name for bundle in Path(archive_dir, "bundles").iterdir()}

    assert get_bundle_names(write_test_archive(spark, tmp_path)) == get_bundle_names(
        archive
    )
    with pytest.raises(SetupError):
        write_test_archive(spark, tmp_path)


def test_seek_table_matches_zstd_seekable_format():
    writer = FrameWriter(frame_bytes=5, level=3)
    assert [writer.add(record) for record in (b"abc", b"defg", b"h")] == [
        (0, 0),
        (0, 3),
        (1, 0),
    ]
    content = writer.finish()
    magic, table_size, zstd_size_0, raw_size_0, zstd_size_1, raw_size_1, *footer = (
        struct.unpack("<6IIBI", content[-33:])
    )
    assert (magic, table_size, raw_size_0, raw_size_1, footer) == (
        0x184D2A5E,
        25,
        7,
        1,
        [2, 0, 0x8F92EAB1],
    )
    assert zstd_size_0 + zstd_size_1 == len(content) - 33
    reader = FrameReader(io.BytesIO(content))
    assert [reader.frame(frame_index) for frame_index in range(len(reader))] == [
        b"abcdefg",
        b"h",
    ]
    with pytest.raises(ValueError):
        FrameReader(io.BytesIO(content[:-1]))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        warc.audit_archive(spark, write_test_archive(spark, tmp_path, [])).collect()
        == []
    )


def test_archive_round_trip_query_matches_sql(spark, small_dir):
    actual_df = queries.archive_round_trip(spark, small_dir)
    assert_matches_sql(actual_df, duckdb_sql.ARCHIVE_ROUND_TRIP, small_dir)
