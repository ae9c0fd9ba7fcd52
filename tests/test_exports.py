"""Test CSV export parsing against Python's `csv` module. The malformed exports are synthetic."""

import csv
import io
import random
import re

import pytest
from pyspark.errors import SparkRuntimeException

from tests import tables
from tests.comparing import assert_same_rows, configured
from venuelens.sources import exports, large_files
from venuelens.sources.schemas import EXPORT_HEADERS, LISTING_COLUMNS, NULL_TOKENS
from venuelens.sources.tables import table_path


def parse_reference_records(file_id: int, text: str) -> list[tuple]:
    csv.field_size_limit(1 << 30)
    rows = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
    records = []
    for record_no, fields in enumerate(rows[1:], start=1):
        fields_by_header = {
            header: field
            for header, field in zip(rows[0], fields)
            if field not in NULL_TOKENS
        }
        values = [
            fields_by_header.get(EXPORT_HEADERS.get(column, column))
            for column in LISTING_COLUMNS
        ]
        records.append((file_id, record_no, len(fields) > len(rows[0]), *values))
    return records


def assert_matches_reference_parser(lines_df, texts: dict[int, str]) -> None:
    records_df = exports.with_listing_fields(lines_df.filter(exports.is_record()))
    actual = records_df.select(
        "file_id", "record_no", "has_extra_fields", *LISTING_COLUMNS
    ).collect()
    assert_same_rows(
        actual,
        [row for item in texts.items() for row in parse_reference_records(*item)],
    )


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    rng = random.Random(5)

    def make_fuzzed_field() -> str:
        return "".join(rng.choices('a,,""\\\r\n \xe9', k=rng.randint(0, 5)))

    fuzzed_rows = [
        {column: make_fuzzed_field() for column in LISTING_COLUMNS} for _ in range(400)
    ]
    edge_case_texts = [
        row["csv_text"] for row in tables.make_edge_case_exports() if row["csv_text"]
    ]
    return dict(enumerate([*edge_case_texts, tables.csv_text(fuzzed_rows)], start=1))


@pytest.fixture
def folder(tmp_path, texts) -> str:
    for file_id, text in texts.items():
        (tmp_path / f"export {file_id:02d}.csv").write_bytes(text.encode())
    return str(tmp_path)


@pytest.mark.parametrize(
    "row_group_bytes", [1, 1 << 30], ids=["large table", "small table"]
)
def test_large_exports_are_repartitioned_without_changing_records(
    spark, tmp_path, monkeypatch, capsys, texts, row_group_bytes
):
    monkeypatch.setattr(exports, "LONG_EXPORT_BYTES", 500)
    monkeypatch.setattr(exports, "ROW_GROUP_BYTES", row_group_bytes)
    tables.append_part_file(
        tmp_path, "listing_files", [tables.export(*item) for item in texts.items()]
    )
    lines_df = exports.read_export_lines(spark, table_path(tmp_path, "listing_files"))
    assert_matches_reference_parser(lines_df, texts)
    lines_df.explain()
    assert re.search(
        r"hashpartitioning\(file_id#\w+, record_no#", capsys.readouterr().out
    )


def test_file_ids_are_assigned_in_path_order(spark, folder, texts):
    assert_matches_reference_parser(exports.read_export_lines(spark, folder), texts)


def test_records_are_reassembled_across_file_splits(spark, folder, texts):
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "9000"}):
        lines_df = exports.read_export_lines(spark, folder, whole_file_bytes=60)
        assert_matches_reference_parser(lines_df, texts)


@pytest.mark.parametrize("whole_file_bytes", [1, 1000])
def test_byte_order_mark_is_stripped_from_header(spark, tmp_path, whole_file_bytes):
    path = tmp_path / "marked.csv"
    path.write_text('"name",location\nA,B\n', encoding="utf-8-sig")
    lines_df = exports.read_export_lines(spark, str(path), whole_file_bytes)
    assert exports.get_well_formed_records(lines_df).select(
        "name", "location"
    ).collect() == [("A", "B")]


@pytest.mark.parametrize("whole_file_bytes", [1, 1 << 20], ids=["in splits", "whole"])
def test_quotes_inside_unquoted_fields_are_literal(spark, tmp_path, whole_file_bytes):
    def make_body_with_unescaped_quotes(*row_indices: int) -> str:
        names = (
            '12" Pizza' if n in row_indices else f"Outlet {n}" for n in range(1000)
        )
        return "".join(f'{name},"Harbour,\nEast"\n' for name in names)

    fuzzed_body = "".join(
        random.Random(1).choices(["a", ",", '"', '"', "\n", "\r\n"], k=20_000)
    )
    bodies = [
        make_body_with_unescaped_quotes(10),
        make_body_with_unescaped_quotes(10, 900),
        fuzzed_body + 'a"a\n',
    ]
    texts = {n: f"name,location\n{body}" for n, body in enumerate(bodies, start=1)}
    for file_id, text in texts.items():
        (tmp_path / f"{file_id}.csv").write_bytes(text.encode())
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        lines_df = exports.read_export_lines(spark, str(tmp_path), whole_file_bytes)
        assert_matches_reference_parser(lines_df, texts)


@pytest.mark.parametrize("whole_file_bytes", [1, 1 << 20], ids=["in splits", "whole"])
def test_unterminated_quoted_field_raises_error_with_file_name(
    spark, tmp_path, whole_file_bytes
):
    (tmp_path / "torn.csv").write_text('name,location\nA,B\nC,"D\nE,F\n')
    with pytest.raises(
        SparkRuntimeException, match="torn.csv has a quoted field that is never"
    ):
        exports.read_export_lines(spark, str(tmp_path), whole_file_bytes).count()


def test_oversized_record_is_rejected_before_reassembly(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(large_files, "MAX_RECORD_BYTES", 1000)
    (tmp_path / "runaway.csv").write_text('name\n"' + "line\n" * 1000 + '"\n')
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        with pytest.raises(
            SparkRuntimeException, match="runaway.csv has a record of over"
        ):
            exports.read_export_lines(spark, str(tmp_path), whole_file_bytes=1)
