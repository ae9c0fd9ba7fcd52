"""Tests that streaming output matches a full batch run after stops, crashes and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from tests import tables
from tests.comparing import assert_matches_sql, assert_same_rows, configured
from venuelens.errors import SetupError
from venuelens.plans.ingestion.reports import load_totals
from venuelens.plans.modelling.jobs import run_forest_training, run_plan_scoring
from venuelens.plans.modelling.queries import score_venue_plans
from venuelens.plans.modelling.regressors import Forest
from venuelens.sources.imported import read_accepted, read_import, read_quarantine
from venuelens.sources.listings import ListingSource, stream_listings
from venuelens.sources.publishing import publish_tables
from venuelens.sources.tables import (
    read_table,
    stream_parquet,
    stream_table,
    table_path,
)
from venuelens.streaming import duckdb_sql as expected
from venuelens.streaming import jobs, queries, sinks
from venuelens.streaming.running import STATE_SETTINGS, table_folder

EDGE_CASE_TABLES = tables.make_edge_case_tables()

LISTING_STREAMS = {
    "distinct": (
        jobs.start_deduplication,
        jobs.distinct_table,
        expected.STREAM_DISTINCT_LISTINGS,
    ),
    "totals": (
        jobs.start_locality_totals,
        jobs.totals_table,
        expected.STREAM_LOCALITY_TOTALS,
    ),
}


def crash(*_arguments):
    raise OSError("a failure made up for the test")


def crash_before_publishing(patch) -> None:
    patch.setattr(sinks.filesystem, "create_file", crash)


def crash_after_publishing(patch) -> None:
    create_file = sinks.filesystem.create_file
    patch.setattr(
        sinks.filesystem, "create_file", lambda *args: crash(create_file(*args))
    )


@pytest.mark.parametrize("name", LISTING_STREAMS)
def test_listing_stream_handles_crashes_and_late_duplicates(
    spark, tmp_path, monkeypatch, name
):
    start_stream, get_table, sql = LISTING_STREAMS[name]
    data_dir = str(tmp_path)
    output = str(tmp_path / "output")
    rows = EDGE_CASE_TABLES["listings"]

    def run_stream():
        start_stream(
            spark, stream_table(spark, data_dir, "listings"), output
        ).awaitTermination()

    tables.append_part_file(tmp_path, "listings", rows[:400])
    run_stream()
    scenarios = [
        (rows[400:], crash_before_publishing),
        (rows[:3], crash_after_publishing),
    ]
    for batch, inject_failure in scenarios:
        tables.append_part_file(
            tmp_path, "listings", [*batch, tables.listing(len(batch), location="New")]
        )
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            inject_failure(patch)
            run_stream()
        run_stream()
        assert_matches_sql(get_table(output).read(spark), sql, data_dir)

    tables.append_part_file(tmp_path, "listings", [tables.listing(3, location="New")])
    run_stream()
    run_stream()
    assert_matches_sql(get_table(output).read(spark), sql, data_dir)


@pytest.mark.parametrize("name", LISTING_STREAMS)
def test_output_is_independent_of_micro_batch_size(spark, odd_dir, tmp_path, name):
    start_stream, get_table, sql = LISTING_STREAMS[name]
    stream_df = stream_parquet(
        spark, table_path(odd_dir, "listings"), "listings", batch_bytes=1
    )
    query = start_stream(spark, stream_df, str(tmp_path), "10 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert query.lastProgress.batchId >= 1
    assert_matches_sql(get_table(str(tmp_path)).read(spark), sql, odd_dir)
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_table_is_empty_before_first_batch(spark, tmp_path):
    for _, get_table, _ in LISTING_STREAMS.values():
        assert get_table(str(tmp_path)).read(spark).isEmpty()


def test_each_export_is_imported_exactly_once(spark, tmp_path):
    output = str(tmp_path / "output")
    exports = EDGE_CASE_TABLES["listing_files"]
    for batch in (exports[4:], exports[:4], None):
        if batch:
            tables.append_part_file(tmp_path, "listing_files", batch)
        jobs.start_import(
            spark, table_path(tmp_path, "listing_files"), output
        ).awaitTermination()
    totals_df = load_totals(read_import(spark, table_folder(output)))
    assert_matches_sql(totals_df, expected.STREAM_IMPORT_LISTINGS, str(tmp_path))


def test_ingested_csv_files_feed_downstream_jobs_and_streams(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output = str(tmp_path / "a")
    totals_dir = str(tmp_path / "b")
    landing_dir.mkdir()
    table = table_folder(output)
    csv_contents = ["location,votes\na,1\nb,many\n", 'votes,location\n3,"c\nd"\n']
    for index, content in enumerate(csv_contents):
        (landing_dir / f"{index}.csv").write_text(content)
        jobs.start_import(spark, str(landing_dir), output).awaitTermination()
        jobs.start_locality_totals(
            spark, stream_listings(spark, table), totals_dir
        ).awaitTermination()

    expected_rows = [("a", 1), ("c\nd", 3)]
    listings_df = ListingSource(table=table).load(spark).snapshot(["location", "votes"])
    assert_same_rows(listings_df.drop("row_id").collect(), expected_rows)
    totals_df = jobs.totals_table(totals_dir).read(spark)
    assert_same_rows(
        totals_df.select("location", "total_votes").collect(), expected_rows
    )
    assert read_quarantine(spark, table).select("record").collect() == [("b,many",)]


def test_large_file_is_split_and_imported_exactly_once_despite_crashes(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    output = str(tmp_path / "output")
    landing_dir.mkdir()
    listings = [tables.listing(n, name=f"Two\nlines {n}") for n in range(300)]
    (landing_dir / "big [1].csv").write_bytes(tables.csv_text(listings).encode())

    def run_stream():
        with configured(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
            jobs.start_import(
                spark, str(landing_dir), output, whole_file_bytes=1
            ).awaitTermination()

    rename = sinks.filesystem.rename
    for failing_rename in (crash, lambda *args: crash(rename(*args))):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(sinks.filesystem, "rename", failing_rename)
            run_stream()
    run_stream()
    names_df = (
        read_accepted(spark, table_folder(output)).orderBy("record_no").select("name")
    )
    assert [name for (name,) in names_df.collect()] == [
        listing["name"] for listing in listings
    ]


def test_stream_expires_only_its_own_versions(spark, tmp_path):
    output = str(tmp_path / "output")
    table = jobs.totals_table(output)
    table.upsert(table.read(spark), 0)
    (existing_version,) = (tmp_path / "output" / "table").glob("version-*")
    for start in range(4):
        tables.append_part_file(
            tmp_path, "listings", EDGE_CASE_TABLES["listings"][start::4]
        )
    stream_df = stream_parquet(
        spark, table_path(tmp_path, "listings"), "listings", batch_bytes=1
    )
    jobs.start_locality_totals(
        spark, stream_df, output, keep_versions=2
    ).awaitTermination()
    assert (
        existing_version.exists()
        and len(list(existing_version.parent.glob("version-*"))) == 3
    )
    assert_matches_sql(
        table.read(spark), expected.STREAM_LOCALITY_TOTALS, str(tmp_path)
    )


def test_rejects_full_refresh_table_as_streaming_source(spark, tmp_path):
    publish_tables(spark, str(tmp_path), {})
    with pytest.raises(SetupError):
        stream_listings(spark, str(tmp_path))


def test_streaming_estimates_match_batch_job(spark, odd_dir, tmp_path):
    model_dir = str(tmp_path / "model")
    output = str(tmp_path / "output")
    plans = EDGE_CASE_TABLES["venue_plans"]
    run_forest_training(
        spark, ListingSource.in_folder(odd_dir), model_dir, Forest(trees=10, depth=4)
    )
    for batch in (plans[15:], plans[:25]):
        tables.append_part_file(tmp_path, "venue_plans", batch)
        stream_df = stream_table(spark, str(tmp_path), "venue_plans")
        jobs.start_plan_scoring(spark, stream_df, model_dir, output).awaitTermination()
    batch_tables = run_plan_scoring(
        spark, read_table(spark, odd_dir, "venue_plans"), model_dir, output
    )
    actual_df = jobs.estimates_table(output).read(spark)
    assert actual_df.dtypes == batch_tables["estimates"].dtypes
    assert sorted(actual_df.collect()) == sorted(batch_tables["estimates"].collect())


def test_streaming_and_batch_scoring_queries_match_on_typical_plans(spark, small_dir):
    streamed_rows = sorted(queries.stream_score_venue_plans(spark, small_dir).collect())
    plan_ids_df = (
        read_table(spark, small_dir, "venue_plans").select("plan_id").distinct()
    )
    assert len(streamed_rows) == plan_ids_df.count()
    assert streamed_rows == sorted(score_venue_plans(spark, small_dir).collect())
