"""Tests for listing sources, versioned publishing and the shared directory."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from tests import tables
from tests.comparing import assert_same_rows
from venuelens.concurrency import run_concurrently
from venuelens.errors import MissingInputError, SetupError
from venuelens.plans.ingestion.jobs import run_full_refresh
from venuelens.sources import publishing, workspace
from venuelens.sources.listings import ListingSource
from venuelens.sources.tables import fingerprint, read_listings, table_path


def test_prefers_table_over_exports(spark, odd_dir):
    shape = ListingSource.in_folder(odd_dir).load(spark).shape().first()
    assert (shape.source, shape.row_count, len(shape.column_names)) == (
        "table",
        750,
        17,
    )


@pytest.mark.parametrize(
    "table", ["{folder}/absent.parquet", "{folder}/torn.parquet", "no_table"]
)
def test_logs_unreadable_table_and_falls_back_to_exports(
    spark, odd_dir, tmp_path, caplog, table
):
    (tmp_path / "torn.parquet").write_text("made up, and not Parquet")
    source = ListingSource(
        table.format(folder=tmp_path), table_path(odd_dir, "listing_files")
    )
    assert source.load(spark).origin == "files"
    assert "Cannot read listings" in caplog.text


def test_load_fails_without_readable_source(spark, tmp_path):
    with pytest.raises(MissingInputError):
        ListingSource.in_folder(str(tmp_path)).load(spark)


def test_catalog_source_adds_row_ids_and_validates_required_columns(spark, odd_dir):
    read_listings(spark, odd_dir).select("name", "rate").createOrReplaceTempView(
        "outlets"
    )
    loaded = ListingSource(table="outlets").load(spark)
    assert loaded.snapshot(["name"]).select("row_id").distinct().count() == 750
    with pytest.raises(MissingInputError, match="votes"):
        loaded.snapshot(["name", "votes"])


def test_row_ids_preserve_load_order_for_extreme_file_ids(spark, tmp_path):
    files = {
        -5: "name,votes\na,1\nb,2\n",
        2**62: "name\nc\n",
        2**62 + 1: "votes,name\n4,d\n",
    }
    tables.append_part_file(
        tmp_path, "listing_files", [tables.export(*item) for item in files.items()]
    )
    exports_path = table_path(tmp_path, "listing_files")
    import_path = str(tmp_path / "imported")
    run_full_refresh(spark, exports_path, import_path)
    for source in (
        ListingSource(exports=exports_path),
        ListingSource(table=import_path),
    ):
        rows = sorted(source.load(spark).snapshot(["name", "votes"]).collect())
        assert [row[1:] for row in rows] == [("a", 1), ("b", 2), ("c", None), ("d", 4)]
        assert len({row.row_id for row in rows}) == 4


def test_failed_publish_keeps_previous_version_current(spark, tmp_path):
    output = str(tmp_path)
    with pytest.raises(MissingInputError):
        publishing.read_published(spark, output, "ids")
    publishing.publish_tables(spark, output, {"ids": lambda: spark.range(1)})
    partially_failing_builders = {
        "ids": lambda: spark.range(2),
        "broken": lambda: 1 / 0,
    }
    with pytest.raises(ZeroDivisionError):
        publishing.publish_tables(spark, output, partially_failing_builders)
    assert publishing.read_published(spark, output, "ids").count() == 1
    publishing.publish_tables(spark, output, {"ids": lambda: spark.range(3)})
    assert publishing.read_published(spark, output, "ids").count() == 3


def test_concurrent_runs_get_distinct_versions(spark, tmp_path):
    with publishing.new_version(spark, str(tmp_path)) as first_version:
        with publishing.new_version(spark, str(tmp_path)) as second_version:
            assert first_version != second_version
    assert publishing.get_current_version(spark, str(tmp_path)) == second_version


def test_row_counts_include_empty_tables(spark):
    counts = publishing.count_table_rows(
        {"none": spark.range(0), "two": spark.range(2)}, "table"
    )
    assert_same_rows(counts.collect(), [("none", 0), ("two", 2)])


def test_fingerprint_depends_only_on_files_of_requested_tables(spark, tmp_path):
    data_dir = tables.write_tables(tmp_path)
    before = fingerprint(spark, data_dir, "listings")
    tables.append_part_file(tmp_path, "venue_plans", [tables.make_venue_plan(1)])
    assert fingerprint(spark, data_dir, "listings") == before
    tables.append_part_file(tmp_path, "listings", [tables.listing(1)])
    assert fingerprint(spark, data_dir, "listings") != before


def test_scratch_is_under_checkpoint_dir_and_cleanup_preserves_other_files(spark):
    scratch_path = Path(urlparse(workspace.new_scratch_path(spark, "trial")).path)
    assert scratch_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    spark.range(3).write.parquet(str(scratch_path))
    unrelated_file = Path(urlparse(workspace.shared_folder(spark)).path) / "not-ours"
    unrelated_file.touch()
    unrelated_df = spark.range(2).checkpoint()
    existing_checkpoints = set(unrelated_file.parent.glob("rdd-*"))
    workspace.checkpoint_df(spark.range(3))
    (checkpoint,) = set(unrelated_file.parent.glob("rdd-*")) - existing_checkpoints
    workspace.cleanup_scratch(spark)
    assert unrelated_file.exists() and unrelated_df.count() == 2
    assert not scratch_path.exists() and not checkpoint.exists()


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        workspace.shared_folder(mock_spark)


def test_concurrent_actions_preserve_result_order_and_inherit_job_group(spark):
    sc = spark.sparkContext
    actions = [
        lambda n=n: (n, sc.getLocalProperty("spark.jobGroup.id")) for n in range(20)
    ]
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert run_concurrently(spark, actions) == [(n, "nightly") for n in range(20)]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
