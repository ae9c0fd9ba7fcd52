"""Test that the CLI dispatches each command and its options to the correct job."""

import inspect

import pytest

from tests import tables
from venuelens import cli
from venuelens.sources.tables import table_path
from venuelens.streaming.jobs import totals_table


@pytest.fixture
def run(spark, capsys):
    def run_command(*argv) -> str:
        args = cli.parse_args(list(map(str, argv)))
        args.run(spark, args)
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("command", cli.JOBS | cli.STREAMS)
def test_command_arguments_match_job_signature(command):
    job, inputs = (cli.JOBS | cli.STREAMS)[command]
    bound = inspect.signature(job).bind("a session", *inputs, "a folder")
    assert bound.arguments["output"] == "a folder"


def test_listings_job_requires_a_source(capsys):
    with pytest.raises(SystemExit):
        cli.parse_args(["report-pack", "--output", "anywhere"])
    assert "needs --table, --exports or both" in capsys.readouterr().err


def test_imported_table_can_be_queried_with_sql(run, tmp_path):
    export_path = tmp_path / "listings.csv"
    table_dir = tmp_path / "table"
    export_path.write_text(
        tables.csv_text([tables.listing(1, approx_cost_for_two="1,200")])
    )
    assert run("import", "--exports", export_path, "--output", table_dir).startswith(
        f"{table_dir}/version-"
    )
    assert "Premium" in run(
        "sql", "SELECT price_tier FROM clean_listings", "--table", table_dir
    )


def test_named_query_is_listed_and_writes_full_result(spark, run, odd_dir, tmp_path):
    assert "listing_volume_audit: How many listings" in run("list")
    run("query", "listing_volume_audit", odd_dir, "--output", tmp_path / "audit")
    assert spark.read.parquet(str(tmp_path / "audit")).first().total_raw_records == 750


def test_stream_without_trigger_interval_processes_available_data_and_stops(
    spark, run, odd_dir, tmp_path
):
    run(
        "stream-totals",
        "--table",
        table_path(odd_dir, "listings"),
        "--output",
        tmp_path,
    )
    assert not totals_table(str(tmp_path)).read(spark).isEmpty()
