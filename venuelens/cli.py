"""Run a job, a stream, a named query or SQL over restaurant listings."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from venuelens import catalogue
from venuelens.errors import JobError
from venuelens.plans.business import jobs as business
from venuelens.plans.dashboard import jobs as dashboard
from venuelens.plans.exploration import jobs as exploration
from venuelens.plans.ingestion import jobs as ingestion
from venuelens.plans.labs import jobs as labs
from venuelens.plans.modelling import jobs as modelling
from venuelens.plans.quality import jobs as quality
from venuelens.sources.listings import ListingSource, stream_listings
from venuelens.sources.publishing import get_current_version
from venuelens.sources.tables import read_parquet, stream_parquet
from venuelens.sources.workspace import cleanup_scratch
from venuelens.streaming import jobs as streaming

log = logging.getLogger("venuelens")

EXPORTS_HELP = "CSV file, folder of CSV files, or .parquet table of landed exports"


@dataclass(frozen=True)
class JobInput:
    """A job input: its CLI options, their help text, and a callable that resolves their values."""

    options: Mapping[str, str]
    open: Callable[..., object]

    def add_to(self, parser: ArgumentParser) -> None:
        """Add the options to the parser. Multiple options are alternatives, so each is optional."""
        for option, description in self.options.items():
            parser.add_argument(
                f"--{option}", required=len(self.options) == 1, help=description
            )

    def value(self, spark: SparkSession, args: Namespace) -> object:
        """Resolve the parsed options to the value passed to the job."""
        return self.open(spark, *(getattr(args, option) for option in self.options))


def _table_input(
    option: str, schema_of: str, reader: Callable[..., DataFrame] = read_parquet
) -> JobInput:
    return JobInput(
        {option: f"Parquet table of {schema_of}"}, partial(reader, schema_of=schema_of)
    )


LISTINGS = JobInput(
    {
        "table": "Parquet table of listings, output of an import, or name of a catalog table",
        "exports": f"{EXPORTS_HELP}; read if there is no table",
    },
    lambda _, table, exports: ListingSource(table, exports),
)
EXPORTS = JobInput({"exports": EXPORTS_HELP}, lambda _, path: path)
TABLE_NAME = JobInput(
    {"name": "name of the table in the catalog"}, lambda _, name: name
)
MODEL = JobInput(
    {"model": "output of the train or benchmark job"}, lambda _, path: path
)
FILTERS = _table_input("filters", "dashboard_filters")
PLANS = _table_input("plans", "venue_plans")
REQUESTS = _table_input("requests", "comparison_requests")
ASSESSMENTS = [
    _table_input("candidates", "candidates"),
    _table_input("students", "student_profiles"),
]
STREAMING_LISTINGS = JobInput(
    {"table": "growing Parquet table of listings, or the table of stream-import"},
    stream_listings,
)
STREAMING_PLANS = _table_input("plans", "venue_plans", stream_parquet)

JOBS = {
    "import": (ingestion.run_full_refresh, [EXPORTS]),
    "import-table": (ingestion.run_named_import, [EXPORTS, TABLE_NAME]),
    "review-table": (ingestion.run_table_review, [TABLE_NAME]),
    "retention": (quality.run_retention_audit, [LISTINGS]),
    "report-pack": (business.run_report_pack, [LISTINGS]),
    "delivery-analysis": (exploration.run_delivery_analysis, [LISTINGS]),
    "price-segments": (exploration.run_price_segmentation, [LISTINGS]),
    "operating-models": (exploration.run_operating_models, [LISTINGS]),
    "clean-table": (dashboard.run_clean_table, [LISTINGS]),
    "dashboard": (dashboard.run_views_refresh, [LISTINGS, FILTERS, REQUESTS]),
    "downloads": (dashboard.run_downloads, [LISTINGS, FILTERS]),
    "measures": (dashboard.run_measures, [LISTINGS]),
    "benchmark": (modelling.run_benchmark, [LISTINGS]),
    "seeded-benchmark": (modelling.run_seeded_benchmark, [LISTINGS]),
    "train": (modelling.run_forest_training, [LISTINGS]),
    "score": (modelling.run_plan_scoring, [PLANS, MODEL]),
    "expansion": (modelling.run_expansion_advice, [LISTINGS, PLANS, MODEL]),
    "sales": (labs.run_sales_analysis, [_table_input("sales", "sales_records")]),
    "assessments": (labs.run_assessment_review, ASSESSMENTS),
}

STREAMS = {
    "stream-import": (streaming.start_import, [EXPORTS]),
    "stream-distinct": (streaming.start_deduplication, [STREAMING_LISTINGS]),
    "stream-totals": (streaming.start_locality_totals, [STREAMING_LISTINGS]),
    "stream-score": (streaming.start_plan_scoring, [STREAMING_PLANS, MODEL]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    return run_in_own_session(parse_args(argv))


def run_in_own_session(args: Namespace) -> int:
    """Run the parsed command, log expected errors on one line, and clean up scratch data."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"venuelens {args.command}")
    with builder.config("spark.ui.enabled", args.web_ui).getOrCreate() as spark:
        try:
            args.run(spark, args)
        except (JobError, AnalysisException, SparkRuntimeException) as error:
            log.error("%s", str(error).strip().splitlines()[0])
            return 1
        finally:
            cleanup_scratch(spark)
    return 0


def parse_args(argv: Sequence[str] | None) -> Namespace:
    """Parse CLI arguments into a namespace with the command's `run(spark, args)` handler."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if all(getattr(args, option, "") is None for option in LISTINGS.options):
        parser.error(f"{args.command} needs --table, --exports or both")
    return args


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="venuelens", description=__doc__)
    parser.add_argument(
        "--web-ui", action="store_true", help="serve Spark's web page while running"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add_command(
        name: str, doc_source: Callable, handler: Callable, inputs: Sequence[JobInput]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_summary(doc_source), description=doc_source.__doc__
        )
        subparser.set_defaults(run=handler)
        for job_input in inputs:
            job_input.add_to(subparser)
        return subparser

    for name, (job, inputs) in JOBS.items():
        subparser = add_command(name, job, partial(_run_job, job, inputs), inputs)
        subparser.add_argument(
            "--output", required=True, help="folder to publish a new version in"
        )
    for name, (start, inputs) in STREAMS.items():
        subparser = add_command(
            name, start, partial(_run_stream, start, inputs), inputs
        )
        subparser.add_argument(
            "--output", required=True, help="folder of the table and its progress"
        )
        subparser.add_argument(
            "--interval", help="keep running, with batches such as '1 minute'"
        )
        if "keep_versions" in inspect.signature(start).parameters:
            subparser.add_argument(
                "--keep-versions", type=int, help="delete this run's older ones"
            )

    add_command("list", _list_queries, _list_queries, [])
    query_parser = add_command("query", _run_query, _run_query, [])
    sql_parser = add_command("sql", _run_sql, _run_sql, [LISTINGS])
    query_parser.add_argument("name", choices=catalogue.all_queries(), metavar="NAME")
    query_parser.add_argument(
        "data_dir", help="folder that holds each table as <name>.parquet"
    )
    sql_parser.add_argument("statement")
    for subparser in (query_parser, sql_parser):
        subparser.add_argument(
            "--output", help="new Parquet folder for the whole result"
        )
        subparser.add_argument(
            "--rows", type=int, default=40, help="rows to print without --output"
        )
    return parser


def _run_job(
    job: Callable, inputs: Sequence[JobInput], spark: SparkSession, given: Namespace
) -> None:
    job(spark, *(job_input.value(spark, given) for job_input in inputs), given.output)
    print(get_current_version(spark, given.output))


def _run_stream(
    start: Callable, inputs: Sequence[JobInput], spark: SparkSession, given: Namespace
) -> None:
    input_values = (job_input.value(spark, given) for job_input in inputs)
    options = {"keep_versions": given.keep_versions} if "keep_versions" in given else {}
    start(
        spark, *input_values, given.output, given.interval, **options
    ).awaitTermination()


def _list_queries(_spark: SparkSession, _given: Namespace) -> None:
    """List the predefined queries with a summary of each."""
    for name, query in catalogue.all_queries().items():
        print(f"{name}: {_summary(query)}")


def _run_query(spark: SparkSession, given: Namespace) -> None:
    """Run a predefined query on a folder of tables."""
    _write_or_show(catalogue.all_queries()[given.name](spark, given.data_dir), given)


def _run_sql(spark: SparkSession, given: Namespace) -> None:
    """Run SQL on the views listings, clean_listings, analysis_listings and strict_listings."""
    catalogue.register_views(LISTINGS.value(spark, given).load(spark).snapshot())
    _write_or_show(spark.sql(given.statement), given)


def _write_or_show(df: DataFrame, given: Namespace) -> None:
    if given.output:
        df.write.parquet(given.output)
    else:
        df.show(given.rows, truncate=60)


def _summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]
