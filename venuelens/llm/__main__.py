"""Run one corpus operator on a data folder and store its result as Parquet."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from venuelens import cli
from venuelens.llm import queries

COMMANDS = {
    "score-quality": queries.quality_scores,
    "judge-hosts": queries.host_quality_verdicts,
    "scan-secrets": queries.secret_spans,
    "dedupe-lines": queries.deduplicated_lines,
    "group-duplicates": queries.simhash_groups,
    "plan-mix": queries.source_mix,
    "check-tokens": queries.token_round_trip,
    "count-tokens": queries.token_length_histogram,
    "search-vectors": queries.nearest_vectors,
    "check-archive": queries.archive_round_trip,
}


def parse_args(argv: Sequence[str] | None) -> Namespace:
    """Parse CLI arguments into a namespace with the command's `run(spark, args)` handler."""
    parser = ArgumentParser(prog="venuelens.llm", description=__doc__)
    parser.set_defaults(run=_write_result, web_ui=False)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
        subparser.add_argument(
            "data_dir", help="folder that holds each table as <name>.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
    return parser.parse_args(argv)


def _write_result(spark: SparkSession, given: Namespace) -> None:
    COMMANDS[given.command](spark, given.data_dir).write.parquet(given.output)


if __name__ == "__main__":
    raise SystemExit(cli.run_in_own_session(parse_args(None)))
