"""Streaming jobs. Each takes a stream and an output folder, and returns the started query.

A job restarted on the same output resumes from its checkpoint. See `running.start` for `interval`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count
from pyspark.sql.streaming import StreamingQuery

from venuelens.functions.arithmetic import total
from venuelens.functions.readings import lenient_rating
from venuelens.plans.ingestion.rules import validate_lines
from venuelens.plans.modelling import scoring
from venuelens.plans.modelling.model import VotesModel
from venuelens.sources.exports import WHOLE_FILE_BYTES, read_batch_lines, stream_exports
from venuelens.sources.schemas import DESCRIPTIVE_COLUMNS, LISTING_TYPES
from venuelens.streaming.deduplication import deduplicate_stream
from venuelens.streaming.running import start, table_folder
from venuelens.streaming.sinks import AppendTable, SummaryTable, append_partition

DISTINCT_SCHEMA = ", ".join(
    f"{name} {LISTING_TYPES[name]}" for name in DESCRIPTIVE_COLUMNS
)
ESTIMATES_SCHEMA = (
    "plan_id bigint, status string, log_votes double, estimated_votes bigint"
)
TOTALS_SCHEMA = (
    "location string, total_outlets bigint, total_votes bigint, rated_outlets bigint, "
    "avg_rating double"
)


def start_import(
    spark: SparkSession,
    exports: str,
    output: str,
    interval: str | None = None,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> StreamingQuery:
    """Validate records from incoming exports and append them to the listings table or quarantine.

    Each micro-batch is read the same way as a full import, with large files read in splits. The
    table and quarantine are partitions of one folder (see `sources.imported`), so they are
    committed together.
    """

    def import_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = validate_lines(
            read_batch_lines(batch_df, exports, whole_file_bytes)
        )
        append_partition(
            validated_df, table_folder(output), batch_id, partition_by="outcome"
        )

    writer = stream_exports(spark, exports).writeStream.foreachBatch(import_batch)
    return start(spark, writer, output, interval)


def start_deduplication(
    spark: SparkSession, listings: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate listings on their descriptive columns and append the new rows to a table."""
    new_rows = deduplicate_stream(listings.select(*DESCRIPTIVE_COLUMNS))
    writer = new_rows.writeStream.outputMode("update").foreachBatch(
        distinct_table(output).append
    )
    return start(spark, writer, output, interval)


def start_locality_totals(
    spark: SparkSession,
    listings: DataFrame,
    output: str,
    interval: str | None = None,
    keep_versions: int | None = None,
) -> StreamingQuery:
    """Upsert each locality's outlet counts, total votes and mean rating into a summary table.

    If `keep_versions` is set, the stream retains only that many of the versions it has written.
    """
    totals = (
        listings.filter(col("location").isNotNull())
        .withColumn("rating", lenient_rating())
        .groupBy("location")
        .agg(
            count("*").alias("total_outlets"),
            total("votes").alias("total_votes"),
            count("rating").alias("rated_outlets"),
            avg("rating").alias("avg_rating"),
        )
    )
    table = totals_table(output, keep_versions)
    writer = totals.writeStream.outputMode("update").foreachBatch(table.upsert)
    return start(spark, writer, output, interval)


def start_plan_scoring(
    spark: SparkSession,
    plans: DataFrame,
    model: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one estimate per submitted plan to a table, loading the model only once."""
    votes_model = VotesModel.load(spark, model)
    estimates = scoring.estimates(
        deduplicate_stream(scoring.plan_features(plans)), votes_model
    )
    writer = estimates.writeStream.outputMode("update").foreachBatch(
        estimates_table(output).append
    )
    return start(spark, writer, output, interval)


def distinct_table(output: str) -> AppendTable:
    """Return the sink table of a deduplication job."""
    return AppendTable(table_folder(output), DISTINCT_SCHEMA)


def totals_table(output: str, keep_versions: int | None = None) -> SummaryTable:
    """Return the sink table of a locality totals job."""
    return SummaryTable(table_folder(output), TOTALS_SCHEMA, "location", keep_versions)


def estimates_table(output: str) -> AppendTable:
    """Return the sink table of a plan scoring job."""
    return AppendTable(table_folder(output), ESTIMATES_SCHEMA)
