"""Run the streaming jobs until they have processed all available input in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from venuelens.plans.ingestion.reports import load_totals
from venuelens.plans.modelling import store
from venuelens.plans.modelling.jobs import run_forest_training
from venuelens.sources.imported import read_import
from venuelens.sources.tables import stream_table, table_path
from venuelens.sources.workspace import new_scratch_path
from venuelens.streaming import jobs
from venuelens.streaming.running import table_folder


def stream_import_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import exports as they land, and return the loaded and rejected row counts for each."""
    output = new_scratch_path(spark, "streamed-import")
    jobs.start_import(
        spark, table_path(sf_dir, "listing_files"), output
    ).awaitTermination()
    return load_totals(read_import(spark, table_folder(output)))


def stream_distinct_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate listings as they arrive, and return the distinct rows."""
    listings = stream_table(spark, sf_dir, "listings")
    output = new_scratch_path(spark, "distinct")
    jobs.start_deduplication(spark, listings, output).awaitTermination()
    return jobs.distinct_table(output).read(spark)


def stream_locality_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update each locality's totals as listings arrive, and return the summary table."""
    listings = stream_table(spark, sf_dir, "listings")
    output = new_scratch_path(spark, "totals")
    jobs.start_locality_totals(spark, listings, output).awaitTermination()
    return jobs.totals_table(output).read(spark)


def stream_score_venue_plans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each incoming plan once with the saved random forest, and return the estimates."""
    model_path = store.ensure_trained_output(spark, sf_dir, run_forest_training)
    plans = stream_table(spark, sf_dir, "venue_plans")
    output = new_scratch_path(spark, "estimates")
    jobs.start_plan_scoring(spark, plans, model_path, output).awaitTermination()
    return jobs.estimates_table(output).read(spark)
