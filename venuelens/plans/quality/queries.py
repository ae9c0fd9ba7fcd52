"""Audits of the cleaning rules, run on the listings table of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from venuelens.plans.quality import audits, jobs
from venuelens.sources.listings import ListingSource
from venuelens.sources.tables import read_listings
from venuelens.sources.workspace import new_scratch_path


def strict_clean_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine unparseable listings and return listing counts by cleaning outcome."""
    source = ListingSource.in_folder(sf_dir)
    output = new_scratch_path(spark, "retention")
    return jobs.run_retention_audit(spark, source, output)["retention"]


def rating_parse_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare parser results for every distinct raw rating."""
    return audits.rating_parse_audit(read_listings(spark, sf_dir))


def cost_parse_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare parser results for every distinct raw cost."""
    return audits.cost_parse_audit(read_listings(spark, sf_dir))
