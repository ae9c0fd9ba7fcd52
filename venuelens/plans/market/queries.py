"""Market statistics queries over the listings table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from venuelens.plans.market import estimates, reports
from venuelens.sources.tables import read_listings


def describe_clean_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return exact summary statistics and skewness of rating, cost and votes."""
    return reports.describe(read_listings(spark, sf_dir))


def booking_rating_welch_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run Welch's t-test on the ratings of outlets with and without table booking."""
    return reports.booking_rating_test(read_listings(spark, sf_dir))


def cost_histogram_with_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a 40-bin cost histogram with a kernel density curve."""
    return reports.cost_histogram(read_listings(spark, sf_dir))


def top_vote_markets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 localities by total votes on listings with both a rating and a cost."""
    return reports.top_vote_markets(read_listings(spark, sf_dir))


def approx_locality_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return nearest-rank quartiles and 60th percentile of rating, cost and votes by locality."""
    return estimates.locality_quantiles(read_listings(spark, sf_dir))


def approx_frequent_brands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the brands that account for at least 0.2% of listings, with estimated counts."""
    return estimates.frequent_brands(read_listings(spark, sf_dir))
