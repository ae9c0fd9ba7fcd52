"""Entry points that run the business reports on the listings table in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from venuelens.plans.business import jobs, reports
from venuelens.sources.listings import ListingSource
from venuelens.sources.publishing import count_table_rows
from venuelens.sources.tables import read_listings
from venuelens.sources.workspace import new_scratch_path


def sql_report_pack(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish all business reports and return the row count of each."""
    output_path = new_scratch_path(spark, "report-pack")
    tables = jobs.run_report_pack(spark, ListingSource.in_folder(sf_dir), output_path)
    return count_table_rows(tables, "report")


def listing_volume_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count all imported listings and those that are unrated or new."""
    return reports.listing_volume_audit(read_listings(spark, sf_dir))


def online_order_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the market share by online ordering status."""
    return reports.online_order_share(read_listings(spark, sf_dir))


def table_booking_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the market share by table booking status."""
    return reports.table_booking_share(read_listings(spark, sf_dir))


def outlets_per_locality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count raw listings per locality."""
    return reports.outlets_per_locality(read_listings(spark, sf_dir))


def cost_by_restaurant_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean cost for two per restaurant type with more than 50 priced listings."""
    return reports.cost_by_restaurant_type(read_listings(spark, sf_dir))


def pricing_tier_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the listing count and mean rating for each of the three price tiers."""
    return reports.pricing_tier_ratings(read_listings(spark, sf_dir))


def cost_by_online_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean cost for two by online ordering status."""
    return reports.cost_by_online_order(read_listings(spark, sf_dir))


def costliest_localities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 localities by mean cost for two."""
    return reports.costliest_localities(read_listings(spark, sf_dir))


def cost_by_service_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the priced listing count and mean cost for two per service type."""
    return reports.cost_by_service_type(read_listings(spark, sf_dir))


def most_voted_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 listings by votes."""
    return reports.most_voted_listings(read_listings(spark, sf_dir))


def market_leaders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return listings with a rating of at least 4.5 and more than 500 votes."""
    return reports.market_leaders(read_listings(spark, sf_dir))


def most_engaged_localities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 localities by total votes."""
    return reports.most_engaged_localities(read_listings(spark, sf_dir))


def top_rated_cuisine_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 10 highest-rated cuisine combinations with more than 30 rated listings."""
    return reports.top_rated_cuisine_lists(read_listings(spark, sf_dir))


def booking_rating_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean rating and total votes by table booking status."""
    return reports.booking_rating_impact(read_listings(spark, sf_dir))


def churn_risk_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 15 lowest-rated listings below 3.5, considered the most likely to close."""
    return reports.churn_risk_listings(read_listings(spark, sf_dir))


def top_voted_per_locality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three rated listings with the most votes in each locality."""
    return reports.top_voted_per_locality(read_listings(spark, sf_dir))


def locality_running_votes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the running total of votes across localities, in descending vote order."""
    return reports.locality_running_votes(read_listings(spark, sf_dir))


def chain_dominance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 brands by rated listing count, with mean rating and total votes."""
    return reports.chain_dominance(read_listings(spark, sf_dir))


def service_executive_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize listing count, cost and rating by service type, online ordering and booking."""
    return reports.service_executive_summary(read_listings(spark, sf_dir))
