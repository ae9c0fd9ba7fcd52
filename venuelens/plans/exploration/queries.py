"""Exploratory queries over the listings table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from venuelens.operators.reshaping import all_present
from venuelens.plans.exploration import cleaning, jobs, reports
from venuelens.sources.listings import ListingSource
from venuelens.sources.tables import read_listings
from venuelens.sources.workspace import new_scratch_path


def delivery_kpi_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the delivery analysis job and return its KPIs by online ordering status."""
    source = ListingSource.in_folder(sf_dir)
    output = new_scratch_path(spark, "delivery-analysis")
    return jobs.run_delivery_analysis(spark, source, output)["delivery_kpis"]


def price_segment_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the price segmentation job and return the metrics for each price tier."""
    source = ListingSource.in_folder(sf_dir)
    output = new_scratch_path(spark, "price-segments")
    return jobs.run_price_segmentation(spark, source, output)["price_tier_matrix"]


def operating_model_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the operating model job and return each model's market share and mean cost."""
    source = ListingSource.in_folder(sf_dir)
    output = new_scratch_path(spark, "operating-models")
    return jobs.run_operating_models(spark, source, output)["business_model_split"]


def dedupe_and_impute_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the analysis table: deduplicate, impute rating and cost, and add binary service flags."""
    return reports.analysis_rows(_deduplicated_listings(spark, sf_dir))


def cleaning_hygiene_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize deduplication, imputation and row retention for the analysis table."""
    return reports.hygiene_summary(_deduplicated_listings(spark, sf_dir))


def listing_segment_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the price tier, rating tier and cuisine count per deduplicated listing."""
    return reports.segment_features(_deduplicated_listings(spark, sf_dir))


def listing_operating_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the operating model, menu complexity and primary format per deduplicated listing."""
    return reports.operating_features(_deduplicated_listings(spark, sf_dir))


def top_supply_localities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 localities by deduplicated listing count."""
    return reports.top_supply_localities(_deduplicated_complete_listings(spark, sf_dir))


def top_locality_economics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return outlet count, mean cost and delivery penetration for the 10 largest localities."""
    return reports.top_locality_economics(_deduplicated_listings(spark, sf_dir))


def service_tier_rating_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a pivot table of mean rating by service type and price tier."""
    return reports.service_tier_rating_pivot(_deduplicated_listings(spark, sf_dir))


def tier_delivery_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count outlets by price tier and online ordering status."""
    return reports.tier_delivery_counts(_deduplicated_listings(spark, sf_dir))


def top_primary_formats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 7 primary restaurant formats by listing count."""
    return reports.top_primary_formats(_deduplicated_complete_listings(spark, sf_dir))


def top_cuisine_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 cuisines by number of mentions."""
    return reports.top_cuisine_mentions(_deduplicated_complete_listings(spark, sf_dir))


def top_brands_by_outlets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 8 brands by deduplicated listing count."""
    return reports.top_brands(_deduplicated_complete_listings(spark, sf_dir))


def listing_correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the correlation matrix of rating, cost, votes, service flags and cuisine count."""
    return reports.feature_correlations(_deduplicated_listings(spark, sf_dir))


def rating_density_by_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rating density curve for each online ordering status."""
    return reports.rating_density_by_delivery(_deduplicated_listings(spark, sf_dir))


def cost_spread_by_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return box plot statistics of the cost for two by online ordering status."""
    return reports.cost_spread_by_delivery(_deduplicated_listings(spark, sf_dir))


def rating_spread_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return box plot statistics of rating by service type and by menu complexity."""
    return reports.rating_spread_by_segment(_deduplicated_listings(spark, sf_dir))


def sample_rating_votes_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic sample of 2,500 listings for a votes vs. rating scatter plot."""
    return reports.rating_votes_sample(_deduplicated_listings(spark, sf_dir))


def _deduplicated_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.distinct_listings(read_listings(spark, sf_dir))


def _deduplicated_complete_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop incomplete rows before the deduplication shuffle, for reports that need no median."""
    complete_df = read_listings(spark, sf_dir).filter(
        all_present(cleaning.REQUIRED_COLUMNS)
    )
    return cleaning.distinct_listings(complete_df)
