"""Jobs that deduplicate the listings once and publish a set of reports from the result."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from venuelens.plans.exploration import reports
from venuelens.plans.exploration.cleaning import distinct_listings
from venuelens.sources.listings import ListingSource
from venuelens.sources.publishing import publish_tables
from venuelens.sources.schemas import DESCRIPTIVE_COLUMNS
from venuelens.sources.workspace import materialize_to_parquet

log = logging.getLogger(__name__)

# Single-row audit tables that are logged as well as published.
AUDITS = ("raw_shape", "hygiene_summary", "cleaned_rows")


def run_delivery_analysis(
    spark: SparkSession, source: ListingSource, output: str
) -> dict[str, DataFrame]:
    """Audit and clean the listings, then compare outlets with and without online ordering."""
    loaded_source = source.load(spark)
    listings = loaded_source.snapshot(DESCRIPTIVE_COLUMNS)
    report_builders = {
        "raw_shape": lambda _: loaded_source.shape(listings),
        "hygiene_summary": reports.hygiene_summary,
        "delivery_kpis": reports.delivery_kpis,
        "top_supply_localities": reports.top_supply_localities,
        "rating_density": reports.rating_density_by_delivery,
        "cost_spread": reports.cost_spread_by_delivery,
        "rating_votes_sample": reports.rating_votes_sample,
    }
    return _publish(listings, output, report_builders)


def run_price_segmentation(
    spark: SparkSession, source: ListingSource, output: str
) -> dict[str, DataFrame]:
    """Segment the cleaned listings into price and rating tiers and report on tier performance."""
    report_builders = {
        "cleaned_rows": reports.cleaned_rows,
        "segment_features": reports.segment_features,
        "price_tier_matrix": reports.price_tier_matrix,
        "service_tier_rating_pivot": reports.service_tier_rating_pivot,
        "feature_correlations": reports.feature_correlations,
        "tier_delivery_counts": reports.tier_delivery_counts,
        "rating_spread": partial(
            reports.rating_spread_by_segment, dimensions=["service_type"]
        ),
        "top_locality_economics": reports.top_locality_economics,
    }
    return _publish(
        source.load(spark).snapshot(DESCRIPTIVE_COLUMNS), output, report_builders
    )


def run_operating_models(
    spark: SparkSession, source: ListingSource, output: str
) -> dict[str, DataFrame]:
    """Count outlets per operating model and report on localities, formats, cuisines and brands."""
    report_builders = {
        "cleaned_rows": reports.cleaned_rows,
        "operating_features": reports.operating_features,
        "business_model_split": reports.business_model_split,
        "top_locality_economics": reports.top_locality_economics,
        "top_primary_formats": reports.top_primary_formats,
        "top_cuisine_mentions": reports.top_cuisine_mentions,
        "top_brands": reports.top_brands,
        "rating_spread": partial(
            reports.rating_spread_by_segment, dimensions=["menu_complexity"]
        ),
    }
    return _publish(
        source.load(spark).snapshot(DESCRIPTIVE_COLUMNS), output, report_builders
    )


def _publish(
    listings: DataFrame,
    output: str,
    report_builders: Mapping[str, Callable[[DataFrame], DataFrame]],
) -> dict[str, DataFrame]:
    deduplicated_df = materialize_to_parquet(
        distinct_listings(listings), "distinct-listings"
    )
    outputs = {
        name: partial(builder, deduplicated_df)
        for name, builder in report_builders.items()
    }
    tables = publish_tables(listings.sparkSession, output, outputs)
    for name in AUDITS:
        if name in tables and log.isEnabledFor(logging.INFO):
            log.info("%s: %s", name, tables[name].first().asDict())
    return tables
