"""Jobs that publish the cleaned listings table, dashboard view datasets and CSV exports."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from venuelens.concurrency import run_concurrently
from venuelens.errors import EmptyInputError
from venuelens.plans.dashboard import cleaning, explorer, measures, views
from venuelens.plans.dashboard.filters import apply_filters
from venuelens.sources.listings import ListingSource
from venuelens.sources.publishing import new_version, publish_tables, write_tables
from venuelens.sources.schemas import DESCRIPTIVE_COLUMNS, LISTING_COLUMNS
from venuelens.sources.workspace import (
    checkpoint_df,
    materialize_to_parquet,
    write_and_read_back,
)


def run_clean_table(
    spark: SparkSession, source: ListingSource, output: str
) -> dict[str, DataFrame]:
    """Publish the cleaned listings table.

    Raises `EmptyInputError` if there are no valid listings, leaving the previous version in place.
    """
    listings = _load_listings(spark, source, LISTING_COLUMNS)
    if cleaning.clean_base_listings(listings).isEmpty():
        raise EmptyInputError(f"No listing in {source} has a name and a location.")
    outputs = {"clean_listings": lambda: cleaning.clean_listings(listings)}
    return publish_tables(spark, output, outputs)


def run_views_refresh(
    spark: SparkSession,
    source: ListingSource,
    filters: DataFrame,
    requests: DataFrame,
    output: str,
) -> dict[str, DataFrame]:
    """Clean the listings once and publish all view datasets for every saved filter.

    Tables are named `<view>/<dataset>`. `controls/cube` serves ad hoc (unsaved) filters.
    """
    base_df = cleaning.clean_base_listings(
        _load_listings(spark, source, DESCRIPTIVE_COLUMNS)
    )
    scored_df = cleaning.with_prices_and_scores(base_df)
    clean_df = materialize_to_parquet(
        scored_df.select("row_id", *cleaning.PRICED_COLUMNS, "weighted_score"), "clean"
    )
    cube = checkpoint_df(cleaning.build_cube(clean_df))
    filtered_df = apply_filters(clean_df, filters)
    filtered_cube = apply_filters(cube, filters)
    outputs = {
        "controls/options": lambda: views.filter_options(clean_df),
        "controls/cube": lambda: cube,
        "overview/kpis": lambda: views.executive_kpis(filtered_cube, filters),
        "overview/leading_localities": lambda: views.leading_localities(
            filtered_cube, filters
        ),
        "overview/rating_histogram": lambda: views.rating_histogram(
            filtered_cube, views.FILTER_KEYS
        ),
        "localities/hubs": lambda: views.locality_hubs(filtered_cube),
        "cuisines/supply": lambda: views.cuisine_supply(filtered_df),
        "reliability/points": lambda: views.reliability_points(filtered_df),
        "reliability/booking_spread": lambda: views.booking_rating_spread(
            filtered_cube
        ),
        "pricing/segments": lambda: views.pricing_segments(filtered_cube),
        "ranking/bayesian": lambda: views.bayesian_ranking(
            filtered_df, views.FILTER_KEYS
        ),
        "explorer/page": lambda: explorer.explorer_page(filtered_df),
        "explorer/grid": lambda: explorer.explorer_preview(filtered_df),
    }
    with new_version(spark, output) as folder:
        write_tasks = [
            partial(write_tables, spark, folder, outputs),
            partial(_write_comparison, folder, filtered_df, requests),
        ]
        view_tables, comparison_tables = run_concurrently(spark, write_tasks)
    return view_tables | comparison_tables


def run_downloads(
    spark: SparkSession, source: ListingSource, filters: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Export the listings matching each saved filter as CSV, one directory per filter."""
    base_df = cleaning.clean_base_listings(
        _load_listings(spark, source, DESCRIPTIVE_COLUMNS)
    )
    filtered_df = apply_filters(cleaning.with_prices(base_df), filters)
    with new_version(spark, output) as folder:
        explorer.write_downloads(filtered_df, filters, folder)
    return {"downloads": explorer.read_downloads(spark, folder)}


def run_measures(
    spark: SparkSession, source: ListingSource, output: str
) -> dict[str, DataFrame]:
    """Publish the BI measures, both overall and by slicer."""
    base_df = cleaning.clean_base_listings(
        _load_listings(spark, source, DESCRIPTIVE_COLUMNS)
    )
    priced_df = cleaning.with_prices(base_df)
    outputs = {
        "headline": lambda: measures.compute_measures(priced_df),
        "by_slicer": lambda: measures.by_slicer(priced_df),
    }
    return publish_tables(spark, output, outputs)


def _write_comparison(
    folder: str, kept: DataFrame, requests: DataFrame
) -> dict[str, DataFrame]:
    choices = write_and_read_back(
        views.name_choices(kept), f"{folder}/comparison/choices"
    )
    comparisons = views.filtered_comparisons(kept, choices, requests)
    outlets = write_and_read_back(comparisons, f"{folder}/comparison/outlets")
    return {"comparison/choices": choices, "comparison/outlets": outlets}


def _load_listings(
    spark: SparkSession, source: ListingSource, columns: Sequence[str]
) -> DataFrame:
    return (
        source.load(spark).tolerating_gaps(cleaning.REQUIRED_COLUMNS).snapshot(columns)
    )
