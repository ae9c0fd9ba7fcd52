"""Queries that build the dashboard's tables, views and measures from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from venuelens.plans.dashboard import cleaning, explorer, jobs, measures, views
from venuelens.plans.dashboard.filters import apply_filters, apply_default_filter
from venuelens.plans.dashboard.search import Search, search_pages
from venuelens.sources.listings import ListingSource
from venuelens.sources.publishing import count_table_rows
from venuelens.sources.tables import read_listings, read_table
from venuelens.sources.workspace import new_scratch_path

SAVED_SEARCHES = {
    "directory": Search(["restaurant", "-locality"]),
    "indian": Search(
        ["cost", "-rating"], contains={"cuisines": "indian"}, at_least={"votes": 20}
    ),
    "cafes": Search(
        ["-booking", "delivery", "-votes"], contains={"restaurant": "CAFÉ"}
    ),
}


def publish_clean_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the cleaned listings table and return its cleaned and derived columns."""
    source = ListingSource.in_folder(sf_dir)
    output = new_scratch_path(spark, "clean-listings")
    published_df = jobs.run_clean_table(spark, source, output)["clean_listings"]
    return published_df.select(*cleaning.CLEAN_COLUMNS)


def dashboard_views_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish all view datasets for every saved filter and return each dataset's row count."""
    tables = jobs.run_views_refresh(
        spark,
        ListingSource.in_folder(sf_dir),
        _read_filters(spark, sf_dir),
        read_table(spark, sf_dir, "comparison_requests"),
        new_scratch_path(spark, "dashboard-views"),
    )
    return count_table_rows(tables, "dataset")


def export_filtered_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each saved filter's listings to CSV and return the rows read back from the files."""
    source = ListingSource.in_folder(sf_dir)
    output = new_scratch_path(spark, "downloads")
    return jobs.run_downloads(spark, source, _read_filters(spark, sf_dir), output)[
        "downloads"
    ]


def bi_headline_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the seven BI measures over all cleaned listings."""
    return measures.compute_measures(_priced_listings(spark, sf_dir))


def bi_measures_by_slice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the seven BI measures by locality, price tier, format and service type."""
    return measures.by_slicer(_priced_listings(spark, sf_dir))


def dashboard_filter_options(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sorted options for the dashboard's controls."""
    return views.filter_options(_base_listings(spark, sf_dir))


def dashboard_executive_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the five headline KPIs per saved filter."""
    return views.executive_kpis(
        _filtered_cube(spark, sf_dir), _read_filters(spark, sf_dir)
    )


def dashboard_leading_localities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top localities per saved filter: ten by count, one each by votes and mean cost."""
    return views.leading_localities(
        _filtered_cube(spark, sf_dir), _read_filters(spark, sf_dir)
    )


def dashboard_rating_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a rating histogram with 20 equal-width bins for the default filter."""
    return views.rating_histogram(apply_default_filter(_base_listings(spark, sf_dir)))


def dashboard_rating_histogram_by_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a rating histogram per saved filter, with 20 equal-width bins over its own range."""
    return views.rating_histogram(_filtered_cube(spark, sf_dir), views.FILTER_KEYS)


def dashboard_locality_hubs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate listing count, rating, cost and votes by locality for each saved filter."""
    return views.locality_hubs(_filtered_cube(spark, sf_dir))


def dashboard_cuisine_supply(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 15 most frequent cuisines per saved filter."""
    return views.cuisine_supply(_filtered_listings(spark, sf_dir))


def dashboard_reliability_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 800 (rating, votes) pairs per saved filter, for a scatter plot."""
    return views.reliability_points(_filtered_listings(spark, sf_dir))


def dashboard_booking_rating_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute box plot statistics of ratings by table booking for each saved filter."""
    return views.booking_rating_spread(_filtered_cube(spark, sf_dir))


def dashboard_pricing_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate listing count, share, cost and rating by price tier for each saved filter."""
    return views.pricing_segments(_filtered_cube(spark, sf_dir))


def dashboard_bayesian_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 30 listings by vote-weighted rating, which discounts low-vote ratings."""
    return views.bayesian_ranking(apply_default_filter(_scored_listings(spark, sf_dir)))


def dashboard_bayesian_ranking_by_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 30 listings by vote-weighted rating per saved filter."""
    filtered_df = apply_filters(
        _scored_listings(spark, sf_dir), _read_filters(spark, sf_dir)
    )
    return views.bayesian_ranking(filtered_df, views.FILTER_KEYS)


def dashboard_explorer_page(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the requested page of sorted listings for each saved filter."""
    return explorer.explorer_page(_filtered_listings(spark, sf_dir))


def dashboard_explorer_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first 200 listings per saved filter, for the download preview grid."""
    return explorer.explorer_preview(_filtered_listings(spark, sf_dir))


def explorer_search_and_sort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each saved filter's page of the three saved searches, each in its own sort order."""
    return search_pages(_filtered_listings(spark, sf_dir), SAVED_SEARCHES)


def compare_outlets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the two to four outlets to compare for each comparison request."""
    requests = read_table(spark, sf_dir, "comparison_requests")
    return views.outlet_comparisons(
        apply_default_filter(_priced_listings(spark, sf_dir)), requests
    )


def compare_outlets_within_filters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate every comparison request against the listings matching each saved filter."""
    filtered_df = _filtered_listings(spark, sf_dir)
    requests = read_table(spark, sf_dir, "comparison_requests")
    return views.filtered_comparisons(
        filtered_df, views.name_choices(filtered_df), requests
    )


def locality_bayesian_leaders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three listings per locality by vote-weighted rating."""
    return views.locality_leaders(
        apply_default_filter(cleaning.with_scores(_base_listings(spark, sf_dir)))
    )


def locality_cuisine_saturation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate listing count, share, rating, cost and votes by locality and cuisine."""
    return views.cuisine_saturation(
        apply_default_filter(_priced_listings(spark, sf_dir))
    )


def _read_filters(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "dashboard_filters")


def _base_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.clean_base_listings(read_listings(spark, sf_dir))


def _priced_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.with_prices(_base_listings(spark, sf_dir))


def _scored_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return cleaning.with_prices_and_scores(_base_listings(spark, sf_dir))


def _filtered_listings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return apply_filters(_priced_listings(spark, sf_dir), _read_filters(spark, sf_dir))


def _filtered_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    cube = cleaning.build_cube_from_raw(read_listings(spark, sf_dir))
    return apply_filters(cube, _read_filters(spark, sf_dir))
