"""Job that publishes all business reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from venuelens.concurrency import run_concurrently
from venuelens.functions.readings import COST, RATE
from venuelens.functions.text import ColumnOrName
from venuelens.operators.tallies import tally
from venuelens.plans.business import reports
from venuelens.sources.listings import ListingSource
from venuelens.sources.publishing import Outputs, publish_tables
from venuelens.sources.schemas import DESCRIPTIVE_COLUMNS
from venuelens.sources.workspace import checkpoint_df

# Reports that can run on counts pre-aggregated by service or by location instead of the full table.
SERVICE_REPORTS = (
    reports.listing_volume_audit,
    reports.online_order_share,
    reports.table_booking_share,
    reports.pricing_tier_ratings,
    reports.cost_by_online_order,
    reports.cost_by_service_type,
    reports.booking_rating_impact,
    reports.service_executive_summary,
)
PLACE_REPORTS = (
    reports.outlets_per_locality,
    reports.costliest_localities,
    reports.most_engaged_localities,
    reports.locality_running_votes,
)


def run_report_pack(
    spark: SparkSession, source: ListingSource, output: str
) -> dict[str, DataFrame]:
    """Publish each business report to its own folder from a single snapshot of the listings."""
    listings = source.load(spark).snapshot(DESCRIPTIVE_COLUMNS)
    return publish_tables(spark, output, report_pack(listings))


def report_pack(listings: DataFrame) -> Outputs:
    """Return the report builders by name. Twelve reports share two scans of the listings."""
    name_marker = when(col("name").isNotNull(), "named").alias("name")
    aggregation_tasks = [
        partial(
            _stored_tally,
            listings,
            "online_order",
            "book_table",
            "listed_in_type",
            RATE,
            COST,
        ),
        partial(_stored_tally, listings, "location", COST, name_marker),
    ]
    service_counts, location_counts = run_concurrently(
        listings.sparkSession, aggregation_tasks
    )
    inputs = dict.fromkeys(SERVICE_REPORTS, service_counts) | dict.fromkeys(
        PLACE_REPORTS, location_counts
    )
    return {
        report.__name__: partial(report, inputs.get(report, listings))
        for report in reports.ALL_REPORTS
    }


def _stored_tally(listings: DataFrame, *columns: ColumnOrName) -> DataFrame:
    has_votes = col("votes").isNotNull().alias("has_votes")
    return checkpoint_df(tally(listings, *columns, has_votes, votes=F.sum("votes")))
