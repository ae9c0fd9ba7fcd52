"""Strict cleaning: require a parseable rating and cost and non-null votes, with no imputation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from venuelens.functions.arithmetic import percent
from venuelens.functions.readings import COST, RATE, strict_cost, strict_rating
from venuelens.operators.joins import with_summary
from venuelens.operators.reshaping import all_present, filter_without_pushdown
from venuelens.operators.tallies import weighted_count, tally

KEPT, UNREADABLE = "kept", "unreadable"


def clean_listings_strict(listings: DataFrame) -> DataFrame:
    """Return the valid listings with `clean_rate` and `clean_cost` added."""
    return _filter_parseable(_filter_complete(listings))


def aggregate_strict_listings(listings: DataFrame, *group_cols: str) -> DataFrame:
    """Count valid listings and compute `total_votes` by `group_cols`, rating and cost."""
    return _filter_parseable(
        tally(
            _filter_complete(listings),
            *group_cols,
            RATE,
            COST,
            total_votes=F.sum("votes")
        )
    )


def with_cleaning_outcome(listings: DataFrame) -> DataFrame:
    """Add an `outcome` column with the first matching drop reason, or 'kept' if there is none."""
    rate, cost = col(RATE), col(COST)
    outcome = (
        when(rate.isNull() | (rate == "NEW") | rate.contains("-"), "unrated")
        .when(cost.isNull() | cost.contains("-"), "no_cost")
        .when(col("votes").isNull(), "no_votes")
        .when(~all_present(["clean_rate", "clean_cost"]), UNREADABLE)
        .otherwise(KEPT)
    )
    return _with_parsed_values(listings).withColumn("outcome", outcome)


def retention(listings: DataFrame) -> DataFrame:
    """Return the count and percentage of listings for each outcome."""
    # The outcome depends only on whether votes is null, so collapse all other values to 0.
    grouped_df = tally(
        listings, RATE, COST, when(col("votes").isNotNull(), 0).alias("votes")
    )
    counts = (
        with_cleaning_outcome(grouped_df)
        .groupBy("outcome")
        .agg(weighted_count().alias("listing_count"))
    )
    total_df = counts.agg(F.sum("listing_count").alias("listings"))
    share_pct = percent("listing_count", "listings").alias("share_pct")
    return with_summary(counts, total_df, []).select(*counts.columns, share_pct)


def get_unparseable_listings(listings: DataFrame) -> DataFrame:
    """Return listings whose rating or cost is present but not numeric, for manual correction."""
    return (
        with_cleaning_outcome(listings)
        .filter(col("outcome") == UNREADABLE)
        .select(*listings.columns)
    )


def _filter_complete(listings: DataFrame) -> DataFrame:
    return listings.filter(all_present([RATE, COST, "votes"]))


def _filter_parseable(df: DataFrame) -> DataFrame:
    return filter_without_pushdown(
        _with_parsed_values(df), all_present(["clean_rate", "clean_cost"])
    )


def _with_parsed_values(listings: DataFrame) -> DataFrame:
    return listings.withColumns(
        {"clean_rate": strict_rating(), "clean_cost": strict_cost()}
    )
