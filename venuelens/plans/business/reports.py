"""Business reports on raw listings.

Rows are not deduplicated, strings are compared exactly, and null keys form their own group unless
a report says otherwise. Costs and ratings are decimals, and means are rounded to two places, half
away from zero. Reports that do not identify individual outlets, brands or cuisines also accept
pre-aggregated counts (see `tally`) that have the required columns, with `votes` summed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc

from venuelens.functions import readings
from venuelens.functions.arithmetic import exact_mean, exact_percent, round_half_up
from venuelens.functions.features import report_price_tier
from venuelens.functions.readings import COST, RATE
from venuelens.operators.joins import with_summary
from venuelens.operators.ranking import (
    magnitude_band,
    top_k,
    top_k_per_group,
    with_running_total,
)
from venuelens.operators.reshaping import all_present, filter_without_pushdown, shared
from venuelens.operators.tallies import row_weight, weighted_count, tally

TOP_N = 10


def listing_volume_audit(listings: DataFrame) -> DataFrame:
    """Count all listings and those that are unrated or new."""
    return listings.withColumn("frequency", row_weight(listings)).agg(
        weighted_count().alias("total_raw_records"),
        weighted_count(is_unrated_or_new()).alias("unrated_or_new_outlets"),
    )


def online_order_share(listings: DataFrame) -> DataFrame:
    """Return the listing count and market share by online ordering status."""
    return _market_share(listings, "online_order")


def table_booking_share(listings: DataFrame) -> DataFrame:
    """Return the listing count and market share by table booking status."""
    return _market_share(listings, "book_table")


def outlets_per_locality(listings: DataFrame) -> DataFrame:
    """Count listings per non-null locality, sorted by count descending."""
    return (
        listings.filter(all_present(["location"]))
        .groupBy("location")
        .agg(F.sum(row_weight(listings)).alias("total_outlets"))
        .orderBy(desc("total_outlets"))
    )


def cost_by_restaurant_type(listings: DataFrame, more_than: int = 50) -> DataFrame:
    """Return mean cost per restaurant type with over `more_than` priced listings, highest first."""
    return (
        _priced_listings(tally(listings, "rest_type", COST))
        .groupBy("rest_type")
        .agg(
            weighted_count().alias("outlet_count"),
            _rounded_mean("cost").alias("avg_cost_for_two"),
        )
        .filter(col("outlet_count") > more_than)
        .orderBy(desc("avg_cost_for_two"))
    )


def pricing_tier_ratings(listings: DataFrame) -> DataFrame:
    """Return the listing count and mean rating per price tier, highest rating first."""
    return (
        _priced_listings(
            _rated_listings(tally(listings, RATE, COST), readings.suffix_decimal_rating)
        )
        .groupBy(report_price_tier("cost").alias("pricing_tier"))
        .agg(
            weighted_count().alias("total_outlets"),
            _rounded_mean("rating").alias("avg_segment_rating"),
        )
        .orderBy(desc("avg_segment_rating"))
    )


def cost_by_online_order(listings: DataFrame) -> DataFrame:
    """Return the mean cost by online ordering status."""
    cost_counts = _priced_listings(tally(listings, "online_order", COST))
    return cost_counts.groupBy("online_order").agg(
        _rounded_mean("cost").alias("avg_meal_cost")
    )


def costliest_localities(listings: DataFrame, k: int = TOP_N) -> DataFrame:
    """Return the top k localities by rounded mean cost."""
    cost_counts = _priced_listings(tally(listings, "location", COST))
    avg_costs = cost_counts.groupBy("location").agg(
        _rounded_mean("cost").alias("avg_cost")
    )
    return top_k(avg_costs, [desc("avg_cost"), asc_nulls_last("location")], k)


def cost_by_service_type(listings: DataFrame) -> DataFrame:
    """Return the priced listing count and mean cost per service type, highest cost first."""
    return (
        _priced_listings(tally(listings, "listed_in_type", COST))
        .groupBy(col("listed_in_type").alias("service_category"))
        .agg(
            weighted_count().alias("total_listings"),
            _rounded_mean("cost").alias("avg_cost"),
        )
        .orderBy(desc("avg_cost"))
    )


def most_voted_listings(listings: DataFrame, k: int = TOP_N) -> DataFrame:
    """Return the top k listings by votes, excluding new ones and breaking ties by load order."""
    columns = ["name", "location", "votes", "rate", "approx_cost_for_two"]
    candidates = listings.filter(col("votes").isNotNull() & ~_is_new()).select(
        "row_id", *columns
    )
    return top_k(candidates, [desc("votes"), "row_id"], k).drop("row_id")


def market_leaders(
    listings: DataFrame, min_rating: float = 4.5, more_than: int = 500
) -> DataFrame:
    """Return listings rated at least `min_rating` with over `more_than` votes, most votes first."""
    return (
        listings.filter((col("votes") > more_than) & ~_is_new())
        .filter(readings.prefix_decimal_rating() >= min_rating)
        .select("row_id", "name", "location", "rate", "votes", "cuisines")
        # A global sort samples its input, so shuffle first to avoid scanning the table twice.
        .repartition("row_id")
        .transform(shared)
        .orderBy(desc("votes"), "row_id")
    )


def most_engaged_localities(listings: DataFrame, k: int = TOP_N) -> DataFrame:
    """Return the top k localities by total votes."""
    totals = (
        listings.filter(all_present(["votes"]))
        .withColumn("frequency", row_weight(listings))
        .groupBy("location")
        .agg(
            F.sum("votes").alias("total_locality_votes"),
            weighted_count(all_present(["name"])).alias("total_restaurants"),
        )
    )
    return top_k(totals, [desc("total_locality_votes"), asc_nulls_last("location")], k)


def top_rated_cuisine_lists(
    listings: DataFrame, more_than: int = 30, k: int = TOP_N
) -> DataFrame:
    """Return the k highest-rated cuisine combinations with over `more_than` rated listings.

    Listings are grouped by the full `cuisines` string, without splitting it.
    """
    cuisine_ratings = (
        _rated_listings(listings.filter(all_present(["cuisines"])))
        .groupBy("cuisines")
        .agg(
            count("*").alias("restaurant_count"),
            round_half_up(exact_mean("rating"), 2).alias("avg_cuisine_rating"),
        )
        .filter(col("restaurant_count") > more_than)
    )
    return top_k(cuisine_ratings, [desc("avg_cuisine_rating"), "cuisines"], k)


def booking_rating_impact(listings: DataFrame) -> DataFrame:
    """Return the mean rating and total votes by table booking status."""
    listings_with_votes = listings.filter(all_present(["votes"]))
    return (
        _rated_listings(
            tally(listings_with_votes, "book_table", RATE, votes=F.sum("votes"))
        )
        .groupBy("book_table")
        .agg(
            _rounded_mean("rating").alias("avg_rating"),
            F.sum("votes").alias("total_votes_received"),
        )
    )


def churn_risk_listings(
    listings: DataFrame, below: float = 3.5, k: int = 15
) -> DataFrame:
    """Return the k lowest-rated listings under the `below` threshold as at risk of closing."""
    rating = col("rating")
    at_risk = filter_without_pushdown(_rated_listings(listings), rating < below).select(
        "row_id",
        "name",
        "location",
        rating.cast("double").alias("clean_rating"),
        "cuisines",
    )
    return top_k(at_risk, ["clean_rating", "row_id"], k).drop("row_id")


def top_voted_per_locality(listings: DataFrame, k: int = 3) -> DataFrame:
    """Return the k rated listings with the most votes per locality, breaking ties by load order."""
    candidates = listings.filter(all_present(["votes", "location"])).filter(
        _has_rating()
    )
    candidates = candidates.select("row_id", "location", "name", "votes", "rate")
    return top_k_per_group(
        candidates, ["location"], [desc("votes"), "row_id"], k
    ).select(
        "location",
        col("position").alias("vote_rank"),
        "name",
        col("votes").alias("total_votes"),
        "rate",
    )


def locality_running_votes(listings: DataFrame) -> DataFrame:
    """Return the running total of votes across localities, most votes first; ties share a total."""
    votes = col("locality_votes")
    totals = (
        listings.filter(all_present(["votes", "location"]))
        .groupBy("location")
        .agg(F.sum("votes").alias("locality_votes"))
    )
    return with_running_total(
        totals, [], -magnitude_band(votes), [votes.desc()], votes
    ).select("location", votes, col("running").alias("running_total_votes"))


def chain_dominance(
    listings: DataFrame, more_than: int = 5, k: int = TOP_N
) -> DataFrame:
    """Return the top k brands by rated listing count, with mean rating and total votes."""
    brand_stats = (
        _rated_listings(listings.filter(all_present(["votes"])))
        .groupBy(col("name").alias("brand_name"))
        .agg(
            count("*").alias("total_outlets"),
            round_half_up(exact_mean("rating"), 2).alias("avg_brand_rating"),
            F.sum("votes").alias("cumulative_brand_votes"),
        )
        .filter(col("total_outlets") > more_than)
    )
    return top_k(brand_stats, [desc("total_outlets"), asc_nulls_last("brand_name")], k)


def service_executive_summary(listings: DataFrame) -> DataFrame:
    """Summarize listing count, cost and rating by service type, online ordering and booking.

    Results are sorted by mean rating descending.
    """
    counts = tally(listings, "listed_in_type", "online_order", "book_table", RATE, COST)
    return (
        _priced_listings(_rated_listings(counts.filter(~col(COST).contains("-"))))
        .groupBy(
            col("listed_in_type").alias("service_type"), "online_order", "book_table"
        )
        .agg(
            weighted_count().alias("total_outlets"),
            _rounded_mean("cost").alias("average_cost"),
            _rounded_mean("rating").alias("average_rating"),
        )
        .orderBy(desc("average_rating"))
    )


ALL_REPORTS = (
    listing_volume_audit,
    online_order_share,
    table_booking_share,
    outlets_per_locality,
    cost_by_restaurant_type,
    pricing_tier_ratings,
    cost_by_online_order,
    costliest_localities,
    cost_by_service_type,
    most_voted_listings,
    market_leaders,
    most_engaged_localities,
    top_rated_cuisine_lists,
    booking_rating_impact,
    churn_risk_listings,
    top_voted_per_locality,
    locality_running_votes,
    chain_dominance,
    service_executive_summary,
)


def is_unrated_or_new() -> Column:
    """Return true where the raw rating is null or contains a placeholder ("NEW" or "-")."""
    return col("rate").isNull() | ~_has_rating()


def _is_new() -> Column:
    return col("rate").contains("NEW")


def _has_rating() -> Column:
    return ~_is_new() & ~col("rate").contains("-")


def _rated_listings(
    listings: DataFrame,
    parse_rating: Callable[[], Column] = readings.prefix_decimal_rating,
) -> DataFrame:
    parsed = listings.filter(_has_rating()).withColumn("rating", parse_rating())
    return filter_without_pushdown(parsed, col("rating").isNotNull())


def _priced_listings(listings: DataFrame) -> DataFrame:
    parsed = listings.withColumn("cost", readings.fixed_point_cost())
    return filter_without_pushdown(parsed, col("cost").isNotNull())


def _rounded_mean(decimal_column: str) -> Column:
    return round_half_up(exact_mean(decimal_column, "frequency"), 2)


def _market_share(listings: DataFrame, column: str) -> DataFrame:
    counts = listings.groupBy(column).agg(
        F.sum(row_weight(listings)).alias("outlet_count")
    )
    total = counts.agg(F.sum("outlet_count").alias("market"))
    share = round_half_up(exact_percent("outlet_count", "market"), 2)
    return with_summary(counts, total, []).select(
        *counts.columns, share.alias("percentage_share")
    )
