"""Statistical reports on the raw listings that pass strict cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from venuelens.operators.charts import smoothed_histogram
from venuelens.operators.quantiles import QUARTILES, quantiles
from venuelens.operators.ranking import top_k
from venuelens.operators.reshaping import literal_frame, stack_columns
from venuelens.operators.statistics import moments, welch_test
from venuelens.operators.tallies import value_counts_by_group
from venuelens.plans.quality.strict import aggregate_strict_listings

MEASURES = ("clean_rate", "clean_cost", "votes")


def describe(listings: DataFrame) -> DataFrame:
    """Compute exact summary statistics and skewness for rating, cost and votes in one scan."""
    keys = ["measure"]
    unpivoted = stack_columns(
        {name: col(name).cast("double") for name in MEASURES}, "measure", "value"
    )
    counts_df = value_counts_by_group(
        aggregate_strict_listings(listings, "votes").select(unpivoted, "frequency"),
        keys,
        "value",
    )
    measures_df = literal_frame(listings.sparkSession, zip(MEASURES), measure="string")
    stats_df = moments(counts_df, keys).join(
        quantiles(counts_df, keys, QUARTILES), keys
    )
    return (
        measures_df.join(stats_df, keys, "left")
        .fillna({"n": 0})
        .select(*keys, "n", "mean", "std", "minimum", *QUARTILES, "maximum", "skewness")
    )


def booking_rating_test(listings: DataFrame) -> DataFrame:
    """Return one row with Welch's t-test of ratings where `book_table` is exactly 'Yes' vs 'No'."""
    clean_df = aggregate_strict_listings(listings, "book_table")
    result = welch_test(clean_df, "book_table", ("Yes", "No"), "clean_rate")
    sample_sizes = {"n_yes": result.first.n, "n_no": result.second.n}
    stats = {
        "mean_yes": result.first.mean,
        "mean_no": result.second.mean,
        "t_statistic": result.t_statistic,
        "degrees_of_freedom": result.degrees_of_freedom,
        "p_value": result.p_value,
    }
    schema = dict.fromkeys(sample_sizes, "bigint") | dict.fromkeys(stats, "double")
    return literal_frame(
        listings.sparkSession, [[*sample_sizes.values(), *stats.values()]], **schema
    )


def cost_histogram(listings: DataFrame, bins: int = 40) -> DataFrame:
    """Return an equal-width histogram of the cost for two, with a smoothed curve."""
    cost_counts_df = value_counts_by_group(
        aggregate_strict_listings(listings), [], "clean_cost"
    )
    return smoothed_histogram(cost_counts_df, bins, "listing_count")


def top_vote_markets(listings: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` locations by total votes."""
    clean_df = aggregate_strict_listings(
        listings.filter(col("location").isNotNull()), "location"
    )
    totals_df = clean_df.groupBy("location").agg(
        F.sum("total_votes").alias("total_votes")
    )
    return top_k(totals_df, [desc("total_votes"), "location"], k)
