"""Clean the listings in three steps: `clean_base_listings`, `with_prices` and `with_scores`.

Duplicates are retained and missing ratings are not imputed. The last two steps each scan a few
columns to compute statistics, so a view should apply only the steps it needs.
`with_prices_and_scores` computes the statistics for both in a single scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from venuelens.functions import features
from venuelens.functions.readings import COST, RATE, lenient_cost, lenient_rating
from venuelens.functions.text import entry_count
from venuelens.operators.quantiles import compute_distributions
from venuelens.operators.reshaping import all_present
from venuelens.operators.tallies import value_counts_per_column, tally
from venuelens.sources.workspace import checkpoint_df

# Default values used to fill nulls.
FILL_VALUES = {
    "online_order": "No",
    "book_table": "No",
    "rest_type": "Quick Bites",
    "listed_in_type": "Delivery",
    "cuisines": "North Indian",
    "votes": 0,
}

# Fallbacks for when the table has no values to compute these statistics from.
DEFAULT_COST = 400.0
DEFAULT_RATING = 3.5
DEFAULT_PRIOR_VOTES = 50.0

# An outlet's rating outweighs the prior (the global mean) once its votes exceed this quantile.
PRIOR_VOTES_QUANTILE = 0.6

REQUIRED_COLUMNS = ("name", "location")
STRING_FILTER_COLUMNS = ("location", "online_order", "book_table")
BASE_COLUMNS = (*REQUIRED_COLUMNS, *FILL_VALUES, "clean_rate")
PRICED_COLUMNS = (*BASE_COLUMNS, "clean_cost", "price_tier")
CLEAN_COLUMNS = (
    "row_id",
    *PRICED_COLUMNS,
    "weighted_score",
    "cuisine_count",
    "has_dish_liked",
    "cost_per_cuisine",
)


def clean_base_listings(listings: DataFrame) -> DataFrame:
    """Drop listings missing a name or location, fill nulls with defaults and add `clean_rate`."""
    valid_listings = listings.filter(all_present(REQUIRED_COLUMNS))
    return valid_listings.fillna(FILL_VALUES).withColumn("clean_rate", lenient_rating())


def with_prices(base_listings: DataFrame) -> DataFrame:
    """Add `clean_cost`, imputing missing costs with the median, and its `price_tier`."""
    return _impute_cost(base_listings, tally(base_listings, COST))


def with_cost_and_tier(base_listings: DataFrame, cost: Column) -> DataFrame:
    """Add `cost` as `clean_cost`, filling nulls with `DEFAULT_COST`, and its `price_tier`."""
    imputed = base_listings.withColumn("clean_cost", coalesce(cost, lit(DEFAULT_COST)))
    tier = features.price_tier("clean_cost", features.DASHBOARD_TIERS)
    return imputed.withColumn("price_tier", tier)


def with_scores(base_listings: DataFrame) -> DataFrame:
    """Add `weighted_score`, a Bayesian average that shrinks low-vote ratings towards the mean."""
    return _add_weighted_score(
        base_listings, value_counts_per_column(base_listings, [RATE, "votes"])
    )


def with_prices_and_scores(base_listings: DataFrame) -> DataFrame:
    """Add the columns of `with_prices` and `with_scores`, computing statistics in one scan."""
    counts = checkpoint_df(
        value_counts_per_column(base_listings, [COST, RATE, "votes"])
    )
    return _add_weighted_score(_impute_cost(base_listings, counts), counts)


def clean_listings(listings: DataFrame) -> DataFrame:
    """Return the fully cleaned table, with `CLEAN_COLUMNS` and all remaining raw columns."""
    cuisine_count = entry_count("cuisines")
    return with_prices_and_scores(clean_base_listings(listings)).withColumns(
        {
            "cuisine_count": cuisine_count,
            "has_dish_liked": features.presence_flag("dish_liked"),
            "cost_per_cuisine": features.cost_per_cuisine("clean_cost", cuisine_count),
        }
    )


def build_cube(priced_listings: DataFrame) -> DataFrame:
    """Pre-aggregate priced listings by all filter dimensions, counting rows and summing `votes`.

    The cube's size depends on the cardinality of its dimensions rather than the number of listings.
    Every summary view can be computed from it for any filter.
    """
    parsed_columns = ["clean_rate", "clean_cost", "price_tier"]
    return tally(
        priced_listings, *STRING_FILTER_COLUMNS, *parsed_columns, votes=F.sum("votes")
    )


def build_cube_from_raw(listings: DataFrame) -> DataFrame:
    """Build the cube from raw listings, using one scan for both its cells and the median cost."""
    raw_counts = tally(
        clean_base_listings(listings),
        *STRING_FILTER_COLUMNS,
        RATE,
        COST,
        votes=F.sum("votes")
    )
    return with_prices(
        checkpoint_df(raw_counts).withColumn("clean_rate", lenient_rating())
    )


def _impute_cost(base_listings: DataFrame, counts: DataFrame) -> DataFrame:
    median = compute_distributions(counts, {"cost": lenient_cost()})["cost"].quantile(
        0.5
    )
    return with_cost_and_tier(base_listings, coalesce(lenient_cost(), lit(median)))


def _add_weighted_score(base_listings: DataFrame, counts: DataFrame) -> DataFrame:
    measures = {"rating": lenient_rating(), "votes": col("votes").cast("double")}
    distributions = compute_distributions(counts, measures)
    score = features.weighted_score(
        "clean_rate",
        "votes",
        prior_rating=distributions["rating"].mean(DEFAULT_RATING),
        prior_votes=distributions["votes"].quantile(
            PRIOR_VOTES_QUANTILE, DEFAULT_PRIOR_VOTES
        ),
    )
    return base_listings.withColumn("weighted_score", score)
