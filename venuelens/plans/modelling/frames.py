"""Build the training datasets for the vote models.

Votes are heavy-tailed, so `label` is ln(1 + votes). Listings without a valid count are dropped.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, log1p, when

from venuelens.functions.features import cost_per_cuisine, presence_flag
from venuelens.functions.readings import (
    COST,
    RATE,
    cost_without_comma_removal,
    lenient_rating,
)
from venuelens.functions.text import entry_count, non_blank_entry_count, strip
from venuelens.operators.quantiles import compute_distributions
from venuelens.operators.reshaping import all_present
from venuelens.operators.sampling import in_sample_fraction
from venuelens.operators.tallies import value_counts_per_column
from venuelens.plans.quality.strict import clean_listings_strict

# Categorical features and the defaults that the deployed model imputes for missing values.
CATEGORY_DEFAULTS = {
    "online_order": "No",
    "book_table": "No",
    "location": "Other",
    "rest_type": "Other",
    "listed_in_type": "Other",
}
CATEGORIES = tuple(CATEGORY_DEFAULTS)
NUMERIC_FEATURES = (
    "clean_cost",
    "clean_rate",
    "cuisine_count",
    "has_dish_liked",
    "cost_per_cuisine",
)
BENCHMARK_NUMERIC_FEATURES = (
    "clean_cost",
    "clean_rate",
    "cuisine_count",
    "cost_per_cuisine",
)
SOURCE_COLUMNS = (*CATEGORIES, RATE, COST, "votes", "cuisines", "dish_liked")

TEST_FRACTION = Fraction(1, 5)


def training_table(listings: DataFrame) -> DataFrame:
    """Build the deployed model's features and label, imputing nulls instead of dropping rows."""
    valid_df = listings.filter(col("votes") >= 0)
    parsed_cols = {
        "clean_cost": cost_without_comma_removal(),
        "clean_rate": lenient_rating(),
    }
    distributions = compute_distributions(
        value_counts_per_column(valid_df, [COST, RATE]), parsed_cols
    )
    numeric = {
        name: coalesce(parsed_col, lit(distributions[name].quantile(0.5)))
        for name, parsed_col in parsed_cols.items()
    }
    categorical = {
        name: coalesce(strip(name), lit(default))
        for name, default in CATEGORY_DEFAULTS.items()
    }
    return _with_features_and_label(
        valid_df.withColumns(numeric | categorical), non_blank_entry_count("cuisines")
    )


def benchmark_frame(listings: DataFrame) -> DataFrame:
    """Build the benchmark features and label from complete, strictly cleaned rows only."""
    complete_df = listings.filter((col("votes") >= 0) & all_present(CATEGORIES))
    return _with_features_and_label(
        clean_listings_strict(complete_df), entry_count("cuisines")
    )


def is_holdout() -> Column:
    """Return true for every fifth row id, which keeps the split stable as the table grows."""
    return col("row_id") % TEST_FRACTION.denominator == 0


def seeded_split(df: DataFrame) -> DataFrame:
    """Add a seeded random `split` column: 'test' for exactly 20% of rows, otherwise 'train'."""
    is_test = in_sample_fraction(df, "row_id", TEST_FRACTION)
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def _with_features_and_label(df: DataFrame, cuisine_count: Column) -> DataFrame:
    return (
        df.withColumn("cuisine_count", cuisine_count)
        .withColumns(
            {
                "has_dish_liked": presence_flag("dish_liked"),
                "cost_per_cuisine": cost_per_cuisine("clean_cost", "cuisine_count"),
                "label": log1p("votes"),
            }
        )
        .select("row_id", *CATEGORIES, *NUMERIC_FEATURES, "label", "votes")
    )
