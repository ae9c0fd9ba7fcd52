"""Build the analysis table: deduplicate listings, then parse and median-impute rating and cost.

Incomplete rows are only flagged at first. `drop_incomplete_rows` or `categorised` removes them
after imputation, so they still count towards the medians.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from venuelens.functions import features
from venuelens.functions.readings import COST, RATE, lenient_cost, lenient_rating
from venuelens.functions.text import entry_count, first_entry, is_yes
from venuelens.operators.joins import with_summary
from venuelens.operators.quantiles import compute_distributions, quantiles
from venuelens.operators.reshaping import all_present, stack_columns
from venuelens.operators.tallies import tally
from venuelens.sources.schemas import DESCRIPTIVE_COLUMNS
from venuelens.sources.workspace import checkpoint_df

REQUIRED_COLUMNS = ("location", "rest_type", "cuisines")


def distinct_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate listings on the descriptive columns and add operating-model features.

    Each row keeps the lowest `row_id` of its duplicate group; `copies` holds the group size.
    """
    deduplicated_df = tally(listings, *DESCRIPTIVE_COLUMNS, row_id=F.min("row_id"))
    has_delivery = is_yes("online_order")
    has_booking = is_yes("book_table")
    cuisine_count = entry_count("cuisines")
    return deduplicated_df.withColumnRenamed("frequency", "copies").withColumns(
        {
            "is_described": all_present(REQUIRED_COLUMNS),
            "has_service": col("listed_in_type").isNotNull(),
            "online_order_flag": has_delivery.cast("int"),
            "book_table_flag": has_booking.cast("int"),
            "business_model": features.business_model(has_delivery, has_booking),
            "cuisine_count": cuisine_count,
            "menu_complexity": features.menu_complexity(cuisine_count),
            "primary_format": first_entry("rest_type"),
        }
    )


def impute_listings(distinct: DataFrame) -> DataFrame:
    """Add median-imputed `rating_clean` and `cost_clean`, along with their medians and tiers.

    The medians stay in the query plan, so they share the deduplication shuffle with the rows.
    """
    parsed_cols = _imputation_inputs()
    counts = tally(distinct, RATE, COST).select(
        stack_columns(parsed_cols, "measure", "value"), "frequency"
    )
    medians = quantiles(counts.dropna(), ["measure"], {"median": 0.5}).agg(
        *(
            F.max(when(col("measure") == name, col("median"))).alias(name)
            for name in parsed_cols
        )
    )
    return _impute_and_add_tiers(with_summary(distinct, medians, []))


def aggregate_and_impute(
    distinct: DataFrame, *columns: str, **aggregations: Column
) -> DataFrame:
    """Build a frequency table by `columns` and add the same columns as `impute_listings`.

    Aggregating first takes one pass over the input instead of two.
    """
    keys = ["is_described", "has_service", *columns, RATE, COST]
    counts = checkpoint_df(tally(distinct, *keys, **aggregations))
    medians = {
        name: lit(distribution.quantile(0.5)).cast("double")
        for name, distribution in compute_distributions(
            counts, _imputation_inputs()
        ).items()
    }
    return _impute_and_add_tiers(counts.withColumns(medians))


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows that are missing a locality, format or cuisines."""
    return df.filter(col("is_described"))


def categorised(df: DataFrame) -> DataFrame:
    """Return the complete rows that also have a service type."""
    return drop_incomplete_rows(df).filter(col("has_service"))


def _imputation_inputs() -> dict[str, Column]:
    return {"median_rating": lenient_rating(), "median_cost": lenient_cost()}


def _impute_and_add_tiers(df: DataFrame) -> DataFrame:
    rating, cost = (
        coalesce(parsed_col, median_col)
        for median_col, parsed_col in _imputation_inputs().items()
    )
    return df.withColumns({"rating_clean": rating, "cost_clean": cost}).withColumns(
        {
            "price_tier": features.price_tier("cost_clean", features.SEGMENT_TIERS),
            "rating_tier": features.rating_tier("rating_clean"),
        }
    )
