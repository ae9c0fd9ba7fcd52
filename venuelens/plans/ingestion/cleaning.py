"""Dashboard cleaning applied directly to CSV exports, per file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from venuelens.functions.features import presence_flag
from venuelens.functions.readings import lenient_cost
from venuelens.functions.text import parse_truncated_number
from venuelens.operators.joins import salted_join
from venuelens.operators.quantiles import quantiles
from venuelens.operators.tallies import value_counts_by_group
from venuelens.plans.dashboard import cleaning
from venuelens.sources.exports import get_well_formed_records
from venuelens.sources.workspace import materialize_to_parquet


def clean_each_export(lines_df: DataFrame) -> DataFrame:
    """Clean each CSV export independently, imputing missing costs with the per-file median.

    A column missing from an export is null for all its records and gets its fill value.
    """
    records_df = get_well_formed_records(lines_df).withColumn(
        "votes", parse_truncated_number("votes")
    )
    # Parsing is expensive, so materialize its few small output columns for the passes below.
    base_df = materialize_to_parquet(
        cleaning.clean_base_listings(records_df).select(
            "file_id",
            "record_no",
            *cleaning.BASE_COLUMNS,
            lenient_cost().alias("cost"),
            presence_flag("dish_liked").alias("has_dish_liked"),
        ),
        "export-listings",
    )
    medians_df = quantiles(
        value_counts_by_group(base_df, ["file_id"], "cost"),
        ["file_id"],
        {"median": 0.5},
    )
    has_cost = col("cost").isNotNull()
    missing_cost_df = salted_join(
        base_df.filter(~has_cost), medians_df, "file_id", "record_no", "left"
    )
    combined_df = missing_cost_df.unionByName(
        base_df.filter(has_cost), allowMissingColumns=True
    )
    imputed_df = cleaning.with_cost_and_tier(combined_df, coalesce("cost", "median"))
    return imputed_df.select("file_id", *cleaning.PRICED_COLUMNS, "has_dish_liked")
