"""Shared definitions of the seven BI measures, computed over any grouping of priced listings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

from venuelens.functions.arithmetic import percent, total
from venuelens.functions.text import is_yes
from venuelens.operators.reshaping import stack_columns

HIGH_TRACTION_VOTES = 500
SLICERS = ("location", "price_tier", "rest_type", "listed_in_type")


def compute_measures(priced_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the measures by `group_cols`, or as a single overall row if none are given."""
    return _subtotals(priced_df, group_cols).select(*group_cols, *_measures())


def by_slicer(priced_df: DataFrame, slicers: Sequence[str] = SLICERS) -> DataFrame:
    """Roll up the measures for each slicer `dimension` and `member` in a single scan."""
    subtotals = _subtotals(priced_df, slicers)
    members = stack_columns({name: name for name in slicers}, "dimension", "member")
    sum_exprs = (
        F.sum(name).alias(name) for name in subtotals.columns if name not in slicers
    )
    rollup_df = (
        subtotals.select("*", members).groupBy("dimension", "member").agg(*sum_exprs)
    )
    return rollup_df.select("dimension", "member", *_measures())


def _subtotals(priced_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return priced_df.groupBy(*group_cols).agg(
        count("*").alias("listings"),
        F.sum("clean_cost").alias("costs"),
        total("votes").alias("votes"),
        count("clean_rate").alias("rated"),
        F.sum("clean_rate").alias("ratings"),
        count_if(is_yes("online_order")).alias("delivering"),
        count_if(is_yes("book_table")).alias("booking"),
        count_if(col("votes") >= HIGH_TRACTION_VOTES).alias("popular"),
    )


def _measures() -> list[Column]:
    return [
        col("listings").alias("total_restaurants"),
        try_divide("costs", "listings").alias("average_cost"),
        col("votes").alias("total_votes"),
        try_divide("ratings", "rated").alias("mean_rating"),
        coalesce(percent("delivering", "listings"), lit(0.0)).alias("delivery_pct"),
        coalesce(percent("booking", "listings"), lit(0.0)).alias("reservation_pct"),
        col("popular").alias("high_traction_venues"),
    ]
