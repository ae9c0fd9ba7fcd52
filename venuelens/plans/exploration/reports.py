"""Reports built on `cleaning.distinct_listings`. Null grouping keys are excluded."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, split

from venuelens.functions.arithmetic import (
    exact_percent,
    round_half_even,
    half_even_mean,
    percent,
    total,
)
from venuelens.functions.features import SEGMENT_TIERS
from venuelens.functions.text import strip
from venuelens.operators.charts import box_plot, density_curve
from venuelens.operators.quantiles import quantiles
from venuelens.operators.ranking import most_frequent
from venuelens.operators.reshaping import stack_columns
from venuelens.operators.sampling import seeded_sample
from venuelens.operators.statistics import correlation_matrix
from venuelens.operators.tallies import (
    value_counts_by_group,
    weighted_count,
    weighted_mean,
    tally,
)
from venuelens.plans.exploration.cleaning import (
    REQUIRED_COLUMNS,
    categorised,
    drop_incomplete_rows,
    impute_listings,
    aggregate_and_impute,
)

PIVOT_COLUMNS = ("budget", "mid_range", "premium")
SPREAD_DIMENSIONS = {
    "service_type": "listed_in_type",
    "menu_complexity": "menu_complexity",
}
CORRELATED_FEATURES = (
    "rating_clean",
    "cost_clean",
    "votes",
    "online_order_flag",
    "book_table_flag",
    "cuisine_count",
)


def analysis_rows(distinct: DataFrame) -> DataFrame:
    """Return complete listings with imputed rating and cost, and binary service flags."""
    return drop_incomplete_rows(impute_listings(distinct)).select(
        "row_id",
        "name",
        *REQUIRED_COLUMNS,
        "listed_in_type",
        "votes",
        "rating_clean",
        "cost_clean",
        col("online_order_flag").alias("has_online_order"),
        col("book_table_flag").alias("has_table_booking"),
    )


def hygiene_summary(distinct: DataFrame) -> DataFrame:
    """Return a single-row summary of duplicates removed, imputation values and rows retained."""
    raw_count = total("copies")
    final_count = weighted_count(col("is_described"))
    return aggregate_and_impute(distinct, copies=F.sum("copies")).agg(
        raw_count.alias("raw_rows"),
        (raw_count - weighted_count()).alias("duplicates_removed"),
        F.max("median_rating").alias("median_rating"),
        F.max("median_cost").alias("median_cost"),
        final_count.alias("final_rows"),
        percent(final_count, raw_count).alias("retained_pct"),
    )


def cleaned_rows(distinct: DataFrame) -> DataFrame:
    """Return a single-row count of listings that have the fields required for segmentation."""
    return categorised(distinct).agg(count("*").alias("cleaned_rows"))


def segment_features(distinct: DataFrame) -> DataFrame:
    """Return each listing's price tier, rating tier and cuisine count."""
    return categorised(impute_listings(distinct)).select(
        "row_id",
        "rating_clean",
        "cost_clean",
        "price_tier",
        "rating_tier",
        "cuisine_count",
    )


def operating_features(distinct: DataFrame) -> DataFrame:
    """Return each listing's operating model, menu complexity and primary format."""
    return categorised(distinct).select(
        "row_id", "business_model", "cuisine_count", "menu_complexity", "primary_format"
    )


def delivery_kpis(distinct: DataFrame) -> DataFrame:
    """Compute outlet count, mean and median cost, mean rating and votes by online ordering status."""
    keys = ["online_order"]
    agg_df = drop_incomplete_rows(
        aggregate_and_impute(distinct, *keys, named=count("name"), votes=F.sum("votes"))
    )
    medians_df = quantiles(
        value_counts_by_group(agg_df, keys, "cost_clean"), keys, {"median_cost": 0.5}
    )
    totals_df = agg_df.groupBy(*keys).agg(
        F.sum("named").alias("restaurant_count"),
        weighted_mean("cost_clean").alias("avg_cost"),
        weighted_mean("rating_clean").alias("avg_rating"),
        total("votes").alias("total_votes"),
    )
    return (
        totals_df.dropna(subset=keys)
        .join(medians_df, keys, "left")
        .select(
            *keys,
            "restaurant_count",
            "avg_cost",
            "median_cost",
            "avg_rating",
            "total_votes",
        )
    )


def top_supply_localities(distinct: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` localities by listing count."""
    return most_frequent(
        drop_incomplete_rows(distinct), "location", "restaurant_count", k
    )


def rating_density_by_delivery(distinct: DataFrame, points: int = 200) -> DataFrame:
    """Estimate the rating density by online ordering status. Each curve integrates to 1."""
    keys = ["online_order"]
    counts_df = value_counts_by_group(
        drop_incomplete_rows(aggregate_and_impute(distinct, *keys)),
        keys,
        "rating_clean",
    )
    return density_curve(counts_df, keys, points, "rating")


def cost_spread_by_delivery(distinct: DataFrame) -> DataFrame:
    """Compute box plot statistics of the cost for two by online ordering status."""
    keys = ["online_order"]
    counts_df = value_counts_by_group(
        drop_incomplete_rows(aggregate_and_impute(distinct, *keys)), keys, "cost_clean"
    )
    return box_plot(counts_df, keys)


def rating_votes_sample(distinct: DataFrame, size: int = 2500) -> DataFrame:
    """Return a deterministic sample of listings for a votes vs. rating scatter plot."""
    points_df = drop_incomplete_rows(impute_listings(distinct)).select(
        "row_id", col("rating_clean").alias("rating"), "votes", "book_table"
    )
    return seeded_sample(points_df, "row_id", size)


def price_tier_matrix(distinct: DataFrame) -> DataFrame:
    """Compute outlet count, mean rating and cost, votes and delivery penetration by price tier."""
    agg_exprs = {"named": count("name"), "votes": F.sum("votes")}
    return (
        categorised(aggregate_and_impute(distinct, "online_order_flag", **agg_exprs))
        .groupBy("price_tier")
        .agg(
            F.sum("named").alias("outlet_count"),
            weighted_mean("rating_clean").alias("avg_rating"),
            weighted_mean("cost_clean").alias("avg_cost"),
            total("votes").alias("total_votes"),
            _delivery_percent(digits=2).alias("online_delivery_pct"),
        )
    )


def service_tier_rating_pivot(distinct: DataFrame) -> DataFrame:
    """Pivot mean rating into one row per service type and one column per price tier."""
    means_df = (
        categorised(aggregate_and_impute(distinct, "listed_in_type"))
        .groupBy("listed_in_type", "price_tier")
        .agg(half_even_mean("rating_clean", "frequency", 2).alias("rating"))
    )
    pivot_df = (
        means_df.groupBy("listed_in_type")
        .pivot("price_tier", list(SEGMENT_TIERS))
        .max("rating")
    )
    return pivot_df.toDF("listed_in_type", *PIVOT_COLUMNS)


def feature_correlations(distinct: DataFrame) -> DataFrame:
    """Compute correlations of rating, cost, votes, service flags and cuisine count, to 2 decimals."""
    features_df = categorised(impute_listings(distinct))
    corr_df = correlation_matrix(features_df, CORRELATED_FEATURES, with_gaps={"votes"})
    return corr_df.withColumn("correlation", round_half_even(col("correlation"), 2))


def tier_delivery_counts(distinct: DataFrame) -> DataFrame:
    """Count outlets by price tier and online ordering status."""
    return (
        categorised(aggregate_and_impute(distinct, "online_order"))
        .dropna(subset=["online_order"])
        .groupBy("price_tier", "online_order")
        .agg(weighted_count().alias("outlets"))
    )


def rating_spread_by_segment(
    distinct: DataFrame, dimensions: Iterable[str] = tuple(SPREAD_DIMENSIONS)
) -> DataFrame:
    """Compute box plot statistics of rating by service type and by menu complexity."""
    keys = ["dimension", "segment"]
    columns = {name: SPREAD_DIMENSIONS[name] for name in dimensions}
    agg_df = categorised(aggregate_and_impute(distinct, *columns.values()))
    segments_df = agg_df.select("*", stack_columns(columns, *keys))
    return box_plot(value_counts_by_group(segments_df, keys, "rating_clean"), keys)


def top_locality_economics(distinct: DataFrame, k: int = 10) -> DataFrame:
    """Compute outlet count, mean cost and delivery penetration for the `k` largest localities."""
    return (
        categorised(
            aggregate_and_impute(
                distinct, "location", "online_order_flag", named=count("name")
            )
        )
        .groupBy("location")
        .agg(
            weighted_count().alias("rows"),
            F.sum("named").alias("density"),
            weighted_mean("cost_clean").alias("avg_cost"),
            _delivery_percent(digits=1).alias("delivery_rate"),
        )
        .orderBy(desc("rows"), "location")
        .limit(k)
        .drop("rows")
    )


def business_model_split(distinct: DataFrame) -> DataFrame:
    """Compute outlet count, market share and mean cost for the four operating models."""
    total_outlets = F.sum(weighted_count()).over(Window.partitionBy())
    return (
        categorised(aggregate_and_impute(distinct, "business_model"))
        .groupBy("business_model")
        .agg(
            weighted_count().alias("outlets"),
            percent(weighted_count(), total_outlets).alias("share_pct"),
            weighted_mean("cost_clean").alias("avg_cost"),
        )
    )


def top_primary_formats(distinct: DataFrame, k: int = 7) -> DataFrame:
    """Return the top `k` primary (first-listed) restaurant formats by listing count."""
    return most_frequent(categorised(distinct), "primary_format", "outlets", k)


def top_cuisine_mentions(distinct: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` cuisines by mentions, counting every list entry, including empty ones."""
    exploded_df = categorised(distinct).select(
        explode(split("cuisines", ",")).alias("entry")
    )
    counts_df = tally(exploded_df, "entry").withColumn("cuisine", strip("entry"))
    return most_frequent(counts_df, "cuisine", "mentions", k)


def top_brands(distinct: DataFrame, k: int = 8) -> DataFrame:
    """Return the top `k` brand names by listing count."""
    brands_df = categorised(distinct).select(col("name").alias("brand"))
    return most_frequent(brands_df, "brand", "outlets", k)


def _delivery_percent(digits: int) -> Column:
    delivery_count = weighted_count(col("online_order_flag") == 1)
    return round_half_even(exact_percent(delivery_count, weighted_count()), digits)
