"""Transformations that build the dashboard view datasets.

Views that take `filtered_df` process all filters at once (see `filters.apply_filters`). Those that
take `filtered_cube` do the same from the filtered output of `cleaning.build_cube_from_raw`. Views
that take `listings` process one selection of cleaned listings, such as the output of
`filters.apply_default_filter`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    asc,
    avg,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    lit,
    min_by,
    split,
    struct,
    when,
)

from venuelens.functions.arithmetic import percent
from venuelens.functions.text import split_entries, strip
from venuelens.operators.charts import box_plot, histogram
from venuelens.operators.joins import broadcast_if_small, salted_join
from venuelens.operators.ranking import (
    magnitude_band,
    number_in_bands,
    number_rows,
    top_k,
    top_k_per_group,
)
from venuelens.operators.reshaping import filter_without_pushdown, shared, stack_columns
from venuelens.operators.tallies import (
    value_counts_by_group,
    weighted_count,
    weighted_mean,
    tally,
)
from venuelens.plans.dashboard.filters import matches_default_filter
from venuelens.sources.workspace import checkpoint_df

FILTER_KEYS = ("filter_id",)
CUISINE_SEPARATOR = ", "
UNKNOWN_LOCATION = "Unknown"
NO_LOCATION = "N/A"

# Output aliases for the parsed columns.
DISPLAY_NAMES = {"clean_rate": "rating", "clean_cost": "cost"}
RANKING_COLUMNS = (
    "name",
    "location",
    "rating",
    "votes",
    "weighted_score",
    "cost",
    "cuisines",
)
OUTLET_COLUMNS = (
    "location",
    "rating",
    "votes",
    "cost",
    "cuisines",
    "online_order",
    "book_table",
)


def filter_options(base_df: DataFrame) -> DataFrame:
    """Return the sorted options for the filter, comparison and prediction controls."""
    controls = {
        "plan_location": "location",
        "plan_rest_type": "rest_type",
        "plan_service": "listed_in_type",
        "compare_name": when(matches_default_filter(), col("name")),
    }
    distinct_choices = (
        base_df.select(stack_columns(controls, "control", "choice")).dropna().distinct()
    )
    control = col("control")
    choice = col("choice")
    is_filter_location = (control == "plan_location") & (choice != UNKNOWN_LOCATION)
    target_controls = array(control, when(is_filter_location, "filter_location"))
    choices = distinct_choices.select(
        explode(target_controls).alias("control"), choice
    ).dropna()
    return number_rows(choices, ["control"], ["choice"])


def executive_kpis(filtered_cube: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute the five headline KPIs per filter, including filters that match no listings."""
    delivery_count = weighted_count(col("online_order") == "Yes")
    kpis = filtered_cube.groupBy("filter_id").agg(
        weighted_count().alias("venues"),
        weighted_mean("clean_rate").alias("mean_rating"),
        weighted_mean("clean_cost").alias("mean_cost"),
        F.sum("votes").alias("total_votes"),
        percent(delivery_count, weighted_count()).alias("delivery_pct"),
    )
    all_filter_kpis = filters.select("filter_id").join(kpis, "filter_id", "left")
    return all_filter_kpis.fillna(0, ["venues", "total_votes", "delivery_pct"])


def leading_localities(
    filtered_cube: DataFrame, filters: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top localities per filter: k by listing count, one each by votes and mean cost."""
    measures = {
        "venues": weighted_count(),
        "votes": F.sum("votes"),
        "mean_cost": weighted_mean("clean_cost"),
    }
    totals = filtered_cube.groupBy("filter_id", "location").agg(
        *(expr.cast("double").alias(name) for name, expr in measures.items())
    )
    unpivoted_df = totals.unpivot(
        ["filter_id", "location"], list(measures), "measure", "value"
    )
    # Placeholders have a null value, so they rank first only when a filter matches no listings.
    placeholders = filters.select(
        "filter_id",
        lit(NO_LOCATION).alias("location"),
        explode(lit(["votes", "mean_cost"])).alias("measure"),
    )
    candidates = unpivoted_df.unionByName(placeholders, allowMissingColumns=True)
    order = [desc_nulls_last("value"), "location"]
    return (
        top_k_per_group(candidates, ["filter_id", "measure"], order, k)
        .filter((col("measure") == "venues") | (col("position") == 1))
        .select("filter_id", "measure", "position", "location", "value")
    )


def rating_histogram(
    listings: DataFrame, keys: Sequence[str] = (), bins: int = 20
) -> DataFrame:
    """Compute an equal-width rating histogram; pass `FILTER_KEYS` as `keys` for one per filter."""
    return histogram(
        value_counts_by_group(listings, keys, "clean_rate"), keys, bins, "venues"
    )


def locality_hubs(filtered_cube: DataFrame, min_venues: int = 5) -> DataFrame:
    """Aggregate listing count, rating, cost and votes by filter and locality.

    Localities are ranked by descending listing count; those below `min_venues` are excluded.
    """
    measures = {
        "total_venues": weighted_count(),
        "avg_rating": weighted_mean("clean_rate"),
        "avg_cost": weighted_mean("clean_cost"),
        "total_votes": F.sum("votes"),
    }
    venue_count = col("total_venues")
    hubs = (
        filtered_cube.groupBy("filter_id", "location")
        .agg(*(expr.alias(name) for name, expr in measures.items()))
        .filter(venue_count >= min_venues)
    )
    order = [venue_count.desc(), "location"]
    ranked_df = number_in_bands(hubs, FILTER_KEYS, -magnitude_band(venue_count), order)
    return ranked_df.select(
        "filter_id", "location", col("position").cast("int"), *measures
    )


def cuisine_supply(filtered_df: DataFrame, k: int = 15) -> DataFrame:
    """Return the k most frequent cuisines per filter, counting duplicates within a listing."""
    exploded_df = filtered_df.withColumn(
        "entry", explode(split("cuisines", CUISINE_SEPARATOR))
    )
    counts = (
        tally(exploded_df, "filter_id", "entry")
        .groupBy("filter_id", strip("entry").alias("cuisine"))
        .agg(weighted_count().alias("venues"))
    )
    cuisines = filter_without_pushdown(counts, col("cuisine") != "")
    ranked_df = top_k_per_group(cuisines, FILTER_KEYS, [desc("venues"), "cuisine"], k)
    return ranked_df.select("filter_id", "position", "cuisine", "venues")


def cuisine_saturation(listings: DataFrame) -> DataFrame:
    """Aggregate listing count, share, rating, cost and votes by locality and cuisine."""
    # Append a null cuisine to each listing so the same aggregation also yields locality totals.
    cuisines = array_append(
        array_distinct(split_entries("cuisines", CUISINE_SEPARATOR)), lit(None)
    )
    totals = shared(
        listings.withColumn("cuisine", explode(cuisines))
        .groupBy("location", "cuisine")
        .agg(
            count("*").alias("venues"),
            avg("clean_rate").alias("avg_rating"),
            avg("clean_cost").alias("avg_cost"),
            F.sum("votes").alias("total_votes"),
        )
    )
    is_total = col("cuisine").isNull()
    locality_totals = totals.filter(is_total).select(
        "location", col("venues").alias("market")
    )
    share = percent("venues", "market").alias("share_pct")
    return (
        totals.filter(~is_total)
        .join(locality_totals, "location")
        .select(
            "location",
            "cuisine",
            "venues",
            share,
            "avg_rating",
            "avg_cost",
            "total_votes",
        )
    )


def reliability_points(filtered_df: DataFrame, k: int = 800) -> DataFrame:
    """Return the rating and votes of each filter's first k listings in load order."""
    points = filtered_df.withColumnsRenamed(DISPLAY_NAMES).select(
        "filter_id", "row_id", "name", "rating", "votes"
    )
    return top_k_per_group(points, FILTER_KEYS, ["row_id"], k).drop("position")


def booking_rating_spread(filtered_cube: DataFrame) -> DataFrame:
    """Compute box plot statistics of ratings by filter and table booking."""
    keys = ["filter_id", "book_table"]
    return box_plot(value_counts_by_group(filtered_cube, keys, "clean_rate"), keys)


def pricing_segments(filtered_cube: DataFrame) -> DataFrame:
    """Compute listing count, share, mean cost and mean rating by filter and price tier."""
    filter_total = F.sum(weighted_count()).over(Window.partitionBy("filter_id"))
    return filtered_cube.groupBy("filter_id", "price_tier").agg(
        weighted_count().alias("venues"),
        percent(weighted_count(), filter_total).alias("share_pct"),
        weighted_mean("clean_cost").alias("mean_cost"),
        weighted_mean("clean_rate").alias("mean_rating"),
    )


def bayesian_ranking(
    listings: DataFrame, keys: Sequence[str] = (), k: int = 30
) -> DataFrame:
    """Return the top k listings by vote-weighted rating.

    Pass `FILTER_KEYS` as `keys` to rank within each filter.
    """
    candidates = listings.withColumnsRenamed(DISPLAY_NAMES).select(
        *keys, "row_id", *RANKING_COLUMNS
    )
    ranked_df = (
        top_k_per_group(candidates, keys, _ranking_order(), k)
        if keys
        else top_k(candidates, _ranking_order(), k)
    )
    return ranked_df.select(*keys, "position", *RANKING_COLUMNS)


def locality_leaders(listings: DataFrame, k: int = 3) -> DataFrame:
    """Return the top k listings per locality by vote-weighted rating."""
    columns = ["row_id", "name", "rating", "votes", "weighted_score"]
    candidates = listings.withColumnsRenamed(DISPLAY_NAMES).select("location", *columns)
    ranked_df = top_k_per_group(candidates, ["location"], _ranking_order(), k)
    return ranked_df.select("location", "position", *columns)


def name_choices(filtered_df: DataFrame) -> DataFrame:
    """Return each filter's distinct outlet names for comparison, numbered in code-point order."""
    numbered_df = number_rows(
        filtered_df.select("filter_id", "name").distinct(), FILTER_KEYS, ["name"]
    )
    return numbered_df.withColumnRenamed("position", "choice_position")


def outlet_comparisons(listings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each requested outlet's first listing, for requests matching two to four outlets."""
    outlets = _requested_outlets(listings, requests, keys=())
    return _build_comparisons(outlets, requests, keys=()).select(
        "request_id", "name", "outlet.*"
    )


def filtered_comparisons(
    filtered_df: DataFrame, choices: DataFrame, requests: DataFrame
) -> DataFrame:
    """Build outlet comparisons per filter, using only its matching listings and `name_choices`."""
    outlets = _requested_outlets(filtered_df, requests, FILTER_KEYS).join(
        choices, [*FILTER_KEYS, "name"]
    )
    comparisons = _build_comparisons(outlets, requests, FILTER_KEYS)
    return comparisons.select(
        "filter_id", "request_id", "name", "choice_position", "outlet.*"
    )


def _requested_names(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id", explode(array_distinct("outlet_names")).alias("name")
    )


def _requested_outlets(
    df: DataFrame, requests: DataFrame, keys: Sequence[str]
) -> DataFrame:
    names = broadcast_if_small(
        checkpoint_df(_requested_names(requests).select("name").distinct())
    )
    return (
        df.join(names, "name", "left_semi")
        .withColumnsRenamed(DISPLAY_NAMES)
        .groupBy(*keys, "name")
        .agg(min_by(struct(*OUTLET_COLUMNS), "row_id").alias("outlet"))
    )


def _build_comparisons(
    outlets: DataFrame, requests: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return (
        salted_join(_requested_names(requests), outlets, "name", spread_by="request_id")
        .withColumn("matches", count("*").over(Window.partitionBy(*keys, "request_id")))
        .filter(col("matches").between(2, 4))
    )


def _ranking_order() -> list[Column]:
    return [desc("weighted_score"), asc("row_id")]
