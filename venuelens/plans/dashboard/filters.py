"""Dashboard filters. Every view operates on filtered listings tagged with a `filter_id`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    broadcast,
    col,
    inline,
    lit,
    struct,
    transform,
    when,
)

from venuelens.operators.joins import fits_broadcast, salted_join
from venuelens.operators.reshaping import filter_without_pushdown

ANY_FLAG = "All"
MIN_RATING = 1.0


def filter_settings(
    spark: SparkSession,
    locations: Sequence[str] = (),
    price_tiers: Sequence[str] = (),
    online_order: str = ANY_FLAG,
    book_table: str = ANY_FLAG,
    min_rating: float = MIN_RATING,
    page_no: int = 1,
) -> DataFrame:
    """Build a single-row filter table from ad hoc settings, with `filter_id` 0."""
    return spark.range(0, 1, numPartitions=1).select(
        col("id").alias("filter_id"),
        lit(list(locations)).cast("array<string>").alias("locations"),
        lit(list(price_tiers)).cast("array<string>").alias("price_tiers"),
        lit(online_order).alias("online_order"),
        lit(book_table).alias("book_table"),
        lit(float(min_rating)).alias("min_rating"),
        lit(page_no).alias("page_no"),
    )


def matches_default_filter() -> Column:
    """Return the default filter predicate. The minimum rating always excludes unrated listings."""
    return col("clean_rate") >= MIN_RATING


def apply_default_filter(cleaned_listings: DataFrame) -> DataFrame:
    """Return the listings that match the dashboard's default filter settings."""
    return filter_without_pushdown(cleaned_listings, matches_default_filter())


def apply_filters(priced_listings: DataFrame, filters: DataFrame) -> DataFrame:
    """Return one row per matching (filter, listing) pair, with `filter_id` and `page_no`.

    All filters are evaluated in one scan. Each listing is joined only to filters that include its
    location or have no location restriction, so it is never compared with filters for other
    locations. Also accepts the output of `cleaning.build_cube_from_raw`.
    """
    wildcard_key = _location_join_key(lit(""), is_anywhere=True)
    location_keys = transform(
        array_distinct(array_compact("locations")), lambda loc: _location_join_key(loc)
    )
    keyed_filters = filters.select(
        "filter_id",
        "page_no",
        struct("price_tiers", "online_order", "book_table", "min_rating").alias(
            "wanted"
        ),
        inline(
            when(array_size("locations") == 0, array(wildcard_key)).otherwise(
                location_keys
            )
        ),
    )
    criteria = col("wanted")
    predicate = (
        (col("clean_rate") >= criteria.min_rating)
        & criteria.online_order.isin(lit(ANY_FLAG), col("online_order"))
        & criteria.book_table.isin(lit(ANY_FLAG), col("book_table"))
        & (
            (array_size(criteria.price_tiers) == 0)
            | array_contains(criteria.price_tiers, col("price_tier"))
        )
    )
    keyed_listings = priced_listings.select(
        "*", inline(array(_location_join_key(col("location")), wildcard_key))
    )
    join_keys = ["is_anywhere", "place"]
    if fits_broadcast(keyed_filters):
        joined = keyed_listings.join(broadcast(keyed_filters), join_keys)
    else:
        joined = salted_join(
            keyed_listings,
            keyed_filters,
            join_keys,
            spread_by=struct(*priced_listings.columns),
        )
    return filter_without_pushdown(joined, predicate).select(
        "filter_id", "page_no", *priced_listings.columns
    )


def _location_join_key(location: Column, is_anywhere: bool = False) -> Column:
    return struct(lit(is_anywhere).alias("is_anywhere"), location.alias("place"))
