"""DuckDB reference queries that give the expected results for the exploratory analysis tests."""

from venuelens.functions.duckdb_sql import (
    CUISINE_COUNT,
    LENIENT_COST,
    LENIENT_RATING,
    box_plot,
    correlations,
    is_yes,
    rounded_ratio,
    strip_whitespace,
)

_ANALYSIS_CTE = f"""
WITH merged AS (
    SELECT min(row_id) AS row_id, name, online_order, book_table, rate, votes, location, rest_type,
           cuisines, approx_cost_for_two, listed_in_type
    FROM listings GROUP BY ALL
),
parsed AS (SELECT *, {LENIENT_RATING} AS rating, {LENIENT_COST} AS cost FROM merged),
described AS (
    SELECT *, coalesce(rating, median(rating) OVER ()) AS rating_clean,
           coalesce(cost, median(cost) OVER ()) AS cost_clean,
           {is_yes("online_order")}::INT AS online_order_flag,
           {is_yes("book_table")}::INT AS book_table_flag
    FROM parsed
    QUALIFY location IS NOT NULL AND rest_type IS NOT NULL AND cuisines IS NOT NULL
),
categorised AS (
    SELECT *, {CUISINE_COUNT} AS cuisine_count,
           {strip_whitespace("split_part(rest_type, ',', 1)")} AS primary_format,
           CASE WHEN cost_clean <= 400 THEN 'Budget (Under Rs 400)'
                WHEN cost_clean <= 800 THEN 'Mid-Range (Rs 401 to 800)'
                ELSE 'Premium (Above Rs 800)' END AS price_tier,
           CASE WHEN rating_clean >= 4 THEN 'High Rated (4.0 to 5.0)'
                WHEN rating_clean >= 3.5 THEN 'Average (3.5 to 3.9)'
                ELSE 'Low Rated (Below 3.5)' END AS rating_tier,
           CASE WHEN cuisine_count <= 2 THEN 'Focused (1-2)'
                WHEN cuisine_count <= 4 THEN 'Standard (3-4)'
                ELSE 'Extensive (5+)' END AS menu_complexity,
           CASE WHEN online_order_flag + book_table_flag = 2 THEN 'Hybrid Full-Service'
                WHEN online_order_flag = 1 THEN 'Delivery-First'
                WHEN book_table_flag = 1 THEN 'Premium Dine-in'
                ELSE 'Traditional Offline' END AS business_model
    FROM described WHERE listed_in_type IS NOT NULL
)
"""


def _most_frequent(source_sql: str, column: str, count_alias: str, k: int) -> str:
    return f"""{_ANALYSIS_CTE}
    SELECT (row_number() OVER (ORDER BY count(*) DESC, {column}))::INT AS position, {column},
           count(*) AS {count_alias}
    FROM ({source_sql}) WHERE {column} IS NOT NULL GROUP BY {column} QUALIFY position <= {k}
    """


def _delivery_percent(digits: int) -> str:
    return rounded_ratio(
        "100 * sum(online_order_flag)", "count(*)", digits, to_even=True
    )


DEDUPE_AND_IMPUTE_LISTINGS = f"""{_ANALYSIS_CTE}
SELECT row_id, name, location, rest_type, cuisines, listed_in_type, votes, rating_clean, cost_clean,
       online_order_flag AS has_online_order, book_table_flag AS has_table_booking
FROM described
"""

CLEANING_HYGIENE_SUMMARY = f"""{_ANALYSIS_CTE},
sizes AS (
    SELECT (SELECT count(*) FROM listings) AS raw_rows, count(*) AS distinct_rows,
           median(rating) AS median_rating, median(cost) AS median_cost,
           (SELECT count(*) FROM described) AS final_rows
    FROM parsed
)
SELECT raw_rows, raw_rows - distinct_rows AS duplicates_removed, median_rating, median_cost,
       final_rows, 100 * final_rows / nullif(raw_rows, 0) AS retained_pct
FROM sizes
"""

LISTING_SEGMENT_FEATURES = f"""{_ANALYSIS_CTE}
SELECT row_id, rating_clean, cost_clean, price_tier, rating_tier, cuisine_count FROM categorised
"""

LISTING_OPERATING_FEATURES = f"""{_ANALYSIS_CTE}
SELECT row_id, business_model, cuisine_count, menu_complexity, primary_format FROM categorised
"""

DELIVERY_KPI_REPORT = f"""{_ANALYSIS_CTE}
SELECT online_order, count(name) AS restaurant_count, avg(cost_clean) AS avg_cost,
       median(cost_clean) AS median_cost, avg(rating_clean) AS avg_rating,
       coalesce(sum(votes), 0)::BIGINT AS total_votes
FROM described WHERE online_order IS NOT NULL GROUP BY ALL
"""

PRICE_SEGMENT_REPORT = f"""{_ANALYSIS_CTE}
SELECT price_tier, count(name) AS outlet_count, avg(rating_clean) AS avg_rating,
       avg(cost_clean) AS avg_cost, coalesce(sum(votes), 0)::BIGINT AS total_votes,
       {_delivery_percent(2)} AS online_delivery_pct
FROM categorised GROUP BY price_tier
"""

OPERATING_MODEL_REPORT = f"""{_ANALYSIS_CTE}
SELECT business_model, count(*) AS outlets, 100 * count(*) / sum(count(*)) OVER () AS share_pct,
       avg(cost_clean) AS avg_cost
FROM categorised GROUP BY business_model
"""

TOP_SUPPLY_LOCALITIES = _most_frequent(
    "FROM described", "location", "restaurant_count", 10
)

TOP_PRIMARY_FORMATS = _most_frequent("FROM categorised", "primary_format", "outlets", 7)

TOP_BRANDS_BY_OUTLETS = _most_frequent(
    "SELECT name AS brand FROM categorised", "brand", "outlets", 8
)

TOP_CUISINE_MENTIONS = _most_frequent(
    f"""
    SELECT {strip_whitespace("entry")} AS cuisine
    FROM (SELECT unnest(string_split(cuisines, ',')) AS entry FROM categorised)
    """,
    "cuisine",
    "mentions",
    10,
)

TOP_LOCALITY_ECONOMICS = f"""{_ANALYSIS_CTE}
SELECT location, count(name) AS density, avg(cost_clean) AS avg_cost,
       {_delivery_percent(1)} AS delivery_rate
FROM categorised GROUP BY location ORDER BY count(*) DESC, location LIMIT 10
"""

_EXACT_MEAN_RATING = rounded_ratio(
    "sum(round(rating_clean * 1e6)::HUGEINT)", "count(*) * 1000000", 2, to_even=True
)

SERVICE_TIER_RATING_PIVOT = f"""{_ANALYSIS_CTE}
SELECT listed_in_type, max(mean) FILTER (price_tier LIKE 'Budget%') AS budget,
       max(mean) FILTER (price_tier LIKE 'Mid%') AS mid_range,
       max(mean) FILTER (price_tier LIKE 'Premium%') AS premium
FROM (
    SELECT listed_in_type, price_tier, {_EXACT_MEAN_RATING} AS mean FROM categorised GROUP BY 1, 2
)
GROUP BY listed_in_type
"""

TIER_DELIVERY_COUNTS = f"""{_ANALYSIS_CTE}
SELECT price_tier, online_order, count(*) AS outlets
FROM categorised WHERE online_order IS NOT NULL GROUP BY ALL
"""

_CORRELATIONS = correlations(
    "categorised",
    [
        "rating_clean",
        "cost_clean",
        "votes",
        "online_order_flag",
        "book_table_flag",
        "cuisine_count",
    ],
)

LISTING_CORRELATION_MATRIX = f"""{_ANALYSIS_CTE}
SELECT feature_a, feature_b, round(correlation, 2) AS correlation FROM ({_CORRELATIONS})
"""

RATING_DENSITY_BY_DELIVERY = f"""{_ANALYSIS_CTE},
curves AS (
    SELECT online_order, stddev_samp(rating_clean) * pow(count(*), -0.2) AS h,
           min(rating_clean) - 3 * h AS low, max(rating_clean) + 3 * h AS high
    FROM described GROUP BY online_order HAVING count(DISTINCT rating_clean) > 1
),
places AS (
    SELECT online_order, h, point::INT AS point, low + (high - low) * point / 199 AS place
    FROM (SELECT *, unnest(range(200)) AS point FROM curves)
)
SELECT online_order, point, place AS rating,
       avg(exp(-pow((place - rating_clean) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM places JOIN described USING (online_order) GROUP BY online_order, point, place
"""

COST_SPREAD_BY_DELIVERY = _ANALYSIS_CTE + box_plot(
    "SELECT online_order, cost_clean AS value FROM described WHERE online_order IS NOT NULL",
    "online_order",
)

RATING_SPREAD_BY_SEGMENT = _ANALYSIS_CTE + box_plot(
    """
    SELECT 'service_type' AS dimension, listed_in_type AS segment, rating_clean AS value
    FROM categorised
    UNION ALL SELECT 'menu_complexity', menu_complexity, rating_clean FROM categorised
    """,
    "dimension, segment",
)
