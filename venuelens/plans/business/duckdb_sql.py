"""DuckDB reference queries that define each business report's expected results for the tests."""

from venuelens.functions.duckdb_sql import (
    FIXED_POINT_COST,
    PREFIX_RATING,
    SUFFIX_RATING,
    rounded_ratio,
)

_HAS_RATE = "rate NOT LIKE '%NEW%' AND rate NOT LIKE '%-%'"
_PRICED = f"(SELECT *, {FIXED_POINT_COST} AS cost FROM listings WHERE cost IS NOT NULL)"
_RATED = f"""
(SELECT *, {PREFIX_RATING} AS rating FROM listings WHERE {_HAS_RATE} AND rating IS NOT NULL)
"""
_MEAN_COST = rounded_ratio("sum(cost) * 100", "count(*) * 100", 2)
_MEAN_RATING = rounded_ratio("sum(rating) * 100", "count(*) * 100", 2)
_SHARE = rounded_ratio("100 * count(*)", "(SELECT count(*) FROM listings)", 2)


def _top_k_sql(rows: str, order_by: str, k: int, columns: str = "*") -> str:
    return f"""
    SELECT (row_number() OVER (ORDER BY {order_by}))::INT AS position, {columns}
    FROM ({rows}) QUALIFY position <= {k}
    """


LISTING_VOLUME_AUDIT = """
SELECT count(*) AS total_raw_records,
       count(*) FILTER (rate IS NULL OR rate LIKE '%NEW%' OR rate LIKE '%-%')
           AS unrated_or_new_outlets
FROM listings
"""

ONLINE_ORDER_SHARE = f"""
SELECT online_order, count(*) AS outlet_count, {_SHARE} AS percentage_share
FROM listings GROUP BY online_order
"""

TABLE_BOOKING_SHARE = f"""
SELECT book_table, count(*) AS outlet_count, {_SHARE} AS percentage_share
FROM listings GROUP BY book_table
"""

OUTLETS_PER_LOCALITY = """
SELECT location, count(*) AS total_outlets FROM listings WHERE location IS NOT NULL GROUP BY ALL
"""

COST_BY_RESTAURANT_TYPE = f"""
SELECT rest_type, count(*) AS outlet_count, {_MEAN_COST} AS avg_cost_for_two
FROM {_PRICED} GROUP BY rest_type HAVING count(*) > 50
"""

PRICING_TIER_RATINGS = f"""
SELECT CASE WHEN cost < 400 THEN 'Budget Tier (< 400)'
            WHEN cost <= 800 THEN 'Mid Tier (400-800)'
            ELSE 'Premium Tier (> 800)' END AS pricing_tier,
       count(*) AS total_outlets, {_MEAN_RATING} AS avg_segment_rating
FROM (SELECT cost, {SUFFIX_RATING} AS rating FROM {_PRICED} WHERE {_HAS_RATE})
WHERE rating IS NOT NULL GROUP BY 1
"""

COST_BY_ONLINE_ORDER = f"""
SELECT online_order, {_MEAN_COST} AS avg_meal_cost FROM {_PRICED} GROUP BY online_order
"""

COSTLIEST_LOCALITIES = _top_k_sql(
    f"SELECT location, {_MEAN_COST} AS avg_cost FROM {_PRICED} GROUP BY location",
    "avg_cost DESC, location NULLS LAST",
    10,
)

COST_BY_SERVICE_TYPE = f"""
SELECT listed_in_type AS service_category, count(*) AS total_listings, {_MEAN_COST} AS avg_cost
FROM {_PRICED} GROUP BY listed_in_type
"""

MOST_VOTED_LISTINGS = _top_k_sql(
    "FROM listings WHERE votes IS NOT NULL AND NOT contains(rate, 'NEW')",
    "votes DESC, row_id",
    10,
    "name, location, votes, rate, approx_cost_for_two",
)

MARKET_LEADERS = f"""
SELECT row_id, name, location, rate, votes, cuisines
FROM listings WHERE votes > 500 AND NOT contains(rate, 'NEW') AND {PREFIX_RATING} >= 4.5
"""

MOST_ENGAGED_LOCALITIES = _top_k_sql(
    """
    SELECT location, sum(votes)::BIGINT AS total_locality_votes, count(name) AS total_restaurants
    FROM listings WHERE votes IS NOT NULL GROUP BY ALL
    """,
    "total_locality_votes DESC, location NULLS LAST",
    10,
)

TOP_RATED_CUISINE_LISTS = _top_k_sql(
    f"""
    SELECT cuisines, count(*) AS restaurant_count, {_MEAN_RATING} AS avg_cuisine_rating
    FROM {_RATED} GROUP BY cuisines HAVING count(cuisines) > 30
    """,
    "avg_cuisine_rating DESC, cuisines",
    10,
)

BOOKING_RATING_IMPACT = f"""
SELECT book_table, {_MEAN_RATING} AS avg_rating, sum(votes)::BIGINT AS total_votes_received
FROM {_RATED} WHERE votes IS NOT NULL GROUP BY book_table
"""

CHURN_RISK_LISTINGS = _top_k_sql(
    f"FROM {_RATED} WHERE rating < 3.5",
    "rating, row_id",
    15,
    "name, location, rating::DOUBLE AS clean_rating, cuisines",
)

TOP_VOTED_PER_LOCALITY = f"""
SELECT location, (row_number() OVER best)::INT AS vote_rank, name, votes AS total_votes, rate
FROM listings WHERE votes IS NOT NULL AND location IS NOT NULL AND {_HAS_RATE}
WINDOW best AS (PARTITION BY location ORDER BY votes DESC, row_id) QUALIFY vote_rank <= 3
"""

LOCALITY_RUNNING_VOTES = """
WITH totals AS (
    SELECT location, sum(votes)::BIGINT AS locality_votes
    FROM listings WHERE votes IS NOT NULL AND location IS NOT NULL GROUP BY ALL
)
SELECT own.location, own.locality_votes, sum(ahead.locality_votes)::BIGINT AS running_total_votes
FROM totals own JOIN totals ahead ON ahead.locality_votes >= own.locality_votes GROUP BY ALL
"""

CHAIN_DOMINANCE = _top_k_sql(
    f"""
    SELECT name AS brand_name, count(*) AS total_outlets, {_MEAN_RATING} AS avg_brand_rating,
           sum(votes)::BIGINT AS cumulative_brand_votes
    FROM {_RATED} WHERE votes IS NOT NULL GROUP BY name HAVING total_outlets > 5
    """,
    "total_outlets DESC, brand_name NULLS LAST",
    10,
)

SERVICE_EXECUTIVE_SUMMARY = f"""
SELECT listed_in_type AS service_type, online_order, book_table, count(*) AS total_outlets,
       {_MEAN_COST} AS average_cost, {_MEAN_RATING} AS average_rating
FROM (SELECT *, {FIXED_POINT_COST} AS cost FROM {_RATED})
WHERE cost IS NOT NULL AND NOT contains(approx_cost_for_two, '-') GROUP BY 1, 2, 3
"""

_CATALOGUE = {
    "listing_volume_audit": LISTING_VOLUME_AUDIT,
    "online_order_share": ONLINE_ORDER_SHARE,
    "table_booking_share": TABLE_BOOKING_SHARE,
    "outlets_per_locality": OUTLETS_PER_LOCALITY,
    "cost_by_restaurant_type": COST_BY_RESTAURANT_TYPE,
    "pricing_tier_ratings": PRICING_TIER_RATINGS,
    "cost_by_online_order": COST_BY_ONLINE_ORDER,
    "costliest_localities": COSTLIEST_LOCALITIES,
    "cost_by_service_type": COST_BY_SERVICE_TYPE,
    "most_voted_listings": MOST_VOTED_LISTINGS,
    "market_leaders": MARKET_LEADERS,
    "most_engaged_localities": MOST_ENGAGED_LOCALITIES,
    "top_rated_cuisine_lists": TOP_RATED_CUISINE_LISTS,
    "booking_rating_impact": BOOKING_RATING_IMPACT,
    "churn_risk_listings": CHURN_RISK_LISTINGS,
    "top_voted_per_locality": TOP_VOTED_PER_LOCALITY,
    "locality_running_votes": LOCALITY_RUNNING_VOTES,
    "chain_dominance": CHAIN_DOMINANCE,
    "service_executive_summary": SERVICE_EXECUTIVE_SUMMARY,
}

SQL_REPORT_PACK = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({sql})"
    for name, sql in _CATALOGUE.items()
)
