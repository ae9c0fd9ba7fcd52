"""DuckDB reference queries used to test each dashboard table, view and measure."""

from venuelens.functions.duckdb_sql import (
    CUISINE_COUNT,
    LENIENT_COST,
    LENIENT_RATING,
    box_plot,
    histogram,
    is_yes,
    strip_whitespace,
)

FILLED_STRING_COLUMNS = """
name, location, coalesce(online_order, 'No') AS online_order,
coalesce(book_table, 'No') AS book_table, coalesce(rest_type, 'Quick Bites') AS rest_type,
coalesce(listed_in_type, 'Delivery') AS listed_in_type,
coalesce(cuisines, 'North Indian') AS cuisines
"""

PRICE_TIER = """
CASE WHEN cost <= 400 THEN 'Budget Friendly' WHEN cost <= 800 THEN 'Mid-Range' ELSE 'Premium' END
"""

_CLEAN_CTE = f"""
WITH named AS (
    SELECT row_id, {FILLED_STRING_COLUMNS}, coalesce(votes, 0) AS votes, {LENIENT_RATING} AS rating,
           {LENIENT_COST} AS own_cost, (dish_liked IS NOT NULL)::INT AS has_dish_liked
    FROM listings WHERE name IS NOT NULL AND location IS NOT NULL
),
measured AS (
    SELECT *, coalesce(own_cost, median(own_cost) OVER (), 400) AS cost,
           coalesce(favg(rating) OVER (), 3.5) AS c, quantile_cont(votes::DOUBLE, 0.6) OVER () AS m
    FROM named
),
clean AS (
    SELECT *, {PRICE_TIER} AS price_tier,
           coalesce((votes * rating + m * c) / nullif(votes + m, 0), c) AS weighted_score
    FROM measured
),
shown AS (FROM clean WHERE rating >= 1)
"""

_FILTERED_CTE = f"""{_CLEAN_CTE},
kept AS (
    SELECT f.filter_id, f.page_no, clean.*
    FROM dashboard_filters f JOIN clean
      ON rating >= f.min_rating
     AND (len(f.locations) = 0 OR list_contains(f.locations, location))
     AND (len(f.price_tiers) = 0 OR list_contains(f.price_tiers, price_tier))
     AND f.online_order IN ('All', clean.online_order) AND f.book_table IN ('All', clean.book_table)
)
"""

_MEASURES = f"""
count(*) AS total_restaurants, avg(cost) AS average_cost,
coalesce(sum(votes), 0)::BIGINT AS total_votes, avg(rating) AS mean_rating,
coalesce(100 * avg({is_yes("online_order")}::INT), 0) AS delivery_pct,
coalesce(100 * avg({is_yes("book_table")}::INT), 0) AS reservation_pct,
count(*) FILTER (votes >= 500) AS high_traction_venues
"""

_CUISINE = strip_whitespace("unnest(string_split(cuisines, ', '))")

PUBLISH_CLEAN_LISTINGS = f"""{_CLEAN_CTE}
SELECT row_id, name, location, online_order, book_table, rest_type, listed_in_type, cuisines, votes,
       rating AS clean_rate, cost AS clean_cost, price_tier, weighted_score,
       {CUISINE_COUNT} AS cuisine_count, has_dish_liked,
       cost / (cuisine_count + 1) AS cost_per_cuisine
FROM clean
"""

EXPORT_FILTERED_LISTINGS = f"""{_FILTERED_CTE}
SELECT filter_id, name AS restaurant, location AS locality, rating, votes, cost, cuisines,
       online_order AS delivery, book_table AS booking
FROM kept
"""

BI_HEADLINE_MEASURES = f"{_CLEAN_CTE} SELECT {_MEASURES} FROM clean"

BI_MEASURES_BY_SLICE = _CLEAN_CTE + " UNION ALL ".join(
    f"SELECT '{name}' AS dimension, {name} AS member, {_MEASURES} FROM clean GROUP BY {name}"
    for name in ("location", "price_tier", "rest_type", "listed_in_type")
)

DASHBOARD_FILTER_OPTIONS = f"""{_CLEAN_CTE},
choices(control, choice) AS (
    SELECT 'filter_location', location FROM named WHERE location <> 'Unknown'
    UNION SELECT 'plan_location', location FROM named
    UNION SELECT 'plan_rest_type', rest_type FROM named
    UNION SELECT 'plan_service', listed_in_type FROM named
    UNION SELECT 'compare_name', name FROM shown
)
SELECT *, row_number() OVER (PARTITION BY control ORDER BY choice) AS position FROM choices
"""

DASHBOARD_EXECUTIVE_KPIS = f"""{_FILTERED_CTE}
SELECT filter_id, count(row_id) AS venues, avg(rating) AS mean_rating, avg(cost) AS mean_cost,
       coalesce(sum(votes), 0)::BIGINT AS total_votes,
       coalesce(100 * avg((kept.online_order = 'Yes')::INT), 0) AS delivery_pct
FROM dashboard_filters LEFT JOIN kept USING (filter_id) GROUP BY filter_id
"""

DASHBOARD_LEADING_LOCALITIES = f"""{_FILTERED_CTE},
figures(filter_id, measure, location, value) AS (
    SELECT filter_id, 'venues', location, count(*)::DOUBLE FROM kept GROUP BY ALL
    UNION ALL SELECT filter_id, 'votes', location, sum(votes) FROM kept GROUP BY ALL
    UNION ALL SELECT filter_id, 'mean_cost', location, avg(cost) FROM kept GROUP BY ALL
    UNION ALL SELECT filter_id, unnest(['votes', 'mean_cost']), 'N/A', NULL
              FROM dashboard_filters ANTI JOIN kept USING (filter_id)
)
SELECT filter_id, measure, (row_number() OVER best)::INT AS position, location, value
FROM figures WINDOW best AS (PARTITION BY filter_id, measure ORDER BY value DESC, location)
QUALIFY position <= if(measure = 'venues', 10, 1)
"""

DASHBOARD_RATING_HISTOGRAM = f"""{_CLEAN_CTE}
SELECT bin, bin_low, bin_high, size AS venues
FROM ({histogram("SELECT 0 AS series, rating AS value FROM shown", 20)})
"""

DASHBOARD_RATING_HISTOGRAM_BY_FILTER = f"""{_FILTERED_CTE}
SELECT series AS filter_id, bin, bin_low, bin_high, size AS venues
FROM ({histogram("SELECT filter_id AS series, rating AS value FROM kept", 20)})
"""

DASHBOARD_LOCALITY_HUBS = f"""{_FILTERED_CTE}
SELECT filter_id, location,
       (row_number() OVER (PARTITION BY filter_id ORDER BY count(*) DESC, location))::INT
           AS position,
       count(*) AS total_venues, avg(rating) AS avg_rating, avg(cost) AS avg_cost,
       sum(votes)::BIGINT AS total_votes
FROM kept GROUP BY filter_id, location HAVING count(*) >= 5
"""

DASHBOARD_CUISINE_SUPPLY = f"""{_FILTERED_CTE}
SELECT filter_id,
       (row_number() OVER (PARTITION BY filter_id ORDER BY count(*) DESC, cuisine))::INT
           AS position,
       cuisine, count(*) AS venues
FROM (SELECT filter_id, {_CUISINE} AS cuisine FROM kept)
WHERE cuisine <> '' GROUP BY filter_id, cuisine QUALIFY position <= 15
"""

DASHBOARD_RELIABILITY_POINTS = f"""{_FILTERED_CTE}
SELECT filter_id, row_id, name, rating, votes
FROM kept QUALIFY row_number() OVER (PARTITION BY filter_id ORDER BY row_id) <= 800
"""

DASHBOARD_BOOKING_RATING_SPREAD = _FILTERED_CTE + box_plot(
    "SELECT filter_id, book_table, rating AS value FROM kept", "filter_id, book_table"
)

DASHBOARD_PRICING_SEGMENTS = f"""{_FILTERED_CTE}
SELECT filter_id, price_tier, count(*) AS venues,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY filter_id) AS share_pct,
       avg(cost) AS mean_cost, avg(rating) AS mean_rating
FROM kept GROUP BY filter_id, price_tier
"""

DASHBOARD_BAYESIAN_RANKING = f"""{_CLEAN_CTE}
SELECT (row_number() OVER (ORDER BY weighted_score DESC, row_id))::INT AS position,
       name, location, rating, votes, weighted_score, cost, cuisines
FROM shown QUALIFY position <= 30
"""

DASHBOARD_BAYESIAN_RANKING_BY_FILTER = f"""{_FILTERED_CTE}
SELECT filter_id, (row_number() OVER best)::INT AS position,
       name, location, rating, votes, weighted_score, cost, cuisines
FROM kept WINDOW best AS (PARTITION BY filter_id ORDER BY weighted_score DESC, row_id)
QUALIFY position <= 30
"""

DASHBOARD_EXPLORER_PAGE = f"""{_FILTERED_CTE}
SELECT filter_id, row_number() OVER best AS position, row_id, name, location, rating, votes, cost
FROM kept WINDOW best AS (PARTITION BY filter_id ORDER BY rating DESC, votes DESC, row_id)
QUALIFY (position - 1) // 15 + 1 = page_no
"""

DASHBOARD_EXPLORER_PREVIEW = f"""{_FILTERED_CTE}
SELECT filter_id, row_id, name AS restaurant, location AS locality, rating, votes, cost, cuisines,
       online_order AS delivery, book_table AS booking
FROM kept QUALIFY row_number() OVER (PARTITION BY filter_id ORDER BY row_id) <= 200
"""

COMPARE_OUTLETS = f"""{_CLEAN_CTE},
outlets AS (FROM shown QUALIFY row_number() OVER (PARTITION BY name ORDER BY row_id) = 1),
asked AS (SELECT DISTINCT request_id, unnest(outlet_names) AS name FROM comparison_requests)
SELECT request_id, name, location, rating, votes, cost, cuisines, online_order, book_table
FROM asked JOIN outlets USING (name)
QUALIFY count(*) OVER (PARTITION BY request_id) BETWEEN 2 AND 4
"""

COMPARE_OUTLETS_WITHIN_FILTERS = f"""{_FILTERED_CTE},
firsts AS (FROM kept QUALIFY row_number() OVER (PARTITION BY filter_id, name ORDER BY row_id) = 1),
outlets AS (
    SELECT *, row_number() OVER (PARTITION BY filter_id ORDER BY name) AS choice_position
    FROM firsts
),
asked AS (SELECT DISTINCT request_id, unnest(outlet_names) AS name FROM comparison_requests)
SELECT filter_id, request_id, name, choice_position, location, rating, votes, cost, cuisines,
       online_order, book_table
FROM asked JOIN outlets USING (name)
QUALIFY count(*) OVER (PARTITION BY filter_id, request_id) BETWEEN 2 AND 4
"""

_SEARCHES = " UNION ALL ".join(
    f"""
    SELECT filter_id, '{request}' AS request,
           row_number() OVER (PARTITION BY filter_id ORDER BY {order_by}, row_id) AS position,
           count(*) OVER (PARTITION BY filter_id) AS total_matches, row_id, name AS restaurant,
           location AS locality, rating, votes, cost, cuisines, online_order AS delivery,
           book_table AS booking
    FROM kept WHERE {condition} QUALIFY (position - 1) // 15 + 1 = page_no
    """
    for request, condition, order_by in (
        ("directory", "true", "name, location DESC"),
        (
            "indian",
            "contains(lower(cuisines), 'indian') AND votes >= 20",
            "cost, rating DESC",
        ),
        (
            "cafes",
            "contains(lower(name), 'café')",
            "book_table DESC, online_order, votes DESC",
        ),
    )
)

EXPLORER_SEARCH_AND_SORT = _FILTERED_CTE + _SEARCHES

LOCALITY_BAYESIAN_LEADERS = f"""{_CLEAN_CTE}
SELECT location, (row_number() OVER best)::INT AS position, row_id, name, rating, votes,
       weighted_score
FROM shown WINDOW best AS (PARTITION BY location ORDER BY weighted_score DESC, row_id)
QUALIFY position <= 3
"""

LOCALITY_CUISINE_SATURATION = f"""{_CLEAN_CTE},
offers AS (
    SELECT DISTINCT row_id, location, rating, cost, votes, market, {_CUISINE} AS cuisine
    FROM (SELECT *, count(*) OVER (PARTITION BY location) AS market FROM shown)
)
SELECT location, cuisine, count(*) AS venues, 100 * count(*) / max(market) AS share_pct,
       avg(rating) AS avg_rating, avg(cost) AS avg_cost, sum(votes)::BIGINT AS total_votes
FROM offers WHERE cuisine <> '' GROUP BY location, cuisine
"""
