"""DuckDB reference queries that give the expected results for the cleaning audit tests."""

from venuelens.functions.duckdb_sql import (
    FIXED_POINT_COST,
    LENIENT_COST,
    LENIENT_RATING,
    PREFIX_RATING,
    STRICT_COST,
    STRICT_RATING,
    SUFFIX_RATING,
    number,
)

STRICT_CLEAN_CTE = f"""
WITH clean AS (
    SELECT *, {STRICT_RATING} AS clean_rate, {STRICT_COST} AS clean_cost
    FROM listings WHERE votes IS NOT NULL AND clean_rate IS NOT NULL AND clean_cost IS NOT NULL
)
"""

STRICT_CLEAN_RETENTION = f"""
SELECT CASE WHEN rate IS NULL OR rate = 'NEW' OR rate LIKE '%-%' THEN 'unrated'
            WHEN approx_cost_for_two IS NULL OR approx_cost_for_two LIKE '%-%' THEN 'no_cost'
            WHEN votes IS NULL THEN 'no_votes'
            WHEN {STRICT_RATING} + {STRICT_COST} IS NULL THEN 'unreadable'
            ELSE 'kept' END AS outcome,
       count(*) AS listing_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM listings GROUP BY outcome
"""

RATING_PARSE_AUDIT = f"""
SELECT *, {LENIENT_RATING} AS lenient, {STRICT_RATING} AS strict,
       {SUFFIX_RATING}::DOUBLE AS suffix_decimal, {PREFIX_RATING}::DOUBLE AS prefix_decimal,
       (lenient IS NOT DISTINCT FROM strict) AND (lenient IS NOT DISTINCT FROM suffix_decimal)
           AND (lenient IS NOT DISTINCT FROM prefix_decimal) AS agree
FROM (SELECT rate, count(*) AS listing_count FROM listings WHERE rate IS NOT NULL GROUP BY ALL)
"""

COST_PARSE_AUDIT = f"""
SELECT *, {LENIENT_COST} AS lenient, {STRICT_COST} AS strict,
       {FIXED_POINT_COST}::DOUBLE AS fixed_point, {number("approx_cost_for_two")} AS commas_kept,
       (lenient IS NOT DISTINCT FROM strict) AND (lenient IS NOT DISTINCT FROM fixed_point)
           AND (lenient IS NOT DISTINCT FROM commas_kept) AS agree
FROM (SELECT approx_cost_for_two, count(*) AS listing_count FROM listings GROUP BY ALL)
WHERE approx_cost_for_two IS NOT NULL
"""
