"""DuckDB reference queries that tests use to verify the vote models' feature tables."""

from venuelens.functions.duckdb_sql import (
    CUISINE_COUNT,
    LENIENT_RATING,
    correlations,
    number,
    strip_whitespace,
)
from venuelens.plans.quality.duckdb_sql import STRICT_CLEAN_CTE

_CATEGORIES = ["online_order", "book_table", "location", "rest_type", "listed_in_type"]
_NUMERIC_FEATURES = ["clean_cost", "clean_rate", "cuisine_count", "cost_per_cuisine"]

_FRAME_CTE = f"""{STRICT_CLEAN_CTE},
frame AS (
    SELECT row_id, {", ".join(_CATEGORIES)}, clean_cost, clean_rate,
           {CUISINE_COUNT} AS cuisine_count, (dish_liked IS NOT NULL)::INT AS has_dish_liked,
           clean_cost / (cuisine_count + 1) AS cost_per_cuisine, ln(1 + votes::DOUBLE) AS label,
           votes
    FROM clean WHERE votes >= 0 AND {" || ".join(_CATEGORIES)} IS NOT NULL
)
"""

TRAINING_FEATURE_TABLE = f"""
SELECT row_id,
       {strip_whitespace("coalesce(online_order, 'No')")} AS online_order,
       {strip_whitespace("coalesce(book_table, 'No')")} AS book_table,
       {strip_whitespace("coalesce(location, 'Other')")} AS location,
       {strip_whitespace("coalesce(rest_type, 'Other')")} AS rest_type,
       {strip_whitespace("coalesce(listed_in_type, 'Other')")} AS listed_in_type,
       coalesce(cost, median(cost) OVER ()) AS clean_cost,
       coalesce(rating, median(rating) OVER ()) AS clean_rate,
       len([1 FOR entry IN entries IF {strip_whitespace("entry")} <> ''])::INT AS cuisine_count,
       (dish_liked IS NOT NULL)::INT AS has_dish_liked,
       clean_cost / (cuisine_count + 1) AS cost_per_cuisine, ln(1 + votes::DOUBLE) AS label
FROM (
    SELECT *, {number("approx_cost_for_two")} AS cost, {LENIENT_RATING} AS rating,
           string_split(coalesce(cuisines, ''), ',') AS entries
    FROM listings WHERE votes >= 0
)
"""

BENCHMARK_MODEL_FRAME = f"{_FRAME_CTE} SELECT * EXCLUDE (votes) FROM frame"

MODEL_FEATURE_CORRELATIONS = _FRAME_CTE + correlations(
    "frame", [*_NUMERIC_FEATURES, "votes"]
)

_STANDARDISED = ", ".join(f"""
    ({name} - (SELECT avg({name}) FROM training))
        / (SELECT if(min({name}) < max({name}), stddev_pop({name}), 1) FROM training) AS z_{name}
    """ for name in _NUMERIC_FEATURES)
_INDICATORS = " || ".join(
    f"if({name} IN (SELECT {name} FROM training), ['{name}_' || {name}], [])"
    for name in _CATEGORIES
)

ENCODE_MODEL_FEATURES = f"""{_FRAME_CTE},
training AS (FROM frame WHERE row_id % 5 <> 0)
SELECT row_id, row_id % 5 = 0 AS is_holdout, {_STANDARDISED}, {_INDICATORS} AS indicators FROM frame
"""
