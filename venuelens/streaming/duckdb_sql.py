"""DuckDB reference queries that compute each streaming job's expected output for the tests."""

from venuelens.functions.duckdb_sql import LENIENT_RATING
from venuelens.plans.ingestion.duckdb_sql import CHECKED_RECORDS

STREAM_IMPORT_LISTINGS = f"""{CHECKED_RECORDS}
SELECT file_id, count(*) FILTER (len(reasons) = 0) AS loaded_rows,
       count(*) FILTER (len(reasons) > 0) AS rejected_rows,
       coalesce(sum(int_votes) FILTER (len(reasons) = 0), 0)::BIGINT AS total_votes
FROM listing_files LEFT JOIN checked USING (file_id) GROUP BY file_id
"""

STREAM_DISTINCT_LISTINGS = """
SELECT DISTINCT name, online_order, book_table, rate, votes, location, rest_type, cuisines,
       approx_cost_for_two, listed_in_type
FROM listings
"""

STREAM_LOCALITY_TOTALS = f"""
SELECT location, count(*) AS total_outlets, coalesce(sum(votes), 0)::BIGINT AS total_votes,
       count({LENIENT_RATING}) AS rated_outlets, avg({LENIENT_RATING}) AS avg_rating
FROM listings WHERE location IS NOT NULL GROUP BY location
"""
