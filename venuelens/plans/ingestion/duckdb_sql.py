"""DuckDB reference queries used to test the CSV imports and audits."""

from venuelens.functions.duckdb_sql import (
    LENIENT_COST,
    LENIENT_RATING,
    strip_whitespace,
)
from venuelens.plans.dashboard.duckdb_sql import FILLED_STRING_COLUMNS, PRICE_TIER
from venuelens.sources.schemas import EXPORT_HEADERS, LISTING_COLUMNS, NULL_TOKENS

_LINES_CTE = r"""
WITH lines AS (
    SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS record_no
    FROM (
        SELECT file_id, regexp_extract_all(csv_text, '("[^"]*"|[^"\r\n])+') AS records
        FROM listing_files
    )
),
cut AS (
    SELECT *, [
        if(field LIKE '"%', replace(substring(field, 2, length(field) - 2), '""', '"'), field)
        FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1)
    ] AS fields
    FROM lines
)
"""

_EXTRACTED_COLUMNS = ", ".join(
    f"cut.fields[list_position(header.fields, '{EXPORT_HEADERS.get(name, name)}')] AS {name}"
    for name in LISTING_COLUMNS
)
_NULL_NORMALISED_COLUMNS = ", ".join(
    f"if({name} IN {NULL_TOKENS}, NULL, {name}) AS {name}" for name in LISTING_COLUMNS
)

CHECKED_RECORDS = f"""{_LINES_CTE},
records AS (
    SELECT * REPLACE ({_NULL_NORMALISED_COLUMNS})
    FROM (
        SELECT file_id, cut.record_no, cut.record, len(cut.fields) > len(header.fields) AS surplus,
               {_EXTRACTED_COLUMNS}
        FROM cut JOIN cut header USING (file_id) WHERE header.record_no = 0 AND cut.record_no > 0
    )
),
checked AS (
    SELECT *, TRY_CAST(regexp_extract({strip_whitespace("votes")}, '^[+-]?[0-9]+$') AS INT) AS int_votes,
           if(surplus, ['extra_fields'], [
               rule FOR rule IN [
                   if(length(online_order) > 10, 'online_order_length', NULL),
                   if(length(book_table) > 10, 'book_table_length', NULL),
                   if(length(rate) > 20, 'rate_length', NULL),
                   if(length(approx_cost_for_two) > 50, 'cost_length', NULL),
                   if(votes IS NOT NULL AND int_votes IS NULL, 'votes_type', NULL)
               ] IF rule IS NOT NULL
           ]) AS reasons
    FROM records
)
"""

IMPORT_LISTINGS_FULL_REFRESH = f"""{CHECKED_RECORDS}
SELECT file_id, {", ".join(LISTING_COLUMNS)}
FROM (SELECT * REPLACE (int_votes AS votes) FROM checked WHERE len(reasons) = 0)
"""

IMPORT_AND_QUERY_NAMED_TABLE = f"""
SELECT location, count(*) AS total_outlets,
       count(*) FILTER (rate IS NULL OR rate LIKE '%NEW%' OR rate LIKE '%-%') AS unrated_or_new,
       count(*) FILTER (online_order = 'Yes') AS online_outlets,
       count(*) FILTER (book_table = 'Yes') AS booking_outlets,
       sum(votes)::BIGINT AS total_votes
FROM ({IMPORT_LISTINGS_FULL_REFRESH}) GROUP BY location
"""

IMPORT_QUARANTINED_RECORDS = f"""{CHECKED_RECORDS}
SELECT file_id, record_no, reasons, record FROM checked WHERE len(reasons) > 0
"""

IMPORT_RULE_VIOLATIONS = f"""{CHECKED_RECORDS}
SELECT file_id, rule, count(*) AS bad_records, file_records
FROM (
    SELECT file_id, unnest(reasons) AS rule, count(*) OVER (PARTITION BY file_id) AS file_records
    FROM checked
)
GROUP BY ALL
"""

CSV_FILE_PROFILE = f"""{_LINES_CTE}
SELECT files.file_id, file_name,
       (SELECT count(*) FROM lines WHERE file_id = files.file_id AND record_no > 0) AS row_count,
       coalesce(len(fields), 0)::INT AS column_count, coalesce(fields, []) AS column_names
FROM listing_files files LEFT JOIN cut ON cut.file_id = files.file_id AND record_no = 0
"""

LOAD_LISTINGS_WITH_FALLBACK = CHECKED_RECORDS + " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count
    FROM {relation}
    """
    for source, relation in (
        ("table", "listings"),
        ("files", "records WHERE NOT surplus"),
    )
    for name in LISTING_COLUMNS
)

CLEAN_FILES_WITH_MISSING_COLUMNS = f"""{CHECKED_RECORDS},
priced AS (
    SELECT *, regexp_extract({strip_whitespace("votes")}, '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS whole_votes,
           coalesce({LENIENT_COST}, median({LENIENT_COST}) OVER (PARTITION BY file_id), 400) AS cost
    FROM records WHERE NOT surplus AND name IS NOT NULL AND location IS NOT NULL
)
SELECT file_id, {FILLED_STRING_COLUMNS}, coalesce(TRY_CAST(whole_votes AS BIGINT), 0) AS votes,
       {LENIENT_RATING} AS clean_rate, cost AS clean_cost, {PRICE_TIER} AS price_tier,
       (dish_liked IS NOT NULL)::INT AS has_dish_liked
FROM priced
"""
