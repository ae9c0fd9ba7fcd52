"""Input table schemas, and the headers and null tokens used in CSV exports."""

# Listing columns and their types, in table order.
LISTING_TYPES = {
    "url": "string",
    "address": "string",
    "name": "string",
    "online_order": "string",
    "book_table": "string",
    "rate": "string",
    "votes": "int",
    "phone": "string",
    "location": "string",
    "rest_type": "string",
    "dish_liked": "string",
    "cuisines": "string",
    "approx_cost_for_two": "string",
    "reviews_list": "string",
    "menu_item": "string",
    "listed_in_type": "string",
    "listed_in_city": "string",
}
LISTING_COLUMNS = tuple(LISTING_TYPES)
LISTING_FIELDS = ", ".join(f"{name} {dtype}" for name, dtype in LISTING_TYPES.items())

# The short columns that describe an outlet; the rest are addresses and long free text.
DESCRIPTIVE_COLUMNS = (
    "name",
    "online_order",
    "book_table",
    "rate",
    "votes",
    "location",
    "rest_type",
    "cuisines",
    "approx_cost_for_two",
    "listed_in_type",
)

# Maps table column names to CSV export headers, where the two differ.
EXPORT_HEADERS = {
    "approx_cost_for_two": "approx_cost(for two people)",
    "listed_in_type": "listed_in(type)",
    "listed_in_city": "listed_in(city)",
}

# Field values that are treated as null in a CSV export.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

TABLE_SCHEMAS = {
    "listings": f"row_id bigint, {LISTING_FIELDS}",
    "listing_files": (
        "file_id bigint, file_name string, exported_at timestamp, landed_at timestamp, "
        "csv_text string"
    ),
    "dashboard_filters": (
        "filter_id bigint, locations array<string>, price_tiers array<string>, "
        "online_order string, book_table string, min_rating double, page_no int"
    ),
    "comparison_requests": "request_id bigint, outlet_names array<string>",
    "venue_plans": (
        "plan_id bigint, submitted_at timestamp, online_order string, book_table string, "
        "location string, rest_type string, listed_in_type string, cost_for_two int, "
        "rating double, cuisine_count int, has_dish_liked int"
    ),
    "candidates": "candidate_id bigint, age double, assessment_score double, category string",
    "student_profiles": "student_id bigint, student_name string, active boolean, scores array<int>",
    "sales_records": (
        "record_id bigint, region string, product_category string, units_sold int, "
        "unit_price double"
    ),
}
