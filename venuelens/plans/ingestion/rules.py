"""Type, length and field count validation rules for records loaded into the listings table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    col,
    length,
    lit,
    when,
)

from venuelens.functions.text import parse_integer
from venuelens.sources.exports import is_record, with_listing_fields
from venuelens.sources.imported import ACCEPTED, RECEIVED, REJECTED
from venuelens.sources.schemas import LISTING_COLUMNS, LISTING_TYPES

# Rule name -> (column, maximum length in characters allowed by the table).
LENGTH_RULES = {
    "online_order_length": ("online_order", 10),
    "book_table_length": ("book_table", 10),
    "rate_length": ("rate", 20),
    "cost_length": ("approx_cost_for_two", 50),
}
RULES = ("extra_fields", *LENGTH_RULES, "votes_type")


def listing_columns_ddl() -> str:
    """Return the column DDL for the listings catalog table, including length limits."""
    varchar_types = {
        column: f"varchar({limit})" for column, limit in LENGTH_RULES.values()
    }
    column_defs = (
        f"{name} {varchar_types.get(name, LISTING_TYPES[name])}"
        for name in LISTING_COLUMNS
    )
    return ", ".join(["file_id bigint", "record_no bigint", *column_defs])


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Validate export lines and return import rows (see `sources.imported`). Supports streaming.

    Every record gets the typed listing columns. Rejected records also retain their raw text.
    """
    outcome = (
        when(~is_record(), RECEIVED)
        .when(array_size("reasons") > 0, REJECTED)
        .otherwise(ACCEPTED)
    )
    raw_record = when(col("outcome") == REJECTED, col("record")).alias("record")
    return (
        with_listing_fields(lines_df)
        .withColumn("typed_votes", parse_integer("votes"))
        .withColumn("reasons", _violated_rules())
        .withColumns({"outcome": outcome, "votes": col("typed_votes")})
        .select(
            "file_id", "record_no", *LISTING_COLUMNS, "reasons", raw_record, "outcome"
        )
    )


def _violated_rules() -> Column:
    rules = {
        rule: length(column) > limit for rule, (column, limit) in LENGTH_RULES.items()
    }
    rules["votes_type"] = col("votes").isNotNull() & col("typed_votes").isNull()
    violations = array(
        *(when(is_violated, rule).otherwise("") for rule, is_violated in rules.items())
    )
    # Extra fields make the field-to-column mapping ambiguous, so report only that violation.
    return when(col("has_extra_fields"), lit(["extra_fields"])).otherwise(
        array_remove(violations, "")
    )
