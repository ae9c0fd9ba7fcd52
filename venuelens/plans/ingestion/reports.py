"""Data quality audits of CSV exports and the data loaded from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    count,
    count_if,
    lit,
    when,
)

from venuelens.functions.arithmetic import total
from venuelens.operators.reshaping import stack_columns
from venuelens.plans.business.reports import is_unrated_or_new
from venuelens.plans.ingestion.rules import RULES
from venuelens.sources.exports import is_record
from venuelens.sources.imported import ACCEPTED, REJECTED
from venuelens.sources.listings import LoadedListings
from venuelens.sources.schemas import LISTING_COLUMNS


def file_profile(lines_df: DataFrame) -> DataFrame:
    """Compute each export's row count, column count and column names from its lines."""
    return (
        lines_df.groupBy("file_id", "file_name", "headings")
        .agg(F.max("record_no").alias("row_count"))
        .select(
            "file_id",
            "file_name",
            "row_count",
            array_size("headings").alias("column_count"),
            col("headings").alias("column_names"),
        )
    )


def rule_violations(validated_df: DataFrame) -> DataFrame:
    """Count invalid records by export and rule, omitting rules with no violations."""
    counts_df = validated_df.groupBy("file_id").agg(
        count_if(is_record()).alias("file_records"),
        *(count_if(array_contains("reasons", rule)).alias(rule) for rule in RULES),
    )
    unpivot_expr = stack_columns({rule: rule for rule in RULES}, "rule", "bad_records")
    return counts_df.select("file_id", unpivot_expr, "file_records").filter(
        col("bad_records") > 0
    )


def locality_audit(listings_df: DataFrame) -> DataFrame:
    """Count total, unrated, online and bookable outlets and sum votes by locality, including null."""
    return listings_df.groupBy("location").agg(
        count("*").alias("total_outlets"),
        count_if(is_unrated_or_new()).alias("unrated_or_new"),
        count_if(col("online_order") == "Yes").alias("online_outlets"),
        count_if(col("book_table") == "Yes").alias("booking_outlets"),
        F.sum("votes").alias("total_votes"),
    )


def load_totals(validated_df: DataFrame) -> DataFrame:
    """Count loaded and rejected rows and sum the loaded votes for each export in an import."""
    is_loaded = col("outcome") == ACCEPTED
    return validated_df.groupBy("file_id").agg(
        count_if(is_loaded).alias("loaded_rows"),
        count_if(col("outcome") == REJECTED).alias("rejected_rows"),
        total(when(is_loaded, col("votes"))).alias("total_votes"),
    )


def null_audit(loaded: LoadedListings) -> DataFrame:
    """Return the loaded row count and null count for each listing column."""
    counts_df = loaded.frame.agg(
        count("*").alias("row_count"),
        *(count_if(col(name).isNull()).alias(name) for name in LISTING_COLUMNS),
    )
    unpivot_expr = stack_columns(
        {name: name for name in LISTING_COLUMNS}, "column_name", "null_count"
    )
    return counts_df.select("row_count", unpivot_expr).select(
        lit(loaded.origin).alias("source"), "column_name", "row_count", "null_count"
    )
