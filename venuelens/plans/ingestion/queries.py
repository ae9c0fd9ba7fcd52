"""Import and audit queries over the landed exports in a data directory."""

import zlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from venuelens.operators.reshaping import union_all
from venuelens.plans.ingestion import cleaning, jobs, reports
from venuelens.plans.ingestion.rules import validate_lines
from venuelens.sources.exports import read_export_lines
from venuelens.sources.listings import ListingSource
from venuelens.sources.tables import table_path
from venuelens.sources.workspace import new_scratch_path


def import_listings_full_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the strictly typed listings table from all exports and read it back."""
    return _full_refresh(spark, sf_dir)["listings"].drop("record_no")


def import_quarantined_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the listings table and return the quarantined records with rejection reasons."""
    return _full_refresh(spark, sf_dir)["quarantine"]


def import_and_query_named_table(
    spark: SparkSession, sf_dir: str, name: str | None = None
) -> DataFrame:
    """Import all exports twice into a catalog table, run its reports and return the locality audit.

    The default table name is derived from `sf_dir`, so each data directory gets its own table.
    """
    name = name or f"listings_{zlib.crc32(str(sf_dir).encode()):08x}"
    exports = table_path(sf_dir, "listing_files")
    output = new_scratch_path(spark, "named-import")
    for _ in range(2):
        jobs.run_named_import(spark, exports, name, output)
    return jobs.run_table_review(spark, name, new_scratch_path(spark, "review"))[
        "locality_audit"
    ]


def import_rule_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records that violate each listings validation rule, per export."""
    return reports.rule_violations(validate_lines(_read_lines(spark, sf_dir)))


def csv_file_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each export's row count, column count and header, to check its structure before use."""
    return reports.file_profile(_read_lines(spark, sf_dir))


def clean_files_with_missing_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean each export independently for the dashboard, allowing missing optional columns."""
    return cleaning.clean_each_export(_read_lines(spark, sf_dir))


def load_listings_with_fallback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exercise the fallback by auditing null counts with and without the table available."""
    default_source = ListingSource.in_folder(sf_dir)
    fallback_source = replace(
        default_source, table=new_scratch_path(spark, "unavailable-table")
    )
    return union_all(
        reports.null_audit(source.load(spark))
        for source in (default_source, fallback_source)
    )


def _read_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_export_lines(spark, table_path(sf_dir, "listing_files"))


def _full_refresh(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    exports = table_path(sf_dir, "listing_files")
    return jobs.run_full_refresh(
        spark, exports, new_scratch_path(spark, "imported-listings")
    )
