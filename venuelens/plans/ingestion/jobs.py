"""Full refresh jobs that rebuild the listings table from all exports."""

from pyspark.sql import DataFrame, SparkSession

from venuelens.plans.business.jobs import report_pack
from venuelens.plans.ingestion.reports import locality_audit
from venuelens.plans.ingestion.rules import validate_lines, listing_columns_ddl
from venuelens.sources.exports import read_export_lines
from venuelens.sources.imported import accepted_folder, read_accepted, read_quarantine
from venuelens.sources.listings import ListingSource
from venuelens.sources.named_tables import set_table_location, check_table_ownership
from venuelens.sources.publishing import new_version, publish_tables
from venuelens.sources.schemas import DESCRIPTIVE_COLUMNS


def run_full_refresh(
    spark: SparkSession, exports: str, output: str
) -> dict[str, DataFrame]:
    """Replace the listings and quarantine tables with the records from all CSV exports.

    `output` can then be used as the source table of any other job.
    """
    return _read_import_tables(spark, _import_exports(spark, exports, output))


def run_named_import(
    spark: SparkSession, exports: str, name: str, output: str
) -> dict[str, DataFrame]:
    """Import all CSV exports and point the catalog table `name` at the new version only."""
    check_table_ownership(spark, name)
    version_dir = _import_exports(spark, exports, output)
    set_table_location(spark, name, listing_columns_ddl(), accepted_folder(version_dir))
    return _read_import_tables(spark, version_dir)


def run_table_review(
    spark: SparkSession, name: str, output: str
) -> dict[str, DataFrame]:
    """Publish the locality audit and all business reports for the catalog table `name`."""
    listings_df = ListingSource(table=name).load(spark).snapshot(DESCRIPTIVE_COLUMNS)
    audit_outputs = {"locality_audit": lambda: locality_audit(listings_df)}
    return publish_tables(spark, output, audit_outputs | report_pack(listings_df))


def _import_exports(spark: SparkSession, exports: str, output: str) -> str:
    validated_df = validate_lines(read_export_lines(spark, exports))
    with new_version(spark, output) as version_dir:
        validated_df.write.partitionBy("outcome").parquet(version_dir)
    return version_dir


def _read_import_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    return {
        "listings": read_accepted(spark, path),
        "quarantine": read_quarantine(spark, path),
    }
