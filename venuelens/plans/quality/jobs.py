"""Retention audit job that accounts for every listing kept or dropped by strict cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from venuelens.errors import EmptyInputError
from venuelens.plans.quality import strict
from venuelens.sources.listings import ListingSource
from venuelens.sources.publishing import publish_tables
from venuelens.sources.schemas import DESCRIPTIVE_COLUMNS


def run_retention_audit(
    spark: SparkSession, source: ListingSource, output: str
) -> dict[str, DataFrame]:
    """Publish retention counts for strict cleaning and quarantine unparseable listings.

    Raises `EmptyInputError` if no listing is kept, but only after publishing, so that the drop
    reasons can be inspected.
    """
    listings = source.load(spark).snapshot(DESCRIPTIVE_COLUMNS)
    outputs = {
        "retention": lambda: strict.retention(listings),
        "quarantine": lambda: strict.get_unparseable_listings(listings),
    }
    tables = publish_tables(spark, output, outputs)
    if tables["retention"].filter(col("outcome") == strict.KEPT).isEmpty():
        raise EmptyInputError(
            f"No listing survives strict cleaning; the reasons are in {output}."
        )
    return tables
