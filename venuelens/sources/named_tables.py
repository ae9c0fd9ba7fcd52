"""Register published Parquet data as catalog tables so that it can be queried with SQL."""

from pyspark.sql import SparkSession

from venuelens.errors import SetupError
from venuelens.sources import filesystem

OWNERSHIP_MARKER = "Published by venuelens"


def check_table_ownership(spark: SparkSession, name: str) -> None:
    """Fail if the name belongs to a table or view that this library did not publish."""
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).description != OWNERSHIP_MARKER
    ):
        raise SetupError(f"The name {name} belongs to another table.")


def set_table_location(
    spark: SparkSession, name: str, schema_ddl: str, folder: str
) -> None:
    """Create an external table on the folder, or repoint it atomically. No files are modified."""
    check_table_ownership(spark, name)
    filesystem.create_folder(spark, folder)
    location = (
        filesystem.qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    table_ddl = f"({schema_ddl}) USING parquet COMMENT '{OWNERSHIP_MARKER}' LOCATION '{location}'"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) {table_ddl}", {"name": name}
    )
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:name) SET LOCATION '{location}'", {"name": name}
    )
    spark.catalog.refreshTable(name)
