"""Record explorer: pagination and CSV export of each filter's listings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from venuelens.operators.joins import broadcast_if_small
from venuelens.operators.ranking import (
    magnitude_band,
    number_rows,
    top_k_per_group,
    with_running_total,
)
from venuelens.operators.tallies import tally
from venuelens.plans.dashboard.views import DISPLAY_NAMES, FILTER_KEYS
from venuelens.sources import filesystem
from venuelens.sources.workspace import checkpoint_df

PAGE_SIZE = 15

# Maps each CSV header to its source column in the cleaned table and that column's data type.
DOWNLOAD_COLUMNS = {
    "Restaurant": ("name", "string"),
    "Locality": ("location", "string"),
    "Rating": ("clean_rate", "double"),
    "Votes": ("votes", "int"),
    "Cost": ("clean_cost", "double"),
    "Cuisines": ("cuisines", "string"),
    "Delivery": ("online_order", "string"),
    "Booking": ("book_table", "string"),
}
GRID_COLUMNS = tuple(header.lower() for header in DOWNLOAD_COLUMNS)

# Doubled quotes, no trimming and a fixed line separator let any string round-trip unchanged.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def grid_columns() -> list[Column]:
    """Return the cleaned columns shown in the explorer, aliased to the `GRID_COLUMNS` names."""
    return [
        col(name).alias(header.lower())
        for header, (name, _) in DOWNLOAD_COLUMNS.items()
    ]


def explorer_page(filtered: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return page `page_no` per filter, ordered by rating and votes descending, then load order.

    Supports deep pagination without a full sort. Cumulative counts by rating and votes identify
    the few tie groups that overlap the page, and only the rows in those groups are numbered.
    """
    columns = ["row_id", "name", "location", "rating", "votes", "cost"]
    rows = filtered.withColumnsRenamed(DISPLAY_NAMES).select(
        "filter_id", "page_no", *columns
    )
    group_keys = ["filter_id", "page_no", "rating", "votes"]
    page_end = col("page_no").cast("bigint") * page_size
    page_start = page_end - page_size

    counts = tally(rows, *group_keys)
    order_by = [desc("rating"), desc("votes")]
    page_groups = (
        with_running_total(
            counts, FILTER_KEYS, -magnitude_band("rating"), order_by, "frequency"
        )
        .withColumn("rows_before", col("running") - col("frequency"))
        .filter((col("running") > page_start) & (col("rows_before") < page_end))
        .select(*group_keys, "rows_before")
    )

    candidates = checkpoint_df(
        rows.join(broadcast_if_small(checkpoint_df(page_groups)), group_keys)
    )
    return (
        number_rows(candidates, group_keys, ["row_id"])
        .withColumn("position", col("rows_before") + col("position"))
        .filter((col("position") > page_start) & (col("position") <= page_end))
        .select("filter_id", "position", *columns)
    )


def explorer_preview(filtered: DataFrame, k: int = 200) -> DataFrame:
    """Return the first k listings per filter in load order, with the CSV export's columns."""
    rows = filtered.select("filter_id", "row_id", *grid_columns())
    return top_k_per_group(rows, FILTER_KEYS, ["row_id"], k).drop("position")


def write_downloads(filtered: DataFrame, filters: DataFrame, path: str) -> None:
    """Write the filtered listings as CSV, partitioned by `filter_id`.

    Each task writes its own part file, so even a filter matching the whole table is written in
    parallel. A filter with no matches gets a header-only file.
    """
    spark = filtered.sparkSession
    csv_columns = (
        col(column).alias(header) for header, (column, _) in DOWNLOAD_COLUMNS.items()
    )
    writer = filtered.select("filter_id", *csv_columns).write.partitionBy("filter_id")
    writer.csv(path, quoteAll=True, **CSV_OPTIONS)
    written_partitions = set(filesystem.list_folder_names(spark, path, "filter_id="))
    for (filter_id,) in filters.select("filter_id").toLocalIterator():
        if f"filter_id={filter_id}" not in written_partitions:
            header_row = ",".join(DOWNLOAD_COLUMNS) + "\n"
            filesystem.create_file(
                spark, f"{path}/filter_id={filter_id}/part-empty.csv", header_row
            )


def read_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV exports under `path`, with `filter_id` and lowercase column names."""
    fields = ", ".join(
        f"{header} {dtype}" for header, (_, dtype) in DOWNLOAD_COLUMNS.items()
    )
    # By default, the reader treats a NUL before a quote as an escape character and drops it.
    reader = spark.read.options(
        multiLine=True, charToEscapeQuoteEscaping='"', **CSV_OPTIONS
    )
    rows = reader.csv(path, f"{fields}, filter_id bigint")
    lowercase_columns = (
        col(header).alias(header.lower()) for header in DOWNLOAD_COLUMNS
    )
    # Cleaned listings have no null strings, so any string read as null was written as empty.
    return rows.select("filter_id", *lowercase_columns).fillna("")
