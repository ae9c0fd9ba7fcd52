"""Single entry point for loading raw listings from a table or from CSV exports."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    when,
)

from venuelens.errors import MissingInputError, SetupError
from venuelens.functions.text import parse_truncated_number
from venuelens.operators.joins import broadcast_if_small
from venuelens.operators.ranking import magnitude_band, number_in_bands
from venuelens.sources import filesystem
from venuelens.sources.exports import read_export_lines, get_well_formed_records
from venuelens.sources.imported import read_accepted, stream_accepted
from venuelens.sources.publishing import find_latest_version
from venuelens.sources.schemas import EXPORT_HEADERS, LISTING_COLUMNS, LISTING_TYPES
from venuelens.sources.tables import stream_parquet, table_path
from venuelens.sources.workspace import checkpoint_df, materialize_to_parquet

log = logging.getLogger(__name__)

RECORDS_PER_FILE = 1 << 32


@dataclass(frozen=True)
class LoadedListings:
    """Raw listings with the table's column names, plus metadata about their source.

    Exports have not been through type or length validation, so their `votes` is still a string.
    """

    frame: DataFrame
    origin: str
    is_parquet: bool

    def shape(self, snapshot: DataFrame | None = None) -> DataFrame:
        """Return one row with the `source` used, its `row_count` and its listing `column_names`.

        Pass an existing snapshot to avoid parsing the exports again.
        """
        df = self.frame if snapshot is None else snapshot
        columns = [name for name in LISTING_COLUMNS if name in self.frame.columns]
        return df.agg(count("*").alias("row_count")).select(
            lit(self.origin).alias("source"),
            "row_count",
            lit(columns).alias("column_names"),
        )

    def tolerating_gaps(self, required_columns: Collection[str]) -> "LoadedListings":
        """Return a copy with any missing optional columns added as typed nulls."""
        missing = set(LISTING_COLUMNS) - set(self.frame.columns) - set(required_columns)
        null_columns = {
            name: lit(None).cast(LISTING_TYPES[name]) for name in sorted(missing)
        }
        return replace(self, frame=self.frame.withColumns(null_columns))

    def snapshot(
        self,
        columns: Sequence[str] = LISTING_COLUMNS,
        unreadable_votes: int | None = None,
    ) -> DataFrame:
        """Return a `row_id` in load order and the given columns, with the table's types.

        Every scan of the result returns the same rows. Parquet files are read in place. Other
        sources are materialized once, to avoid re-parsing exports or re-querying a database.
        Non-numeric vote strings become `unreadable_votes`; nulls stay null.
        """
        available = self.frame.columns
        missing = [name for name in columns if name not in available]
        if missing:
            raise MissingInputError(
                f"The listings lack the columns {', '.join(missing)}."
            )
        df = self.frame
        if ("votes", "string") in df.dtypes:
            votes = coalesce(
                parse_truncated_number("votes").try_cast("int"), lit(unreadable_votes)
            )
            df = df.withColumn("votes", when(col("votes").isNotNull(), votes))
        if "row_id" in available:
            return self._stable(df.select("row_id", *columns))
        if "record_no" in available:
            records = self._stable(df.select("file_id", "record_no", *columns))
            return _assign_row_ids(records).select("row_id", *columns)
        row_id = monotonically_increasing_id().alias("row_id")
        return materialize_to_parquet(df.select(row_id, *columns), "listings")

    def _stable(self, df: DataFrame) -> DataFrame:
        return df if self.is_parquet else materialize_to_parquet(df, "listings")


@dataclass(frozen=True)
class ListingSource:
    """Location of the raw listings. Set either field, or both to use the exports as a fallback.

    `table` is a Parquet path, the output of an import job, or the name of a catalog table, which
    may be backed by a database table. `exports` is any location that `read_export_lines` accepts.
    """

    table: str | None = None
    exports: str | None = None

    @classmethod
    def in_folder(cls, data_dir: str) -> "ListingSource":
        """Create a source for a data folder's listings table, falling back to its exports."""
        return cls(
            table_path(data_dir, "listings"), table_path(data_dir, "listing_files")
        )

    def load(self, spark: SparkSession) -> LoadedListings:
        """Load the table, or log a warning and fall back to the exports if it is unreadable."""
        for location, loader in (
            (self.table, _open_table),
            (self.exports, _open_exports),
        ):
            if location is None:
                continue
            try:
                loaded = loader(spark, location)
            except (PySparkException, Py4JJavaError) as error:
                log.warning(
                    "Cannot read listings from %s: %s",
                    location,
                    str(error).split("\n")[0],
                )
                continue
            log.info(
                "Reading listings from %s, with columns %s",
                location,
                loaded.frame.columns,
            )
            return loaded
        raise MissingInputError(f"No listings could be read from {self}.")


def stream_listings(spark: SparkSession, table: str) -> DataFrame:
    """Stream listings from an append-only Parquet table or a streaming import's output."""
    if find_latest_version(spark, table):
        raise SetupError(
            f"{table} is replaced as a whole by each run, so it cannot be followed."
        )
    if filesystem.list_folder_names(spark, table, "batch="):
        return stream_accepted(spark, table)
    return stream_parquet(spark, table, "listings")


def _open_table(spark: SparkSession, table: str) -> LoadedListings:
    if "/" not in table and not table.endswith(".parquet"):
        return LoadedListings(
            _rename_export_columns(spark.table(table)), "table", is_parquet=False
        )
    folder = find_latest_version(spark, table) or table
    df = spark.read.parquet(folder)
    if "outcome" in df.columns:
        df = read_accepted(spark, folder)
    return LoadedListings(_rename_export_columns(df), "table", is_parquet=True)


def _open_exports(spark: SparkSession, exports: str) -> LoadedListings:
    records = get_well_formed_records(read_export_lines(spark, exports))
    df = records.select("file_id", "record_no", *LISTING_COLUMNS)
    return LoadedListings(df, "files", is_parquet=False)


def _rename_export_columns(table: DataFrame) -> DataFrame:
    return table.withColumnsRenamed(
        {header: name for name, header in EXPORT_HEADERS.items()}
    )


def _assign_row_ids(records: DataFrame) -> DataFrame:
    # A file ID may use all 64 bits, so derive the row ID from the file's rank instead.
    file_ids = records.select("file_id").distinct()
    ranks = checkpoint_df(
        number_in_bands(file_ids, [], magnitude_band("file_id"), ["file_id"])
    )
    row_id = col("position") * RECORDS_PER_FILE + col("record_no")
    return records.join(broadcast_if_small(ranks), "file_id").withColumn(
        "row_id", row_id
    )
