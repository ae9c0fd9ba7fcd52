"""Skew-aware lookup joins that attach results computed on narrow tables to the original rows."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from venuelens.functions.text import ColumnOrName
from venuelens.llm.columns import index_range, unique_column_name
from venuelens.sources import filesystem
from venuelens.sources.workspace import (
    new_scratch_path,
    materialize_to_parquet,
    write_and_read_back,
)

BROADCAST_BYTES = 8 << 20
HASHED_BYTES_PER_TASK = 32 << 20

# The row count is divided into equal logical parts, and a key gets one salt per part it fills.
# There are fewer skewed keys than parts, so at 16 bytes per key their list stays below 4 MB.
PARTS_PER_TASK = 64
MAX_PARTS = 1 << 18


def with_lookup(
    frame: DataFrame,
    name: str,
    key: Column,
    table: DataFrame,
    spread_by: ColumnOrName | None = None,
) -> DataFrame:
    """Left join `table` on its unique `key` column, adding the match (or null) as struct `name`."""
    return Lookup(table).attach(frame, name, key, spread_by)


class Lookup:
    """A materialized lookup table of known size, with one row per `key`.

    If the table contains every key that can be skewed in the DataFrame it will be joined to, along
    with that key's row count there, pass the count column's name as `counts` to avoid recounting.
    """

    def __init__(self, table: DataFrame, counts: str | None = None):
        spark = table.sparkSession
        path = new_scratch_path(spark, "lookup")
        self.table = write_and_read_back(table, path)
        self._counts = counts
        self._stored_bytes = filesystem.size(spark, path)

    def attach(
        self,
        frame: DataFrame,
        name: str,
        key: Column,
        spread_by: ColumnOrName | None = None,
    ) -> DataFrame:
        """Add the matching lookup row as the struct `name`, or null if there is no match.

        A small table is broadcast. Otherwise both sides are shuffled once. Skewed keys, including
        null, are salted by a hash of `spread_by`, and their lookup rows are replicated per salt.
        Document keys need no salting; adaptive query execution splits heavily duplicated ones.
        A shuffle hash join is used if each task's share of the table is small enough, which avoids
        sorting `frame`.
        """
        num_partitions = int(
            frame.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        key_col, salt_col = (
            unique_column_name(frame, f"{name}_{suffix}") for suffix in ("key", "salt")
        )
        frame = frame.withColumn(key_col, key)
        table = self.table.select(col("key").alias(key_col), struct("*").alias(name))
        if self._fits(BROADCAST_BYTES):
            return frame.join(broadcast(table), key_col, "left").drop(key_col)
        join_keys = [key_col]
        if spread_by is not None:
            join_keys.append(salt_col)
            # Equal keys only produce the same hash if they have the same data type.
            key_hash = xxhash64(col(key_col).try_cast(table.schema[key_col].dataType))
            skewed_keys = self._crowded_keys(frame, key_hash, num_partitions)
            frame, table = (
                _with_salt_counts(side, salt_col, key_hash, skewed_keys)
                for side in (frame, table)
            )
            frame = frame.withColumn(salt_col, pmod(xxhash64(spread_by), col(salt_col)))
            table = table.withColumn(salt_col, explode(index_range(col(salt_col))))
        if self._fits(num_partitions * HASHED_BYTES_PER_TASK):
            table = table.hint("shuffle_hash")
        return frame.join(table, join_keys, "left").drop(*join_keys)

    def _crowded_keys(
        self, frame: DataFrame, key_hash: Column, num_partitions: int
    ) -> DataFrame:
        """Return the hash of each skewed key and the number of salts it needs."""
        if self._counts is None:
            key_counts = frame.select(key_hash, lit(1)).toDF("hash", "rows")
        else:
            key_counts = self.table.select(xxhash64("key"), self._counts).toDF(
                "hash", "rows"
            )
        total_rows = key_counts.agg(F.sum("rows")).first()[0] or 0
        rows_per_salt = max(
            total_rows / min(num_partitions * PARTS_PER_TASK, MAX_PARTS), 1
        )
        salt_counts = key_counts.groupBy("hash").agg(
            ceil(F.sum("rows") / rows_per_salt).alias("salts")
        )
        return materialize_to_parquet(
            salt_counts.filter(col("salts") > 1), "crowded-keys"
        )

    def _fits(self, max_bytes: int) -> bool:
        return self._stored_bytes <= max_bytes and self._uncompressed_bytes <= max_bytes

    @cached_property
    def _uncompressed_bytes(self) -> int:
        return self.table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0


def _with_salt_counts(
    side: DataFrame, name: str, key_hash: Column, crowded: DataFrame
) -> DataFrame:
    """Add the salt count for each row's key as column `name`; keys that are not skewed get 1."""
    hash_col = unique_column_name(side, f"{name}_hash")
    joined = side.withColumn(hash_col, key_hash).join(
        broadcast(crowded.toDF(hash_col, name)), hash_col, "left"
    )
    return joined.withColumn(name, coalesce(name, lit(1))).drop(hash_col)
