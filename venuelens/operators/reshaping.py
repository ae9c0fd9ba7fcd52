"""DataFrame reshaping helpers shared across plans."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit, struct

from venuelens.functions.text import ColumnOrName, as_column


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], **schema: str
) -> DataFrame:
    """Build a small DataFrame of literals. Unlike `createDataFrame`, it needs no Python worker."""
    fields = ", ".join(f"{name}: {data_type}" for name, data_type in schema.items())
    rows_json = json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    parsed = from_json(lit(rows_json), f"array<struct<{fields}>>", {"mode": "FAILFAST"})
    return spark.range(0, 1, numPartitions=1).select(inline(parsed))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def all_present(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    return reduce(lambda a, b: a & b, (col(name).isNotNull() for name in columns))


def stack_columns(
    columns: Mapping[str, ColumnOrName], name_col: str, value_col: str
) -> Column:
    """Unpivot columns into (name, value) rows, so that one scan serves several aggregations."""
    pairs = (
        struct(lit(key).alias(name_col), as_column(column).alias(value_col))
        for key, column in columns.items()
    )
    return inline(array(*pairs))


def with_columns_evaluated_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not recompute them.

    Predicate pushdown inlines an ordinary derived column and re-evaluates it for every reference.
    Columns produced by a generator are evaluated once; filters on other columns are still pushed
    down to the scan.
    """
    fields = (column.alias(name) for name, column in columns.items())
    return frame.select("*", inline(array(struct(*fields))))


def filter_without_pushdown(frame: DataFrame, condition: Column) -> DataFrame:
    """Filter on parsed columns without predicate pushdown, so each string is parsed only once."""
    return (
        with_columns_evaluated_once(frame, _keep=condition)
        .filter("_keep")
        .drop("_keep")
    )


def shared(frame: DataFrame) -> DataFrame:
    """Add an optimiser barrier so all branches reading this aggregate reuse one scan and shuffle.

    Spark reuses an exchange only if the subplans below it are identical. Per-branch predicate
    pushdown and column pruning make them differ; the generator blocks both.
    """
    return frame.select(inline(array(struct(*frame.columns))))


def repartition_for_fanout(frame: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition small but expensive rows with a fixed partition count that AQE won't coalesce."""
    num_partitions = int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return frame.repartition(num_partitions, *keys)
