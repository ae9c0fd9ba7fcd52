"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    element_at,
    flatten,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from venuelens.functions.text import ColumnOrName, as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SUM_BLOCK_SIZE = 256


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(as_column(text), lit(""))


def words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace; null produces an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: ColumnOrName) -> Column:
    """Count the words in the text, as split by `words`."""
    return size(words(text)).cast("bigint")


def nulls_last_key(value: ColumnOrName) -> Column:
    """Wrap the value in a non-null struct key so that nulls compare equal and sort last."""
    value = as_column(value)
    return struct(value.isNull().alias("missing"), value.alias("value"))


def document_key() -> Column:
    """Build a sort key on `doc_id`, nulls last, with a text hash to break ties on duplicate ids."""
    is_missing = col("doc_id").isNull().alias("missing")
    return struct(
        is_missing, col("doc_id").alias("doc_id"), xxhash64("text").alias("digest")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return the array [0, 1, ..., count - 1], or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def array_sum(numbers: Column) -> Column:
    """Return the sum of an integer array, or 0 if it is empty."""
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)


def running_sums(numbers: Column) -> Column:
    """Return the cumulative sums of an integer array.

    Appending to an array copies it, so sums are computed in blocks to keep long arrays cheap.
    """

    def prefix_sums(offset: Column, block: Column) -> Column:
        return aggregate(
            block,
            array(offset),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_blocks(values: Column) -> Column:
        num_blocks = ceil(size(values) / SUM_BLOCK_SIZE).cast("int")
        return transform(
            index_range(num_blocks),
            lambda i: F.slice(values, i * SUM_BLOCK_SIZE + 1, SUM_BLOCK_SIZE),
        )

    def accumulate_blocks(blocks: Column) -> Column:
        offsets = prefix_sums(lit(0).cast("bigint"), transform(blocks, array_sum))
        return flatten(
            zip_with(
                F.slice(offsets, 1, size(blocks)),
                blocks,
                lambda offset, block: F.slice(
                    prefix_sums(offset, block), 2, SUM_BLOCK_SIZE
                ),
            )
        )

    return let(let(numbers, split_into_blocks), accumulate_blocks)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any in `df`, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing columns of the same name."""
    temp_name = unique_column_name(df, "_record")
    struct_df = df.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)
