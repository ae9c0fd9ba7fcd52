"""Parse CSV files of any size into records, with one task per input split rather than per file.

A task cannot tell whether its split starts inside a quoted field, which is why Spark does not split
multi-line CSV files. It can, however, compute each line's final quote state for both initial
states. Composing these transitions over the lines of a split, and then over the splits of a file,
resolves the quote state of every line.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    lag,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from venuelens.operators.joins import broadcast_if_small
from venuelens.operators.reshaping import with_columns_evaluated_once
from venuelens.sources.csv_syntax import fail_if_unclosed_quote, ends_in_quotes, fail_if
from venuelens.sources.workspace import checkpoint_df, materialize_to_parquet

SPLIT = ["file_path", "file_block_start"]

# Longer records are treated as malformed: the likely cause is two stray quotes far apart.
MAX_RECORD_BYTES = 256 << 20


def reassemble_records(text: DataFrame) -> DataFrame:
    """Reassemble text lines into one row per CSV `record`, with a zero-based `record_no`."""
    fragments = materialize_to_parquet(_build_record_fragments(text), "record-pieces")
    records_in_split = F.max("piece_no")
    offset = F.sum(records_in_split).over(_split_order_window()) - records_in_split
    numbered = _join_splits(
        fragments, fragments.groupBy(*SPLIT).agg(offset.alias("earlier"))
    )
    numbered = numbered.withColumn("record_no", col("earlier") + col("piece_no") - 1)

    record_key = ["file_path", "record_no"]
    is_continuation = col("piece_no") == 0
    byte_length = F.sum(octet_length("value")).over(Window.partitionBy(*record_key))
    is_too_long = col("length") > MAX_RECORD_BYTES
    continuations = (
        numbered.filter(is_continuation)
        .withColumn("length", byte_length)
        .filter(
            fail_if(
                is_too_long,
                "file_path",
                f"has a record of over {MAX_RECORD_BYTES} bytes",
            )
        )
        .groupBy(*record_key)
        .agg(_concat_record_lines("file_block_start").alias("tail"))
    )
    full_record = regexp_replace(concat_ws("\n", "value", "tail"), r"\r\z", "")
    return (
        numbered.filter(~is_continuation)
        .join(broadcast_if_small(checkpoint_df(continuations)), record_key, "left")
        .select(*record_key, full_record.alias("record"))
    )


def _build_record_fragments(text: DataFrame) -> DataFrame:
    """Group each split's lines into record fragments, numbered from 1.

    Fragment 0 continues a record that started in an earlier split.
    """
    line_no = monotonically_increasing_id().alias("line_no")
    lines = with_columns_evaluated_once(
        text.select(*(f"_metadata.{name}" for name in SPLIT), line_no, "value"),
        from_outside=ends_in_quotes("value", starts_in_quotes=False),
        from_inside=ends_in_quotes("value", starts_in_quotes=True),
    )
    window = Window.partitionBy(*SPLIT).orderBy("line_no")
    end_states = (
        max_by(name, "line_no").alias(name) for name in ("from_outside", "from_inside")
    )
    splits = (
        _accumulate_quote_state(lines.drop("value"), window)
        .groupBy(*SPLIT)
        .agg(*end_states)
    )
    is_last = lead("file_block_start").over(_split_order_window()).isNull()
    splits = (
        _accumulate_quote_state(splits, _split_order_window())
        .withColumn(
            "opens_inside", lag("from_outside", 1, False).over(_split_order_window())
        )
        .withColumn("is_last", is_last)
        .filter(
            fail_if_unclosed_quote(col("is_last") & col("from_outside"), "file_path")
        )
        .select(*SPLIT, "opens_inside")
    )
    starts_quoted = col("opens_inside")
    ends_quoted = when(starts_quoted, col("from_inside")).otherwise(col("from_outside"))
    return (
        _accumulate_quote_state(_join_splits(lines, splits), window)
        .withColumn("starts", ~coalesce(lag(ends_quoted).over(window), starts_quoted))
        .filter(~(col("starts") & col("value").isin("", "\r")))
        .withColumn("piece_no", count_if("starts").over(window))
        .groupBy(*SPLIT, "piece_no")
        .agg(_concat_record_lines("line_no").alias("value"))
    )


def _accumulate_quote_state(steps: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-step quote state transitions into cumulative ones, for both initial states.

    A step preserves the state, toggles it, or resets it to a fixed value. The result depends only
    on the last reset, if any, and the number of toggles since.
    """
    outside = col("from_outside")
    inside = col("from_inside")
    parity = col("_flipped")
    last_reset = last(
        when(outside == inside, outside != parity), ignorenulls=True
    ).over(window)
    return (
        steps.withColumn("_flipped", count_if(outside & ~inside).over(window) % 2 == 1)
        .withColumn("_forced", last_reset)
        .withColumn("from_outside", coalesce("_forced", lit(False)) != parity)
        .withColumn("from_inside", coalesce("_forced", lit(True)) != parity)
        .drop("_flipped", "_forced")
    )


def _split_order_window() -> WindowSpec:
    return Window.partitionBy("file_path").orderBy("file_block_start")


def _join_splits(rows: DataFrame, splits: DataFrame) -> DataFrame:
    return rows.join(broadcast_if_small(checkpoint_df(splits)), SPLIT)


def _concat_record_lines(order_col: str) -> Column:
    """Return an aggregate expression that joins a record's lines in `order_col` order."""
    return array_join(
        sort_array(collect_list(struct(order_col, "value")))["value"], "\n"
    )
