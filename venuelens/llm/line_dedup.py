"""Deduplicate runs of lines across a corpus using winnowing.

A run of consecutive lines *qualifies* if it has at least `min_lines` lines or `min_words` words. A
line is removed if and only if it belongs to a qualifying run that also starts earlier, either in a
document with a smaller id or in the same document. The first occurrence of a line is therefore
always kept, as are short lines that repeat in isolation.

1. Winnow. Each line starts a window: the shortest qualifying run from that line. The minimum line
   hash in each window is a fingerprint, so all copies of a qualifying run share at least one.
2. Join. Keep only the positions whose fingerprint occurs more than once.
3. Extend. Extend each match backwards and forwards, as far as a run may need to qualify. Group the
   positions that still match and aggregate to find the earliest occurrence. No pairs are generated,
   so a passage repeated in a million documents costs a million rows.
4. Delete. Remove the lines of every later occurrence. Overlapping matches cover runs of any length.

Only hashes and positions are shuffled to find the runs. Matches are based on 128 bits of hash.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from venuelens.llm.columns import array_sum, document_key, index_range, let, word_count
from venuelens.llm.lookups import Lookup, with_lookup
from venuelens.sources.workspace import materialize_to_parquet


@dataclass(frozen=True)
class RunThresholds:
    """Size thresholds for deduplication. A repeated run is removed if it meets either one."""

    min_lines: int = 3
    min_words: int = 50

    def reached_by(self, lines: Column) -> Column:
        return (size(lines) >= self.min_lines) | (
            array_sum(lines.words) >= self.min_words
        )


def dedupe_lines(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Remove duplicate runs from `text` and add their 0-based line numbers as `removed_lines`.

    Lines are split on line feeds and compared exactly. Lines with no words neither count towards a
    run nor break it, and are removed only when inside one. Null text stays null, and text with all
    lines removed becomes empty. Null ids sort last, and ties on id are broken by text hash. Rows
    with the same id and text are treated as one document and get the same result. All rows and all
    other columns are preserved.
    """
    cleaned = _clean_documents(docs, thresholds)
    input_columns = [name for name in docs.columns if name.lower() != "removed_lines"]
    return cleaned.select(
        *(col("document")[name].alias(name) for name in input_columns), "removed_lines"
    )


def drop_repeated_runs(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Like `dedupe_lines`, but keep only the input columns and drop documents that become blank."""
    is_emptied = (size("removed_lines") > 0) & (
        btrim("document.text", lit(" \t\n\v\f\r")) == ""
    )
    # Filter with a generator: Spark would push down a regular filter, duplicating the text rewrite.
    return _clean_documents(docs, thresholds).select(
        inline(when(~is_emptied, array("document")))
    )


def winnow(docs: DataFrame, thresholds: RunThresholds = RunThresholds()) -> DataFrame:
    """Return the document `key`, `fingerprint`, `offset` and `context` of each selected line.

    `context` holds the line and the surrounding lines that a match can extend over, and `offset` is
    the line's index within it.
    """

    def window_argmin(lines: Column, start: Column) -> Column:
        runs = (
            F.slice(lines, start + 1, length)
            for length in range(1, thresholds.min_lines + 1)
        )
        window = coalesce(*(when(thresholds.reached_by(run), run.hash) for run in runs))
        min_position = let(
            window, lambda hashes: array_position(hashes, array_min(hashes))
        )
        return start + min_position.cast("int") - 1

    def build_fingerprint(lines: Column, index: Column) -> Column:
        offset = least(index, lit(thresholds.min_lines - 1))
        return struct(
            lines[index].hash.alias("fingerprint"),
            offset.alias("offset"),
            F.slice(lines, index - offset + 1, offset + thresholds.min_lines).alias(
                "context"
            ),
        )

    def select_fingerprints(lines: Column) -> Column:
        min_indices = transform(
            index_range(size(lines)), lambda start: window_argmin(lines, start)
        )
        return transform(
            array_distinct(array_compact(min_indices)),
            lambda i: build_fingerprint(lines, i),
        )

    fingerprints = let(_hash_lines(col("text")), select_fingerprints)
    per_document = docs.select(
        document_key().alias("key"), fingerprints.alias("positions")
    )
    return materialize_to_parquet(per_document, "fingerprints").select(
        "key", inline("positions")
    )


def find_repeated_lines(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Return the sorted line `numbers` to remove for each document `key` that has duplicates."""
    fingerprints = winnow(docs, thresholds)
    counts = fingerprints.groupBy(col("fingerprint").alias("key")).count()
    repeated_fingerprints = Lookup(counts.filter(col("count") > 1), counts="count")
    position = struct("key", col("context")[0].number)
    matches = repeated_fingerprints.attach(
        fingerprints, "match", col("fingerprint"), spread_by=position
    )
    extended = matches.filter(col("match").isNotNull()).select(
        "key", inline(_candidate_runs(thresholds))
    )
    extended = materialize_to_parquet(extended, "extended-matches")

    position = struct("key", "first")
    duplicate_groups = (
        extended.groupBy("content")
        .agg(F.min(position).alias("place"), count("*").alias("places"))
        .filter(col("places") > 1)
    )
    first_occurrences = Lookup(
        duplicate_groups.withColumnRenamed("content", "key"), counts="places"
    )
    joined = first_occurrences.attach(
        extended, "earliest", col("content"), spread_by=position
    )
    duplicates = joined.filter(position > col("earliest.place"))
    lines = duplicates.select("key", explode(sequence("first", "last")).alias("number"))
    return lines.groupBy("key").agg(sort_array(collect_set("number")).alias("numbers"))


def _hash_lines(text: Column) -> Column:
    def hash_line(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("number"),
            word_count(line).alias("words"),
            xxhash64(line).alias("hash"),
            xxhash64(lit("check"), line).alias("check"),
        )

    lines = transform(split(coalesce(text, lit("")), "\n"), hash_line)
    return F.filter(lines, lambda line: line.words > 0)


def _candidate_runs(thresholds: RunThresholds) -> Column:
    """Return the qualifying runs of up to `min_lines` lines that contain the fingerprinted line.

    Longer runs need no entry: each of their lines is covered by a candidate of some fingerprint.
    """
    offset = col("offset")
    context = col("context")

    def extend_match(before: int, after: int) -> Column:
        run = F.slice(context, offset - before + 1, before + 1 + after)
        content = struct("fingerprint", xxhash64(run.check).alias("check"))
        candidate = struct(
            content.alias("content"),
            context[offset - before].number.alias("first"),
            context[offset + after].number.alias("last"),
        )
        in_bounds = (offset >= before) & (offset + after < size(context))
        return when(in_bounds, when(thresholds.reached_by(run), candidate))

    max_length = thresholds.min_lines
    runs = (
        extend_match(before, after)
        for before in range(max_length)
        for after in range(max_length - before)
    )
    return array_compact(array(*runs))


def _clean_documents(docs: DataFrame, thresholds: RunThresholds) -> DataFrame:
    """Return each row as a `document` struct with deduplicated text, plus its `removed_lines`."""
    keyed_docs = docs.select(struct("*").alias("document"), document_key().alias("key"))
    keyed_docs = with_lookup(
        keyed_docs, "repeats", col("key"), find_repeated_lines(docs, thresholds)
    )
    text = col("document.text")
    removed_indices = col("repeats.numbers")

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(index_range(size(lines)), removed_indices)
        return concat_ws("\n", transform(retained_indices, lambda i: lines[i]))

    cleaned_text = when(removed_indices.isNull(), text).otherwise(
        let(split(text, "\n"), rebuild_text)
    )
    return keyed_docs.select(
        col("document").withField("text", cleaned_text).alias("document"),
        coalesce(removed_indices, array()).alias("removed_lines"),
    )
