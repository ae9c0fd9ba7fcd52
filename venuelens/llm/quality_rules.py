"""Rule-based quality filtering at the document and host level.

Hosts that mostly publish low-quality documents also publish ones that the rules miss. Each host's
failure rate is therefore estimated, and all documents from failing hosts are rejected. Rates are
shrunk towards a beta prior fitted to all hosts, so a few failures do not exclude a small host.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    var_samp,
)

from venuelens.functions.text import ColumnOrName, as_column
from venuelens.llm.columns import WORD_PATTERN, index_range, let, null_to_empty, words
from venuelens.llm.lookups import with_lookup
from venuelens.sources.workspace import materialize_to_parquet

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Bounds on the prior's pseudo-count. The upper bound applies when all hosts have similar rates.
PRIOR_STRENGTH_RANGE = (1.0, 1000.0)


@dataclass(frozen=True)
class Thresholds:
    """Failure thresholds for documents and hosts."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_host_failure_rate: float = 0.5


@dataclass(frozen=True)
class BetaPrior:
    """Prior on a host's failure rate, with its `mean` and a pseudo-count of `strength` documents."""

    mean: float
    strength: float


def apply_quality_rules(
    docs: DataFrame,
    host: ColumnOrName = "source",
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return the `compute_document_metrics` columns, the smoothed `host_failure_rate` and `kept`.

    A document is kept unless it or its host fails; a rate equal to the threshold passes. Only the
    document rules apply when the host is null. Returns one row per input row, including duplicates
    and rows with a null id.
    """
    metrics_df = materialize_to_parquet(
        compute_document_metrics(docs, host, thresholds), "rule-measures"
    )
    hosts_df = host_verdicts(metrics_df, thresholds).withColumnRenamed("host", "key")
    joined_df = with_lookup(
        metrics_df, "verdict", col("host"), hosts_df, spread_by="doc_id"
    )
    host_failed = coalesce("verdict.failed", lit(False))
    return joined_df.select(
        *metrics_df.columns,
        col("verdict.failure_rate").alias("host_failure_rate"),
        (~col("base_failed") & ~host_failed).alias("kept"),
    )


def compute_document_metrics(
    docs: DataFrame,
    host: ColumnOrName = "source",
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return each row's `doc_id` and `host`, with quality metrics computed over its full `text`.

    - `n_words`, `word_chars`: the word count and the total code points in those words.
    - `n_symbols`: the number of markup symbols.
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line.
    - `n_repeat_words`: words covered by a word trigram that occurs at least twice.
    - `base_failed`: whether there are too few words or too many repeated words.

    Null or empty text scores 0 on every metric and fails. Other columns are ignored.
    """
    text = col("text")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            lines, lambda found: size(found) - size(array_distinct(found))
        ),
        "n_repeat_words": let(col("words"), _words_in_repeated_windows),
    }
    n_words = col("n_words")
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    return (
        docs.select(
            "doc_id", as_column(host).alias("host"), null_to_empty("text").alias("text")
        )
        .withColumn("words", words(text))
        .select(
            "doc_id",
            "host",
            *(m.cast("bigint").alias(name) for name, m in metrics.items()),
        )
        .withColumn("base_failed", (n_words < thresholds.min_words) | is_repetitive)
    )


def host_verdicts(
    metrics_df: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return `n_docs`, `n_failed`, the smoothed `failure_rate` and `failed` per non-null `host`."""
    by_host = metrics_df.filter(col("host").isNotNull()).groupBy("host")
    counts = by_host.agg(
        count("*").alias("n_docs"), count_if("base_failed").alias("n_failed")
    )
    counts = materialize_to_parquet(counts, "host-failures")
    prior = fit_prior(counts)
    rate = (col("n_failed") + prior.mean * prior.strength) / (
        col("n_docs") + prior.strength
    )
    failed = rate > thresholds.max_host_failure_rate
    return counts.withColumns({"failure_rate": rate, "failed": failed})


def fit_prior(counts: DataFrame) -> BetaPrior:
    """Fit the beta-binomial model to the hosts' `n_docs` and `n_failed` by the method of moments.

    Hosts are weighted equally, so a large host cannot dominate the prior. The variance of the true
    rates is estimated as the observed variance minus the sampling variance.
    """
    rate = col("n_failed") / col("n_docs")
    moments = counts.agg(avg(rate), var_samp(rate), avg(1 / col("n_docs"))).first()
    # Round away floating-point differences caused by the order in which partitions are summed.
    mean, variance, sampling_factor = (round(moment or 0.0, 12) for moment in moments)
    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    max_variance = mean * (1 - mean)
    excess_variance = variance - max_variance * sampling_factor
    if excess_variance <= 0 or sampling_factor == 1:
        return BetaPrior(mean, max_strength)
    strength = max_variance * (1 - sampling_factor) / excess_variance - 1
    return BetaPrior(mean, min(max(strength, min_strength), max_strength))


def extract_host(url: ColumnOrName) -> Column:
    """Return the URL's lower-case host without a leading `www.`, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def _words_in_repeated_windows(found: Column) -> Column:
    """Count the words covered by repeated word trigrams.

    Sorting the array makes equal trigrams adjacent, which avoids an explode and a shuffle.
    """

    def build_trigram(start: Column) -> Column:
        phrase = concat_ws(" ", found[start], found[start + 1], found[start + 2])
        return struct(phrase.alias("phrase"), start.alias("start"))

    def find_repeat_starts(ordered: Column) -> Column:
        repeat_indices = F.filter(
            index_range(size(ordered) - 1),
            lambda i: ordered[i].phrase == ordered[i + 1].phrase,
        )
        start_pairs = transform(
            repeat_indices, lambda i: array(ordered[i].start, ordered[i + 1].start)
        )
        return array_distinct(flatten(start_pairs))

    trigrams = sort_array(transform(index_range(size(found) - 2), build_trigram))
    positions = transform(
        let(trigrams, find_repeat_starts), lambda i: array(i, i + 1, i + 2)
    )
    return size(array_distinct(flatten(positions)))
