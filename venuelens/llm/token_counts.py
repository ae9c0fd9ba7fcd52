"""Count the tokens in a corpus, in total and after truncation to each context limit.

The corpus is scanned once to build an exact histogram of token lengths. A corpus of N tokens has at
most about sqrt(2N) distinct document lengths, so all later queries run on a small table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from venuelens.llm.byte_pairs import count_tokens
from venuelens.llm.vocabulary import Vocabulary
from venuelens.operators.ranking import magnitude_band, with_running_total
from venuelens.sources.workspace import materialize_to_parquet

BANDS_PER_DOUBLING = 16


def length_histogram(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per distinct token length `n_tokens` of the full `text`, with suffix sums.

    - `n_docs`: the number of documents of exactly that length.
    - `docs_at_least`, `tokens_at_least`: totals over documents of that length or longer.
    - `total_docs`, `total_tokens`: totals over the corpus.
    - `share_up_to`: the fraction of documents of that length or shorter.
    - `truncated_tokens`: the tokens remaining if every document is truncated to that length.

    Every row is counted, including duplicates; null and empty texts have length 0. No other column
    is read. Empty input returns no rows.
    """
    lengths = count_tokens(docs.select("text"), vocabulary)
    histogram = materialize_to_parquet(
        lengths.groupBy("n_tokens").agg(count("*").alias("n_docs")), "lengths"
    )
    length = col("n_tokens")
    n_docs = col("n_docs")
    descending_band = -magnitude_band(length, BANDS_PER_DOUBLING)
    for unit, weight in (("docs", n_docs), ("tokens", n_docs * length)):
        cumulative_df = with_running_total(
            histogram, [], descending_band, [length.desc()], weight
        )
        renames = {"running": f"{unit}_at_least", "total": f"total_{unit}"}
        histogram = cumulative_df.withColumnsRenamed(renames)
    docs_at_most = col("total_docs") - col("docs_at_least") + n_docs
    tokens_lost = col("tokens_at_least") - col("docs_at_least") * length
    return histogram.withColumns(
        {
            "share_up_to": docs_at_most / col("total_docs"),
            "truncated_tokens": col("total_tokens") - tokens_lost,
        }
    )


def truncated_totals(histogram: DataFrame, context_limits: Sequence[int]) -> DataFrame:
    """Count the documents truncated and the tokens retained and lost at each `context_limit`.

    A limit does not have to be a length in the histogram. An empty histogram returns no rows.
    """
    limits = lit(list(context_limits)).cast("array<bigint>")
    limit = col("context_limit")

    def get_total_over_limit(suffix_sum_col: str):
        return F.max(when(col("n_tokens") > limit, col(suffix_sum_col)).otherwise(0))

    tokens_lost = (
        get_total_over_limit("tokens_at_least")
        - get_total_over_limit("docs_at_least") * limit
    )
    return (
        histogram.withColumn("context_limit", explode(limits))
        .groupBy(limit)
        .agg(
            get_total_over_limit("docs_at_least").alias("docs_cut"),
            (F.max("total_tokens") - tokens_lost).alias("truncated_tokens"),
            tokens_lost.alias("tokens_lost"),
        )
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest `n_tokens` covering each fraction of documents (`share`, from 0 to 1)."""
    exploded_df = histogram.withColumn(
        "share", explode(lit(list(probabilities)).cast("array<double>"))
    )
    candidates_df = exploded_df.filter(col("share_up_to") >= col("share"))
    return candidates_df.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))
