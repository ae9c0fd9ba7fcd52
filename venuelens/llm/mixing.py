"""Mix sources to target weights by Pareto order sampling of whole documents (Rosén, 1997).

1. Allocate a word budget across the sources by weight. Each source is capped at `max_epochs` times
   its size, and any excess is redistributed to the other sources.
2. Copy every document once for each full epoch in its source's target.
3. Fill the remainder of the target by sampling without replacement. A document's inclusion
   probability is proportional to its size, and documents whose probability reaches 1 are always
   included. The probabilities sum to the fixed sample size, and the sample consists of the
   documents with the lowest ratio of random odds to inclusion odds. A document larger than the
   remainder is excluded, unless the smaller documents cannot fill it.

A fixed document count does not guarantee a fixed word count. This matters for small sources, so
they draw several samples and keep the one closest to the target.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    log2,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from venuelens.errors import SetupError
from venuelens.functions.text import ColumnOrName, as_column
from venuelens.llm.columns import index_range, nulls_last_key, word_count
from venuelens.llm.lookups import Lookup
from venuelens.operators.ranking import magnitude_band, number_rows, with_running_total
from venuelens.operators.reshaping import literal_frame
from venuelens.sources.workspace import materialize_to_parquet

# A draw of n documents has a relative error of about 1 / sqrt(n); the best of k divides it by k.
DRAW_PRECISION = 200
MAX_DRAWS = 32
BANDS_PER_DOUBLING = 256


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    `weights` maps source names to weights; unlisted sources get weight 0. A sequence of weights is
    instead assigned round-robin to the sources in code-point order, with null last.
    `budget` is the size of the mix as a multiple of the corpus size.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 42

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise SetupError(
                "A mix needs weights, and no weight, budget or epoch limit below 0."
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size`, `source_size`, `target`, `copies` and `taken`.

    Sizes, `target` and `taken` are in words. Null is treated as a separate source. Null texts and
    texts with no words have size 0: they are copied once per full epoch and never sampled. Draws
    depend only on the seed, id and size, so results are deterministic. Duplicate rows are all
    counted; rows with the same source, id and size tie and get the same number of copies. Other
    columns are ignored, and empty input returns no rows.
    """
    doc_sizes = materialize_to_parquet(_with_word_counts(docs), "sizes")
    return _with_copy_counts(
        doc_sizes, _build_sampling_design(doc_sizes, config), config
    ).select(
        "doc_id",
        "source",
        "size",
        "design.source_size",
        "design.target",
        "copies",
        (col("copies") * col("size")).alias("taken"),
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row, with all its columns, repeated as many times as `plan_mix` specifies."""
    design = _build_sampling_design(
        materialize_to_parquet(_with_word_counts(docs), "sizes"), config
    )
    planned = _with_copy_counts(
        _with_word_counts(docs, struct("*").alias("document")), design, config
    )
    return planned.select("document", explode(index_range(col("copies")))).select(
        "document.*"
    )


def source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a `target` word count to each source, given its `key` and `source_size`.

    This is a water-filling allocation: once all excess is redistributed, each target is the smaller
    of the source's cap and its weight times a common level. With sources sorted by the level at
    which they reach their cap, the common level is the maximum, over all prefixes of capped
    sources, of the remaining budget divided by the remaining weight.
    """
    weighted = materialize_to_parquet(
        _with_weights(sources, config.weights), "source-weights"
    )
    size = col("source_size")
    weight = col("weight")
    budget = config.budget * (weighted.agg(F.sum(size)).first()[0] or 0)
    cap_levels = weighted.filter(weight > 0).groupBy((size / weight).alias("fills_at"))
    cap_levels = cap_levels.agg(
        F.sum(size).alias("source_size"), F.sum(weight).alias("weight")
    )
    band = magnitude_band("fills_at", BANDS_PER_DOUBLING)
    for value_col, renames in (
        (size, {"running": "size_so_far", "total": "all_sizes"}),
        (weight, {"running": "weight_so_far", "total": "all_weights"}),
    ):
        cap_levels = with_running_total(
            cap_levels, [], band, ["fills_at"], value_col
        ).withColumnsRenamed(renames)
    remaining_budget = budget - config.max_epochs * (col("size_so_far") - size)
    remaining_weight = col("all_weights") - col("weight_so_far") + weight
    level = cap_levels.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    target = least(size * float(config.max_epochs), weight * level)
    return weighted.select(*sources.columns, target.alias("target"))


def _with_word_counts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    return docs.select(
        "doc_id", "source", word_count("text").alias("size"), *extra_columns
    )


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(name, float(weight)) for name, weight in weights.items()]
        source_weights = literal_frame(
            sources.sparkSession, rows, source="string", weight="double"
        )
        source_weights = source_weights.select(
            nulls_last_key("source").alias("key"), "weight"
        )
        return sources.join(source_weights, "key", "left").fillna(0.0, "weight")
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    assigned_weight = lit([float(weight) for weight in weights])[weight_index]
    return (
        number_rows(sources, [], ["key"])
        .withColumn("weight", assigned_weight)
        .drop("position")
    )


def _build_sampling_design(doc_sizes: DataFrame, config: MixConfig) -> Lookup:
    """Build a per-source lookup of sampling parameters: target, rates, best draw and cutoff."""
    size_counts = materialize_to_parquet(
        doc_sizes.groupBy(nulls_last_key("source").alias("key"), "size").count(),
        "size-tally",
    )
    sources = size_counts.groupBy("key").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    sampling_rates = Lookup(
        _compute_sampling_rates(
            size_counts.join(source_targets(sources, config), "key")
        )
    )

    joined = sampling_rates.attach(
        doc_sizes, "design", nulls_last_key("source"), spread_by="doc_id"
    )
    candidates = (
        joined.filter((_inclusion_probability() > 0) & (_inclusion_probability() < 1))
        .withColumn("draw", explode(index_range(col("design.draws"))))
        .withColumn("odds", _ranking_odds(col("draw"), config.seed))
        .groupBy(
            "design.key", "design.sample_size", "design.sample_words", "draw", "odds"
        )
        .agg(count("*").alias("tied"), F.sum("size").alias("words"))
    )
    band = floor(log2("odds") * BANDS_PER_DOUBLING)
    ranked = with_running_total(candidates, ["key", "draw"], band, ["odds"], "tied")
    sampled = ranked.filter(col("running") - col("tied") / 2 < col("sample_size"))
    sample_stats = sampled.groupBy("key", "draw").agg(
        F.abs(F.sum("words") - F.max("sample_words")).alias("miss"),
        F.max("odds").alias("cutoff"),
    )
    best_samples = sample_stats.groupBy("key").agg(
        F.min(struct("miss", "draw", "cutoff")).alias("sample")
    )
    return Lookup(sampling_rates.table.join(best_samples, "key", "left"))


def _compute_sampling_rates(size_counts: DataFrame) -> DataFrame:
    """Compute the `chance_per_word` at which each source meets its target in expectation.

    For any number of the largest documents included with certainty, the others must supply the
    remaining words. The solution is the highest per-word rate that any such split requires. A
    source of N words has at most sqrt(2N) distinct document sizes, so its size histogram is small
    regardless of its document count.
    """
    size = col("size")
    words = col("size") * col("count")
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - col("whole_copies") * col("source_size")
    source_window = Window.partitionBy("key")
    cumulative_words = F.sum(words).over(source_window.orderBy(size))
    is_eligible = (size <= remainder) | (cumulative_words - words < remainder)
    larger_doc_words = (
        F.sum(when(size <= col("largest"), words)).over(source_window)
        - cumulative_words
    )
    sum_of_squares = F.sum(words.cast("double") * size).over(
        source_window.orderBy(size)
    )
    required_rate = when(
        size <= col("largest"), try_divide(remainder - larger_doc_words, sum_of_squares)
    )
    probability = _inclusion_probability(struct("largest", "chance_per_word"))
    uncertain_words = F.sum(
        when((probability > 0) & (probability < 1), words).otherwise(0)
    )
    certain_words = F.sum(when(probability >= 1, words).otherwise(0))
    num_draws = least(ceil(DRAW_PRECISION / sqrt(F.sum("count"))), lit(MAX_DRAWS))
    return (
        size_counts.withColumn("whole_copies", full_epochs)
        .withColumn("eligible_size", when(is_eligible, size).otherwise(0))
        .withColumn("largest", F.max("eligible_size").over(source_window))
        .withColumn("asked", coalesce(required_rate, lit(0.0)))
        .withColumn("chance_per_word", F.max("asked").over(source_window))
        .groupBy("key", "source_size", "target", "whole_copies", "largest")
        .agg(
            F.max("chance_per_word").alias("chance_per_word"),
            F.round(F.max("chance_per_word") * uncertain_words).alias("sample_size"),
            (remainder - certain_words).alias("sample_words"),
            num_draws.alias("draws"),
        )
    )


def _inclusion_probability(design: ColumnOrName = "design") -> Column:
    design, size = as_column(design), col("size")
    return when(size <= design.largest, design.chance_per_word * size).otherwise(0.0)


def _ranking_odds(draw: Column, seed: int) -> Column:
    bits = shiftrightunsigned(xxhash64(lit(seed), draw, "doc_id", "size"), 12)
    uniform = (bits + 0.5) / 2.0**52
    return (
        uniform
        / (1 - uniform)
        * try_divide(1 - _inclusion_probability(), _inclusion_probability())
    )


def _with_copy_counts(
    doc_sizes: DataFrame, design: Lookup, config: MixConfig
) -> DataFrame:
    joined = design.attach(
        doc_sizes, "design", nulls_last_key("source"), spread_by="doc_id"
    )
    sample = col("design.sample")
    is_sampled = (_inclusion_probability() >= 1) | (
        _ranking_odds(sample.draw, config.seed) <= sample.cutoff
    )
    return joined.withColumn(
        "copies", col("design.whole_copies") + when(is_sampled, 1).otherwise(0)
    )
