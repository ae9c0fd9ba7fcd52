"""Score documents for quality with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. Scoring processes the full text of
every document within its partition and requires no shuffle.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    struct,
    xxhash64,
)

from venuelens.llm import convnet
from venuelens.llm.batches import ByteChunks, map_byte_chunks

ACCEPT_THRESHOLD = 0.5


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 1500,
    sample_bytes: int = 24 << 20,
    steps: int = 300,
    seed: int = 42,
) -> convnet.Network:
    """Train a classifier to predict `labels.quality` from document `text`, joined on `doc_id`.

    Sampling is by a hash of the id, so it is deterministic. Texts are not truncated, and the sample
    is limited to `examples_per_label` ids per label and `sample_bytes` in total.

    Null ids and labels other than 0 and 1 are ignored, label rows are deduplicated, and null text
    is treated as empty. If either class has no examples, the network always predicts the smoothed
    fraction of label 1, which is 0.5 if there are no labels.
    """
    labels = labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    labels = labels.select("doc_id", "quality").distinct()
    prior = labels.agg((count_if(col("quality") == 1) + 1) / (count("*") + 2)).first()[
        0
    ]

    id_hash = xxhash64("doc_id", lit(seed))
    per_label = (
        labels.filter(col("quality") == label).orderBy(id_hash) for label in (0, 1)
    )
    sampled_labels = reduce(
        DataFrame.union, (df.limit(examples_per_label) for df in per_label)
    )
    text = coalesce(col("text").cast("binary"), lit(b""))
    examples = docs.select("doc_id", text.alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sort_keys = [id_hash, "quality", "text"]
    cumulative_window = Window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sample = (
        examples.filter(length("text") <= sample_bytes)
        .orderBy(*sort_keys)
        .limit(2 * examples_per_label)
        .withColumn("bytes", F.sum(length("text")).over(cumulative_window))
        .filter(col("bytes") <= sample_bytes)
        .collect()
    )
    texts = [bytes(row.text) for row in sample]
    targets = [row.quality for row in sample]
    return convnet.train(texts, targets, prior, steps, seed)


def score_quality(docs: DataFrame, network: convnet.Network) -> DataFrame:
    """Add `score`, the probability that `text` is high quality, and `predicted`, 1 if score >= 0.5.

    Every row is kept and scored on its full text alone, with null text treated as empty. Existing
    `score` and `predicted` columns are overwritten; all other columns pass through.
    """

    def score_batches(batches: ByteChunks) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(convnet.predict_probabilities(network, texts))

    scored = docs.withColumn("score", map_byte_chunks("text", score_batches, "double"))
    return scored.withColumn(
        "predicted", (col("score") >= ACCEPT_THRESHOLD).cast("int")
    )


def filter_accepted_documents(docs: DataFrame, network: convnet.Network) -> DataFrame:
    """Return the rows that `score_quality` accepts, with the input columns unchanged."""
    scored = score_quality(docs.select(struct("*").alias("document"), "text"), network)
    return scored.filter(col("predicted") == 1).select("document.*")
