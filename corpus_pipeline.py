"""Convert raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the
full output of the previous stage. Each result is materialized as Parquet on shared storage, so
losing an executor recomputes at most part of one stage. See each operator for how it handles nulls,
duplicate rows and empty tables. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from venuelens.llm import (
    byte_pairs,
    line_dedup,
    mixing,
    quality_classifier,
    queries,
    simhash,
)
from venuelens.llm.tables import read_table
from venuelens.llm.vocabulary import load_vocabulary
from venuelens.sources.workspace import materialize_to_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in `sf_dir`."""
    return quality_classifier.filter_accepted_documents(
        docs, queries.train_quality_network(spark, sf_dir)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, drop documents left with no words, and recompute `n_chars`."""
    deduped_df = line_dedup.drop_repeated_runs(docs)
    return deduped_df.withColumn("n_chars", length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, queries.NEAR_DUPLICATE_SETTINGS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mix: one row per copy, with the original ID."""
    return mixing.mix_documents(docs, queries.TRAINING_MIX)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ID, source, packed `token_ids`, and token and decoded-text digests."""
    encoded_df = byte_pairs.round_trip(docs, load_vocabulary())
    return encoded_df.select("doc_id", *queries.token_digests(), "source", "token_ids")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the encoded training mix."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
