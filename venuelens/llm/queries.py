"""Queries that run each corpus operator on its full input table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from venuelens.llm import (
    byte_pairs,
    convnet,
    line_dedup,
    mixing,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
    token_counts,
    vector_search,
    warc,
)
from venuelens.llm.tables import read_table
from venuelens.llm.vocabulary import load_vocabulary
from venuelens.sources.workspace import new_scratch_path

TRAINING_MIX = mixing.MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)
NEAR_DUPLICATE_SETTINGS = simhash.SimHash(shingle_words=3, radius=3)
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20


def held_out() -> Column:
    """Return whether a document is in the holdout split, the third excluded from training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_quality_network(spark: SparkSession, data_dir: str) -> convnet.Network:
    """Train the quality classifier on the labelled documents, excluding the holdout split."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return quality_classifier.fit_classifier(
        read_table(spark, data_dir, "documents"), labels
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, prediction and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = quality_classifier.score_quality(
        docs, train_quality_network(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    round_trip_df = byte_pairs.round_trip(
        read_table(spark, data_dir, "documents"), load_vocabulary()
    )
    return round_trip_df.select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of `token_ids` and `decoded`."""
    return [
        (length("token_ids") / byte_pairs.TOKEN_DTYPE.itemsize)
        .cast("bigint")
        .alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the training mix, with its source's target."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of base kinds."""
    secrets_df = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",", transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end))
        )

    return secrets_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding."""
    vectors = vector_search.quantise_embeddings(
        read_table(spark, data_dir, "embeddings")
    )
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return vector_search.top_inner_products(queries, vectors, NUM_NEIGHBOURS)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and audit each record."""
    archive_dir = new_scratch_path(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.audit_archive(spark, archive_dir)


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether both it and its source pass."""
    quality_df = quality_rules.apply_quality_rules(
        read_table(spark, data_dir, "documents")
    )
    host_cols = ["host", "host_failure_rate"]
    return quality_df.select(
        *(name for name in quality_df.columns if name not in host_cols), *host_cols
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count per token length and the tokens left by truncating to it."""
    docs = read_table(spark, data_dir, "documents")
    return token_counts.length_histogram(docs, load_vocabulary())


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that appear earlier in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_removed = size("removed_lines").cast("bigint")
    return line_dedup.dedupe_lines(docs).withColumn("n_removed_lines", n_removed)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SETTINGS
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
