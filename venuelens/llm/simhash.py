"""Find near-duplicate documents with SimHash, without missing any pair within the radius.

Fingerprints are linked when their Hamming distance is at most `radius`. Candidates come from
covering locality-sensitive hashing (Pagh, 2016): a family of bit masks in which, for any `radius`
differing bits, some mask excludes them all, so every linked pair shares a bucket under that mask.

Fingerprints are deduplicated before the search. A bucket that is still oversized is split by
another covering family over the bits that its mask excludes, which also preserves every pair. Each
bucket emits a spanning forest instead of all its pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    getbit,
    lit,
    row_number,
    sequence,
    size,
    struct,
    to_json,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from venuelens.errors import SetupError
from venuelens.llm.batches import ByteChunks, map_byte_chunks
from venuelens.llm.columns import document_key
from venuelens.llm.components import component_roots
from venuelens.llm.lookups import Lookup, with_lookup
from venuelens.operators.reshaping import union_all
from venuelens.shipping import ship_library
from venuelens.sources.workspace import materialize_to_parquet

BITS = 64
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 15
MEMBER_BATCH_SIZE = 1 << 20
MAX_RADIUS = 6


@dataclass(frozen=True)
class SimHash:
    """Near-duplicate detection settings. `bucket_limit` affects performance, not results."""

    shingle_words: int = 3
    radius: int = 3
    bucket_limit: int = 2048

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.radius <= MAX_RADIUS:
            raise SetupError(
                f"SimHash needs shingles of a word or more, and a radius to {MAX_RADIUS}."
            )
        if self.bucket_limit < 2 ** (self.radius + 1):
            raise SetupError(
                "Masks cannot split buckets below 2 ** (radius + 1) fingerprints."
            )


def near_duplicate_groups(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` as a signed long, and group `component_id`.

    A group is a connected component, identified by its smallest id. Null texts and texts with no
    words have fingerprint 0 and are linked as usual. Returns one row per input row, including
    duplicates. `component_id` is null only if all ids in the group are. Other columns are ignored.
    """
    return _assign_groups(docs, settings).select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Keep one unchanged row per group, choosing the smallest id even if that id is duplicated."""
    duplicates_df = _assign_groups(docs, settings).filter(col("members") > 1)
    is_canonical = (col("key") == col("leader")).alias("leads")
    duplicate_keys = (
        duplicates_df.groupBy("key", is_canonical)
        .count()
        .filter(~col("leads") | (col("count") > 1))
    )
    duplicate_keys = Lookup(duplicate_keys.drop("count"))
    df = docs.select(struct("*").alias("document"), document_key().alias("key"))
    df = duplicate_keys.attach(df, "contest", col("key"))
    unique_df = df.filter(col("contest").isNull()).select("document.*")
    if duplicate_keys.table.filter("leads").isEmpty():
        return unique_df
    row_num = row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(to_json("document")))
    )
    ranked_df = df.filter("contest.leads").withColumn("turn", row_num)
    return unique_df.union(ranked_df.filter(col("turn") == 1).select("document.*"))


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lower-cased, and every occurrence of a shingle counts. A text with fewer than
    `shingle_words` words is treated as a single shingle.
    """

    def compute_fingerprints(chunks: ByteChunks) -> Iterator[pa.Array]:
        for texts in chunks:
            bits = np.array(
                [_majority_bits(text_bytes, shingle_words) for text_bytes in texts]
            )
            yield pa.array(np.packbits(bits, axis=1).view("<i8").ravel())

    return map_byte_chunks(text, compute_fingerprints, "bigint")


def covering_masks(mask: Column, radius: int) -> Column:
    """Extend `mask` into a family where any `radius` of its unset bits stay unset in some mask.

    The unset bits are assigned non-zero vectors of radius + 1 bits round-robin. Mask v sets the
    bits whose vector has an odd dot product with v. `radius` vectors cannot span the space, so some
    v has an even dot product with all of them.
    """
    n_masks = 2 ** (radius + 1) - 1
    unset_bits = F.filter(
        sequence(lit(0), lit(BITS - 1)), lambda bit: getbit(mask, bit) == 0
    )

    def extend_mask(v: Column) -> Column:
        def select_bit(bit: Column, index: Column) -> Column:
            parity = bit_count(v.bitwiseAND(index % n_masks + 1)) % 2
            return call_function("shiftleft", parity.cast("bigint"), bit)

        return aggregate(
            transform(unset_bits, select_bit), mask, lambda acc, x: acc.bitwiseOR(x)
        )

    return transform(sequence(lit(1), lit(n_masks)), extend_mask)


def spanning_links(fingerprints: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Return spanning edges between distinct `fingerprint` values.

    The edges produce the same connected components as linking every pair within the radius.
    """
    ship_library(fingerprints.sparkSession)

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), buckets_per_chunk):
                buckets = batch["members"].slice(start, buckets_per_chunk)
                yield _spanning_forest(buckets, settings.radius)

    buckets_per_chunk = max(MEMBER_BATCH_SIZE // settings.bucket_limit, 1)
    buckets = union_all(_split_into_small_buckets(fingerprints, settings)).groupBy(
        "mask", "shown"
    )
    members = buckets.agg(collect_set("fingerprint").alias("members")).select("members")
    return members.filter(size("members") > 1).mapInArrow(
        build_forests, "node bigint, root bigint"
    )


def _split_into_small_buckets(
    fingerprints: DataFrame, settings: SimHash
) -> Iterator[DataFrame]:
    """Split oversized buckets iteratively, yielding those within `bucket_limit` at each level.

    Each row holds a `fingerprint` and its bucket key: the `mask` and the masked value, `shown`.
    """

    def apply_masks(df: DataFrame, masks: Column) -> DataFrame:
        df = df.select("fingerprint", explode(masks).alias("mask"))
        return df.withColumn("shown", col("fingerprint").bitwiseAND(col("mask")))

    spark = fingerprints.sparkSession
    bucket_key = struct("mask", "shown")
    refined_masks = covering_masks(col("mask"), settings.radius).alias("masks")
    initial_masks = spark.range(1).toDF("mask").select(refined_masks).first().masks
    df = apply_masks(fingerprints, lit(initial_masks))
    while True:
        bucket_sizes = df.groupBy("mask", "shown").count()
        oversized_df = bucket_sizes.filter(col("count") > settings.bucket_limit)
        oversized_lookup = Lookup(
            oversized_df.select(bucket_key.alias("key"), refined_masks, "count"),
            counts="count",
        )
        if oversized_lookup.table.isEmpty():
            yield df
            return
        df = oversized_lookup.attach(df, "crowd", bucket_key, spread_by="fingerprint")
        yield df.filter(col("crowd").isNull()).drop("crowd")
        df = apply_masks(df, col("crowd.masks")).distinct()


def _assign_groups(docs: DataFrame, settings: SimHash) -> DataFrame:
    """Assign each row to its near-duplicate group.

    Returns `key`, `fingerprint`, the group's smallest key (`leader`) and its size (`members`).
    """
    fingerprint_col = fingerprint("text", settings.shingle_words).alias("fingerprint")
    df = materialize_to_parquet(
        docs.select(document_key().alias("key"), fingerprint_col), "simhashes"
    )
    roots = component_roots(
        spanning_links(df.select("fingerprint").distinct(), settings)
    )
    root_lookup = roots.withColumnRenamed("node", "key")
    df = with_lookup(df, "linked", col("fingerprint"), root_lookup, spread_by="key")
    df = df.select(
        "key", "fingerprint", coalesce("linked.root", "fingerprint").alias("root")
    )
    groups = df.groupBy("root").agg(
        F.min("key").alias("leader"), count("*").alias("members")
    )
    groups = groups.filter(col("members") > 1).withColumnRenamed("root", "key")
    df = Lookup(groups, counts="members").attach(
        df, "group", col("root"), spread_by="key"
    )
    return df.select(
        "key",
        "fingerprint",
        coalesce("group.leader", "key").alias("leader"),
        coalesce("group.members", lit(1)).alias("members"),
    )


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while (batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += batch.size
    return 2 * bit_counts > n_shingles


def _spanning_forest(buckets: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Verify candidate pairs for a batch of buckets and link each match to its union-find root."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_end = np.repeat(np.cumsum(sizes), sizes)
    parent = np.arange(len(members))
    left = parent.copy()
    for offset in range(1, sizes.max(initial=0)):
        left = left[left + offset < bucket_end[left]]
        distance = np.bitwise_count(
            (members[left] ^ members[left + offset]).view(np.uint64)
        )
        matches = left[distance <= radius]
        _union_sets(parent, matches, matches + offset)
    roots = members[_find_roots(parent, np.arange(len(members)))]
    is_non_root = roots != members
    return pa.record_batch({"node": members[is_non_root], "root": roots[is_non_root]})


def _union_sets(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parent, left)
        right = _find_roots(parent, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parent[nodes]
    while ((ancestors := parent[roots]) != roots).any():
        parent[nodes] = roots = ancestors
    return roots
