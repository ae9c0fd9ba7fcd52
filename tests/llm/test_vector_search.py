"""Test top-k vector search against brute-force pairwise inner products."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_matches_sql
from tests.llm.corpus import assert_same_multiset, frame
from venuelens.llm import duckdb_sql, norm_buckets, queries, vector_search
from venuelens.llm.norm_buckets import NO_SCORE, Vectors

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)


def make_clustered_vectors(count: int, dim: int, seed: int) -> np.ndarray:
    """Generate tightly clustered vectors with varied norms; some are zero and a quarter are identical."""
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(12, dim))[rng.integers(12, size=count)]
    values = (directions + rng.normal(0, 0.1, (count, dim))) * rng.lognormal(
        3, 0.4, (count, 1)
    )
    values[::4], values[1::97] = values[0], 0
    return np.floor(values).astype(np.int64)


def brute_force_top_k(values: np.ndarray, query_ids, k: int) -> list[tuple]:
    top_k = []
    for query_id in query_ids:
        scores = (values @ values[query_id]).tolist()
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:k]
        top_k += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked, start=1)
        ]
    return top_k


def search(spark, rows: list[tuple], k: int, **search_options) -> list:
    embeddings_df = frame(spark, rows, EMBEDDING_SCHEMA).withColumns(
        dict.fromkeys(["vector", "length"], lit(0))
    )
    vectors_df = vector_search.quantise_embeddings(embeddings_df)
    return vector_search.top_inner_products(
        vectors_df.filter("vec_id % 5 < 2"), vectors_df, k, **search_options
    ).collect()


@pytest.mark.parametrize("width, scale", [(1, 1), (2, 1), (16, 1), (16, 2_000_001)])
def test_pruned_search_matches_brute_force_including_ties(monkeypatch, width, scale):
    monkeypatch.setattr(norm_buckets, "BUCKET_SIZE", 32)
    values = make_clustered_vectors(1500, width, seed=width) * scale
    shard = Vectors.of(np.arange(1500), values).take(
        np.random.default_rng(0).permutation(1500)
    )
    query_vectors = shard.take(np.arange(200))
    actual = norm_buckets.search(query_vectors, np.full(200, NO_SCORE), shard, 7)
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(
            values, query_vectors.ids, 7
        )
    ]
    assert list(zip(*actual)) == expected


def test_candidate_mask_applies_norm_coordinate_and_bucket_pruning():
    bucket = Vectors.of(
        np.arange(4), np.array([[100, 0], [0, 100], [30, 0], [-100, 0]])
    )
    query_vectors = Vectors.of(np.arange(3), np.array([[10, 0]] * 3))
    norm_mask, coordinate_mask, skipped_bucket_mask = norm_buckets.candidate_mask(
        query_vectors, np.array([500, 900, 1001]), bucket
    )
    assert norm_mask.tolist() == [True, True, False, True]
    assert coordinate_mask.tolist() == [True, False, True, False]
    assert not skipped_bucket_mask.any()


def test_sharded_search_with_query_blocks_matches_brute_force(spark, either_join):
    values = make_clustered_vectors(400, 6, seed=1)
    rows = list(enumerate(((values + 0.5) / 64).tolist()))
    actual = search(spark, rows, 10, shard_size=64, query_block_size=50)
    assert_same_multiset(
        actual, brute_force_top_k(values, [n for n in range(400) if n % 5 < 2], 10)
    )


def test_handles_invalid_ragged_and_duplicate_vectors(spark):
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1e30, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, start=10),
        (None, [1.0, 1.0]),
        (0, [1.0, -0.001]),
    ]
    rows += [(2, [0.5]), (2, [0.5]), (3, []), (4, [0.0, 1.0]), (4, [-9.0, 0.0])]
    assert sorted(search(spark, rows, 20, shard_size=2)) == [
        (0, 1, 2, 2048),
        (0, 2, 3, 0),
        (0, 3, 4, -64),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(2, [1.0]), (3, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert search(spark, rows, 3) == []


def test_nearest_vectors_query_matches_sql(spark, small_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, small_dir), duckdb_sql.NEAREST_VECTORS, small_dir
    )
