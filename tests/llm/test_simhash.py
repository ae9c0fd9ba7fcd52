"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    assert_same_multiset,
    documents,
    frame,
    prose,
    with_edge_case_rows,
    words,
)
from venuelens.errors import SetupError
from venuelens.llm import queries, simhash
from venuelens.llm.components import component_roots
from venuelens.llm.tables import read_table

LOWER_CASE = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def reference_fingerprint(text: str | None) -> int:
    tokens = words((text or "").translate(LOWER_CASE))
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_roots(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return {node: min(group) for node, group in groups.items()}


def find_near_duplicate_pairs(fingerprints) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]


def brute_force_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_component_roots(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    root_id_pairs = [
        (roots[fp], doc_id)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    min_id_by_root = dict(sorted(root_id_pairs, reverse=True))
    return [
        (doc_id, fp, min_id_by_root.get(roots[fp]))
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


def make_near_duplicate_texts() -> list[str]:
    rng, texts = random.Random(1), []
    for seed in range(4):
        tokens = words(prose(seed, 300))
        for _ in range(25):
            tokens[rng.randrange(len(tokens))] = prose(rng.random(), 1)
            texts.append(" ".join(tokens))
    return [*rng.sample(texts, len(texts)), texts[0].title(), prose(9, 40_000)]


@pytest.mark.parametrize("radius, shown", [(1, 0), (3, 0), (3, 0x00FF_F0F0_1234_5678)])
def test_masks_cover_all_bit_differences_within_radius(spark, radius, shown):
    masks_col = simhash.covering_masks(lit(shown).cast("bigint"), radius)
    masks = np.array(spark.range(1).select(masks_col).first()[0]).view(np.uint64)
    free_bits = [1 << bit for bit in range(64) if not shown >> bit & 1]
    differences = np.array(list(map(sum, combinations(free_bits, radius))), np.uint64)
    assert len(masks) == 2 ** (radius + 1) - 1
    assert ((differences[:, None] & masks) == 0).any(axis=1).all()
    assert (np.bitwise_count(~masks) <= len(free_bits) * 0.55).all()


def test_near_duplicate_groups_match_brute_force(spark):
    rows = with_edge_case_rows(make_near_duplicate_texts())
    actual = simhash.near_duplicate_groups(documents(spark, rows)).collect()
    assert_same_multiset(
        [(doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in actual],
        brute_force_duplicate_groups(rows),
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark, either_join):
    rng = random.Random(2)
    fingerprints = {
        -5 ^ sum(1 << bit for bit in rng.sample(range(30), 5)) for _ in range(500)
    }
    fingerprints_df = frame(
        spark, zip(fingerprints), pa.schema({"fingerprint": pa.int64()})
    )
    edges = simhash.spanning_links(
        fingerprints_df, simhash.SimHash(bucket_limit=16)
    ).collect()
    expected = reference_component_roots(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert 1 < len(set(expected.values())) < len(fingerprints)
    assert reference_component_roots(fingerprints, edges) == expected


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    path_nodes = rng.sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, n) for n in range(100, 400)),
        (7, 7),
        (None, 3),
    ]
    edges += [(rng.randrange(-200, -1), rng.randrange(-200, -1)) for _ in range(120)]
    actual_df = component_roots(
        frame(spark, edges, pa.schema({"a": pa.int64(), "b": pa.int64()}))
    )
    roots = reference_component_roots(
        range(-200, 501), [edge for edge in edges if None not in edge]
    )
    assert_same_multiset(
        actual_df.collect(),
        [(node, root) for node, root in roots.items() if node != root],
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text, other_text = prose(1, 500), prose(2, 500)
    rows = [
        (3, text),
        (3, text),
        (4, text.upper().lower()),
        (None, text),
        (4, other_text),
        (8, ""),
        (9, None),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_multiset(
        (row[:2] for row in deduplicated_df.collect()),
        [(3, text), (4, other_text), (8, "")],
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_invalid_settings():
    with pytest.raises(SetupError):
        simhash.SimHash(radius=3, bucket_limit=8)


def test_simhash_groups_query_matches_brute_force(spark, small_dir):
    rows = [row[:2] for row in read_table(spark, small_dir, "documents").collect()]
    expected = [
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in brute_force_duplicate_groups(rows)
    ]
    assert_same_multiset(queries.simhash_groups(spark, small_dir).collect(), expected)
