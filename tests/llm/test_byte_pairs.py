"""Test BPE encoding against tiktoken, decoding by round trip, and token counts against NumPy."""

import hashlib
import random
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tests.llm.corpus import (
    assert_same_multiset,
    documents,
    frame,
    prose,
    with_edge_case_rows,
)
from venuelens.errors import SetupError
from venuelens.llm import byte_pairs, queries, token_counts
from venuelens.llm.tables import read_table
from venuelens.llm.vocabulary import SPLIT_PATTERN, Vocabulary, read_ranks


@pytest.fixture(scope="module")
def tokens_of():
    ranks = read_ranks()
    encoding = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def make_adversarial_texts() -> list[str]:
    rng = random.Random(3)
    all_chars = map(chr, range(sys.maxunicode + 1))
    assigned = [
        c for c in all_chars if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    spaces = [
        c for c in assigned if c.isspace() or unicodedata.category(c) in ("Cc", "Cf")
    ]
    return [
        prose(1, 200_000),
        "<|endoftext|>",
        *(
            unit * count
            for unit in ("a", "=", " ", "\n", "ab", "0", "é")
            for count in (5, 127, 1001)
        ),
        "".join(rng.choices("aeinrst", k=2000)),
        "".join(f"a {c} {c}{c}b" for c in spaces),
        "".join(
            f"{c}{rng.choice(['', ' ', 'a', '1', '!'])}"
            for c in rng.sample(assigned, 4000)
        ),
    ]


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, tokens_of):
    rows = with_edge_case_rows(make_adversarial_texts())
    docs = documents(spark, rows)
    decoded_df = byte_pairs.decode(byte_pairs.encode(docs, vocabulary), vocabulary)
    assert decoded_df.columns == [*docs.columns, "decoded"]
    expected = [
        (n, pack_token_ids(tokens_of(text)), (text or "").encode(), "own")
        for n, text in rows
    ]
    assert_same_multiset(
        decoded_df.select("doc_id", "token_ids", "decoded", "key").collect(), expected
    )


def test_encodes_million_byte_word_without_truncation(spark, vocabulary, tokens_of):
    row = byte_pairs.round_trip(
        documents(spark, [(1, "a" * 1_000_000)]), vocabulary
    ).first()
    assert row.token_ids == pack_token_ids(tokens_of("a" * 1000) * 1000)
    assert (row.decoded, row["_record"]) == (b"a" * 1_000_000, "own")


def test_merges_leftmost_pair_first_on_rank_tie(spark):
    ranks = {bytes([n]): n for n in range(256)} | {b"aa": 256, b"ab": 257, b"aaab": 258}
    encoded_df = byte_pairs.encode(
        documents(spark, [(1, "aaa aaab")]), Vocabulary.from_ranks(ranks)
    )
    assert encoded_df.select(byte_pairs.unpack_token_ids("token_ids")).first()[0] == [
        256,
        97,
        32,
        258,
    ]


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    rows = [
        (None,),
        (b"",),
        (pack_token_ids([64, 99_999]),),
        (pack_token_ids([64])[:3],),
        (pack_token_ids([64]),),
    ]
    token_ids_df = frame(spark, rows, pa.schema({"token_ids": pa.binary()}))
    decoded = [
        row.decoded for row in byte_pairs.decode(token_ids_df, vocabulary).collect()
    ]
    assert decoded == [b"", b"", None, None, b"a"]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(SetupError):
        Vocabulary.from_ranks({b"a": 0})


def test_query_hashes_token_ids_and_decoded_bytes(spark, small_dir, tokens_of):
    expected = [
        (
            n,
            len(ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (pack_token_ids(ids), text.encode())
            ),
        )
        for n, text, *_ in read_table(spark, small_dir, "documents").collect()
        for ids in [tokens_of(text)]
    ]
    assert_same_multiset(queries.token_round_trip(spark, small_dir).collect(), expected)


def test_length_histogram_statistics_match_numpy(spark, vocabulary, tokens_of):
    rows = with_edge_case_rows([prose(n % 30, 1 + (n % 30) ** 3) for n in range(50)])
    lengths = np.array([len(tokens_of(text)) for _, text in rows])
    histogram = token_counts.length_histogram(documents(spark, rows), vocabulary)
    actual = histogram.collect()
    assert sorted(row.n_tokens for row in actual) == sorted(set(lengths))
    for row in actual:
        assert row.asDict() == {
            "n_tokens": row.n_tokens,
            "n_docs": sum(lengths == row.n_tokens),
            "docs_at_least": sum(lengths >= row.n_tokens),
            "tokens_at_least": sum(lengths[lengths >= row.n_tokens]),
            "total_docs": len(lengths),
            "total_tokens": sum(lengths),
            "share_up_to": np.mean(lengths <= row.n_tokens),
            "truncated_tokens": sum(np.minimum(lengths, row.n_tokens)),
        }
    limits = [0, 1, 2048, 10**9]
    probs = [0.0, 0.25, 0.5, 0.99, 1.0]
    assert_same_multiset(
        token_counts.truncated_totals(histogram, limits).collect(),
        [
            (n, sum(lengths > n), sum(lengths.clip(0, n)), sum((lengths - n).clip(0)))
            for n in limits
        ],
    )
    quantiles = zip(probs, np.quantile(lengths, probs, method="inverted_cdf"))
    assert_same_multiset(
        token_counts.length_quantiles(histogram, probs).collect(), quantiles
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert byte_pairs.round_trip(documents(spark, []), vocabulary).collect() == []
    assert (
        token_counts.length_histogram(documents(spark, []), vocabulary).collect() == []
    )


def test_interleaved_duplicates_encode_identically(spark, vocabulary):
    def collect_round_trip(rows: list[tuple]) -> list:
        result_df = byte_pairs.round_trip(
            documents(spark, rows).coalesce(1), vocabulary
        )
        return result_df.select("doc_id", "token_ids", "decoded").collect()

    texts = [prose(1, 50), None, prose(2, 80), "", "one"]
    originals = collect_round_trip(list(enumerate(texts)))
    order = [0, 0, 1, 2, 3, 0, 4, 2, 2, 1]
    assert collect_round_trip([(n, texts[n]) for n in order]) == [
        originals[n] for n in order
    ]
