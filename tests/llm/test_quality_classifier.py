"""Test the quality classifier's gradients, full-text coverage and held-out accuracy."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_same_multiset,
    documents,
    frame,
    prose,
    with_edge_case_rows,
    words,
)
from venuelens.llm import convnet, quality_classifier, queries
from venuelens.llm.tables import read_table

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def junk(seed: int, length: int) -> str:
    """Generate low-quality text by corrupting synthetic prose."""
    corrupt = random.Random(seed).choice(
        [lambda w: f"{w}###", str.upper, lambda w: f"{w} " * 9 + w]
    )
    return " ".join(map(corrupt, words(prose(seed, length))))


def text_of(number: int) -> str:
    return (prose if number % 3 else junk)(number, 30 + number % 100)


@pytest.fixture(scope="module")
def network(spark) -> convnet.Network:
    docs = documents(spark, with_edge_case_rows(map(text_of, range(150))))
    labels = [(n, int(n % 3 > 0)) for n in range(150)] + [
        (0, 0),
        (None, 1),
        (150, None),
        (151, 7),
    ]
    return quality_classifier.fit_classifier(
        docs, frame(spark, labels, LABEL_SCHEMA), steps=120
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial = convnet.init_network(0.5, rng)
    network = convnet.Network(
        *(param + rng.normal(0, 0.1, param.shape) for param in initial)
    )
    texts = [prose(1, 40).encode(), junk(2, 9).encode()]
    targets = np.array([1, 0])
    chunks = [convnet.split_into_chunks(text) for text in texts]
    doc_indices = np.repeat([0, 1], list(map(len, chunks)))
    grads = convnet.compute_gradients(
        network, np.concatenate(chunks), doc_indices, targets, np.ones(2)
    )

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed = network._replace(**{name: getattr(network, name) + delta})
        scores = convnet.predict_probabilities(perturbed, texts)
        return -np.log(np.where(targets, scores, 1 - scores)).sum()

    for name, grad in grads._asdict().items():
        delta = rng.normal(0, 1e-7, grad.shape)
        finite_difference = (compute_loss(name, delta) - compute_loss(name, -delta)) / 2
        assert finite_difference == pytest.approx((grad * delta).sum(), rel=1e-3)


@pytest.mark.parametrize("length", [5, 127, 128, 129, 248, 249, 5000])
def test_every_convolution_window_is_contained_in_a_chunk(length):
    text = random.Random(length).randbytes(length)
    width = convnet.FILTER_WIDTH
    chunks = [
        bytes(row[row != convnet.PADDING].tolist())
        for row in convnet.split_into_chunks(text)
    ]
    assert all(
        any(text[i : i + width] in chunk for chunk in chunks) for i in range(length)
    )


def test_filters_unseen_documents_and_preserves_accepted_rows(spark, network):
    docs = documents(spark, [(n, text_of(n)) for n in range(1000, 1150)])
    accepted_df = quality_classifier.filter_accepted_documents(docs, network)
    assert accepted_df.columns == docs.columns
    assert_same_multiset(accepted_df.collect(), docs.filter("doc_id % 3 > 0").collect())


def test_end_of_long_text_affects_score(network):
    prefix = prose(5, 5000)
    texts = [prefix.encode(), f"{prefix} {junk(6, 60_000)}".encode()]
    clean_score, corrupted_score = convnet.predict_probabilities(network, texts)
    assert corrupted_score < 0.5 < clean_score


def test_edge_case_rows_are_scored_independently(spark, network):
    rows = with_edge_case_rows([prose(1, 300_000), junk(2, 50)])
    scored = quality_classifier.score_quality(documents(spark, rows), network).collect()
    assert_same_multiset((row[:2] for row in scored), rows)
    for row in scored:
        (expected_score,) = convnet.predict_probabilities(
            network, [(row.text or "").encode()]
        )
        assert (
            row.score == pytest.approx(expected_score, abs=1e-5) and 0 <= row.score <= 1
        )
        assert row.predicted == (row.score >= 0.5)
    assert (
        quality_classifier.score_quality(documents(spark, []), network).collect() == []
    )


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_predicts_prior_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, [(0, "a"), (1, "b")])
    network = quality_classifier.fit_classifier(
        docs, frame(spark, labels, LABEL_SCHEMA)
    )
    assert convnet.predict_probabilities(network, [b"", b"anything"]) == pytest.approx(
        [score] * 2
    )


def test_training_sample_respects_size_limits(spark, monkeypatch):
    monkeypatch.setattr(convnet, "train", lambda texts, *_: texts)
    docs = documents(spark, [(n, "x" * 100) for n in range(100)])
    labels = frame(spark, [(n, n % 2) for n in range(100)], LABEL_SCHEMA)
    assert (
        len(quality_classifier.fit_classifier(docs, labels, examples_per_label=7)) == 14
    )
    assert len(quality_classifier.fit_classifier(docs, labels, sample_bytes=550)) == 5


def test_query_is_accurate_on_held_out_documents(spark, typical_dir):
    scored = queries.quality_scores(spark, typical_dir).collect()
    labels = {
        row.doc_id: row.quality
        for row in read_table(spark, typical_dir, "labels").collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in scored if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.95
