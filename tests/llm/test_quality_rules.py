"""Test quality rules against a pure-Python reference, and shrinkage of host failure rates."""

from collections import Counter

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
from venuelens.llm import quality_rules, queries
from venuelens.llm.tables import read_table


def measures(text: str | None) -> tuple:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(doc_words) < 50 or 100 * len(repeated) > 50 * len(doc_words),
    )


def test_metrics_match_python_reference(spark):
    unique_words = [f"w{n}" for n in range(100)]
    texts = [
        prose(1, 100_000),
        "a a a a",
        "a b c x a b c <p>#1 & 2|3</p> 100%$*",
        "same " * 20_000,
        *(" ".join(unique_words[:length]) for length in (49, 50)),
        *(" ".join(unique_words[:length] + unique_words[:25]) for length in (74, 75)),
    ]
    rows = with_edge_case_rows(texts)
    result_df = quality_rules.apply_quality_rules(documents(spark, rows)).drop("host")
    expected = [(n, *measures(text), None, not measures(text)[-1]) for n, text in rows]
    assert_same_multiset(result_df.collect(), expected)


def test_shrinkage_rejects_spam_host_but_not_small_sample_host(spark, either_join):
    host_stats = {f"host{n}": (n % 4, 20) for n in range(30)} | {
        "spam": (90, 100),
        "tiny": (2, 3),
    }
    pages = [
        (host, n < failed)
        for host, (failed, size) in host_stats.items()
        for n in range(size)
    ]
    rows = [
        (n, "short" if fails else prose(n, 60), host)
        for n, (host, fails) in enumerate(pages)
    ]
    actual = quality_rules.apply_quality_rules(documents(spark, rows)).collect()
    assert len(actual) == len(rows)
    assert all(
        row.kept == (not row.base_failed and row.host != "spam") for row in actual
    )
    rates = {row.host: row.host_failure_rate for row in actual}
    assert (
        0 < rates["host0"] < rates["host3"] < rates["tiny"] < 0.5 < rates["spam"] < 0.9
    )


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 60, 20_000)
    rows = zip(sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist())
    schema = pa.schema({"n_docs": pa.int64(), "n_failed": pa.int64()})
    prior = quality_rules.fit_prior(frame(spark, rows, schema))
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


def test_extracts_host_from_url(spark):
    urls = [(1, "https://WWW.Example.org:8080/a?b#c"), (2, "not a url"), (3, None)]
    hosts = documents(spark, urls).select(quality_rules.extract_host("text")).collect()
    assert [host for (host,) in hosts] == ["example.org", None, None]


def test_empty_input_returns_no_rows(spark):
    assert quality_rules.apply_quality_rules(documents(spark, [])).collect() == []


def test_query_keeps_passing_documents_when_no_source_is_an_outlier(spark, typical_dir):
    docs = read_table(spark, typical_dir, "documents").collect()
    result_df = queries.host_quality_verdicts(spark, typical_dir).drop(
        "host", "host_failure_rate"
    )
    expected = [(n, *measures(text), not measures(text)[-1]) for n, text, *_ in docs]
    assert_same_multiset(result_df.collect(), expected)
