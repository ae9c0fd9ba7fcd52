"""Test the indexed secret scan against a full scan. All credentials are fake."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import assert_same_multiset, documents, prose, with_edge_case_rows
from venuelens.llm import queries, secret_scan
from venuelens.llm.secret_scan import ALL_RULES, ASSIGNMENT, FORMAT_RULES, Rule
from venuelens.llm.tables import read_table
from venuelens.llm.trigram_queries import MATCH_ALL, AllOf, AnyOf, trigram_query

PLAIN_RULES = (
    Rule("assign", f"(?i){ASSIGNMENT}", 2, 8),
    Rule("access", "AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", "[0-9a-f]+", 0, 32),
)
TEXTS = [
    f"🙂 é PassWord = 'made-up-value' then token={'ab12' * 8} and API_KEY:AKIA{'X' * 12}",
    f"token=token = abcdefghij, secret: short, AKIA{'X' * 11}, {'f' * 31}, to\u212aen=abcdefghij",
    f"{'0' * 32}g{'1' * 100}\n\"apikey\"  :  \"abcdefgh\"",
    f"-----BEGIN RSA PRIVATE KEY----- ghp_{'x' * 36} xoxb-{'x' * 12} sk_live_{'x' * 16}",
    f"AIza{'x' * 35} eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9}",
    f"Bearer {'x' * 20} ftp://me:made-up@example.org",
    "tok oke ken, but nothing to find",
    f"{prose(1, 100_000)} passwd=at-the-very-end",
    "".join(f"é secret={n:08d} " for n in range(3000)),
]


def spans(text: str | None, rules) -> tuple:
    matches = sorted(
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return tuple(
        (rules[rule_index].kind, start, end) for start, rule_index, end in matches
    )


def outcome(scanned_df) -> list[tuple]:
    return [
        (row.doc_id, tuple(map(tuple, row.secrets))) for row in scanned_df.collect()
    ]


def holds(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        holds(term, text) for term in query.terms
    )


def test_indexed_scan_matches_full_scan(spark, either_join):
    rows = with_edge_case_rows(TEXTS)
    docs = documents(spark, rows)
    scanned_df = secret_scan.find_secrets(docs)
    assert scanned_df.columns == docs.columns
    expected = [(n, spans(text, PLAIN_RULES + FORMAT_RULES)) for n, text in rows]
    assert {kind for _, matches in expected for kind, *_ in matches} == {
        rule.kind for rule in ALL_RULES
    }
    assert_same_multiset(outcome(scanned_df), expected)


def test_verifies_only_candidates_from_prebuilt_index(spark):
    rules = [Rule("pin", r"pin \d+"), Rule("year", r"\d{4}")]
    docs = documents(spark, [(1, "pin 1234"), (2, "pin 5678"), (3, "spin, in 1999")])
    index = secret_scan.trigram_index(docs.filter("doc_id <> 2"))
    assert (
        secret_scan.candidates(index, [trigram_query(r.pattern) for r in rules]).count()
        == 2
    )
    expected = [
        (1, (("pin", 0, 8), ("year", 4, 8))),
        (2, (("year", 4, 8),)),
        (3, (("year", 9, 13),)),
    ]
    assert_same_multiset(
        outcome(secret_scan.find_secrets(docs, rules, index)), expected
    )


@pytest.mark.parametrize(
    "pattern, query",
    [
        (r"AKIA\w+", AllOf(frozenset({"aki", "kia"}))),
        (
            r"(abc|xyz)\d|abcd",
            AnyOf(frozenset({AnyOf(frozenset({"abc", "xyz"})), trigram_query("abcd")})),
        ),
        (r"abcd?", "abc"),
        (r"a{3,}", "aaa"),
        *(
            (p, MATCH_ALL)
            for p in (r"[0-9a-f]{32}", r"abc|d", r"(abc)*", r"\p{L}abc", r"[a[b]]cd")
        ),
    ],
)
def test_extracts_required_trigrams_from_pattern(pattern, query):
    assert trigram_query(pattern) == query


@pytest.mark.parametrize(
    "pattern",
    [
        *(rule.pattern for rule in ALL_RULES),
        r"a[^b]cd(e|fg)+h?ij",
        r"(?i)x(ab){2,5}?y[pq][rs]t",
        r"ab(?!x)cd",
    ],
)
@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(
        st.from_regex(
            re.compile(pattern, re.ASCII), alphabet=st.characters(codec="ascii")
        )
    )
    assert holds(trigram_query(pattern), text)


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in ALL_RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_empty_input_returns_no_rows(spark):
    assert secret_scan.find_secrets(documents(spark, [])).collect() == []


def test_query_matches_reference_scan_on_full_table(spark, typical_dir):
    def format_spans(matches: tuple) -> str:
        return ",".join(":".join(map(str, span)) for span in matches)

    expected = []
    for doc_id, text, *_ in read_table(spark, typical_dir, "documents").collect():
        base_spans = spans(text, PLAIN_RULES)
        counts = (
            sum(kind == rule.kind for kind, *_ in base_spans) for rule in PLAIN_RULES
        )
        digest = hashlib.sha256(format_spans(base_spans).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                *counts,
                digest,
                format_spans(spans(text, PLAIN_RULES + FORMAT_RULES)),
            )
        )
    assert_same_multiset(queries.secret_spans(spark, typical_dir).collect(), expected)
