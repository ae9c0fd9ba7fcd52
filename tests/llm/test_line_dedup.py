"""Test line deduplication against a brute-force search over all runs of lines."""

import random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_same_multiset,
    documents,
    prose,
    words,
)
from venuelens.llm import line_dedup, queries
from venuelens.llm.line_dedup import RunThresholds
from venuelens.llm.tables import read_table


def brute_force_line_dedup(rows: list[tuple], thresholds: RunThresholds) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        nonblank_indices = [index for index, line in enumerate(lines) if words(line)]
        removed = set()
        for start in range(len(nonblank_indices)):
            for end in range(start, len(nonblank_indices)):
                run = tuple(lines[index] for index in nonblank_indices[start : end + 1])
                if (
                    len(run) >= thresholds.min_lines
                    or len(words(" ".join(run))) >= thresholds.min_words
                ):
                    if run in seen:
                        removed.update(
                            range(nonblank_indices[start], nonblank_indices[end] + 1)
                        )
                    seen.add(run)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results.append((doc_id, text and deduped_text, tuple(sorted(removed))))
    return results


def outcome(deduped_df) -> list[tuple]:
    return [
        (row.doc_id, row.text, tuple(row.removed_lines)) for row in deduped_df.collect()
    ]


@pytest.mark.parametrize(
    "size", [RunThresholds(), RunThresholds(min_lines=5, min_words=70)]
)
def test_removes_only_later_duplicate_runs_meeting_threshold(spark, either_join, size):
    rng = random.Random(size.min_lines)
    pool = [
        "",
        " ",
        *(prose(n, length) for n, length in enumerate([1, 2, 3, 5, 20, 30, 49, 50])),
    ]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 14))) for _ in range(150)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, texts[7]]))
    deduped_df = line_dedup.dedupe_lines(
        documents(spark, rng.sample(rows, len(rows))), size
    )
    assert_same_multiset(outcome(deduped_df), brute_force_line_dedup(rows, size))


def test_min_lines_of_one_removes_every_duplicate_line(spark):
    docs = documents(spark, [(1, "a\nfooter\na"), (2, "b\nfooter")])
    deduped_df = line_dedup.dedupe_lines(docs, RunThresholds(min_lines=1))
    assert_same_multiset(outcome(deduped_df), [(1, "a\nfooter", (2,)), (2, "b", (1,))])


def test_winnowing_selects_about_half_of_short_lines(spark):
    docs = documents(spark, [(1, "\n".join(f"line {n}" for n in range(2000)))])
    assert line_dedup.winnow(docs).count() == pytest.approx(1000, rel=0.1)


def test_handles_duplicate_ids_null_ids_and_long_text(spark):
    passage = prose(1, 60)
    long_text = "\n".join(f"line {n}" for n in range(30_000))
    rows = [
        (5, passage),
        (5, passage),
        (6, f"own\n{passage}"),
        (None, passage),
        (None, None),
    ]
    deduped_df = line_dedup.dedupe_lines(
        documents(spark, [*rows, (7, f"{long_text}\nmiddle\n{long_text}")])
    )
    expected = [(5, passage, ()), (5, passage, ()), (6, "own", (1,)), (None, "", (0,))]
    expected += [
        (None, None, ()),
        (7, f"{long_text}\nmiddle", tuple(range(30_001, 60_001))),
    ]
    assert_same_multiset(outcome(deduped_df), expected)


def test_shared_passage_is_kept_once_across_texts_with_same_id(spark):
    rows = [(1, f"{prefix}\n{prose(1, 60)}") for prefix in ("a", "b")]
    actual = outcome(line_dedup.dedupe_lines(documents(spark, rows)))
    assert sorted(removed for *_, removed in actual) == [(), (1,)]


def test_drops_only_documents_emptied_by_deduplication(spark):
    docs = documents(spark, enumerate([prose(1, 60), f"{prose(1, 60)}\n \n", "", None]))
    deduped_df = line_dedup.drop_repeated_runs(docs)
    assert deduped_df.columns == docs.columns
    assert_same_multiset(deduped_df.collect(), docs.filter("doc_id <> 1").collect())
    assert line_dedup.drop_repeated_runs(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_full_table(spark, small_dir):
    rows = [row[:2] for row in read_table(spark, small_dir, "documents").collect()]
    actual = outcome(queries.deduplicated_lines(spark, small_dir))
    assert_same_multiset(actual, brute_force_line_dedup(rows, RunThresholds()))
