"""End-to-end tests of the corpus pipeline stages on typical, edge-case and empty input."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import documents, with_edge_case_rows, words
from venuelens.llm.tables import read_table
from venuelens.sources.workspace import materialize_to_parquet


def run_all_stages(spark, docs, data_dir: str) -> list[list]:
    columns, results = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize_to_parquet(stage(spark, docs, data_dir), name)
        results.append(docs.collect())
    return results


@pytest.fixture(scope="module")
def good_texts(spark, typical_dir) -> list[str]:
    """High-quality, single-line texts with no near duplicates."""
    positive_labels = read_table(spark, typical_dir, "labels").filter("quality = 1")
    docs = (
        read_table(spark, typical_dir, "documents")
        .join(positive_labels, "doc_id")
        .orderBy("doc_id")
    )
    texts, seen = [], set()
    for row in docs.filter("lang = 'en' AND n_chars > 1000").collect():
        doc_words = words(row.text)
        shingles = set(zip(*(doc_words[offset:] for offset in range(6))))
        if len(shingles - seen) > 0.9 * len(doc_words):
            texts.append(" ".join(doc_words))
        seen |= shingles
    return texts[:40]


def test_each_stage_removes_only_expected_documents(spark, typical_dir, good_texts):
    # Inject synthetic low-quality and duplicate documents.
    injected = {
        100: " ".join(f"{word}###" for word in words(good_texts[0])),
        101: good_texts[2],
        102: f"{good_texts[3]}\n{good_texts[-1]}",
        103: good_texts[4].replace(" ", "  ", 1),
    }
    rows = [*with_edge_case_rows(good_texts[:-1]), *injected.items()]
    rows = [(n, text, None if n is None else "abc"[n % 3]) for n, text in rows]
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("bigint"))
    stage_outputs = run_all_stages(spark, docs, typical_dir)
    accepted, line_deduped, near_deduped, mixed, encoded = stage_outputs
    ids_by_stage = [{row.doc_id for row in stage_rows} for stage_rows in stage_outputs]
    assert [ids & set(injected) for ids in ids_by_stage[:3]] == [
        {101, 102, 103},
        {102, 103},
        {102},
    ]
    assert set(good_texts) <= {row.text for row in near_deduped}
    assert all(row.n_chars == len(row.text) for row in line_deduped if row.text)

    def count_words(stage_rows: list) -> int:
        return sum(len(words(row.text)) for row in stage_rows)

    assert set(mixed) <= set(near_deduped) and max(Counter(mixed).values()) == 2
    assert count_words(mixed) == pytest.approx(
        1.5 * count_words(near_deduped), rel=0.05
    )
    digests = [
        (row.doc_id, hashlib.sha256((row.text or "").encode()).hexdigest())
        for row in mixed
    ]
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == Counter(
        digests
    )
    assert len(accepted) > len(line_deduped) > len(near_deduped)


def test_empty_input_returns_no_rows(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, small_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
