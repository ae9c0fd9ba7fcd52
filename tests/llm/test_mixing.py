"""Test source mixing targets against iterative reallocation, and samples against their design."""

import random
from collections import Counter

import pandas as pd
import pytest

from tests.llm.corpus import assert_same_multiset, documents, with_edge_case_rows, words
from venuelens.errors import SetupError
from venuelens.llm import mixing, queries
from venuelens.llm.mixing import MixConfig


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    budget, targets = 1.5 * sum(sizes.values()), {}
    while True:
        scale = (budget - sum(targets.values())) / sum(weights.values())
        capped = [
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_matches_training_mix(plan: list, tolerance: float) -> None:
    sizes, sampled_sizes = Counter(), Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = compute_expected_targets(sizes)
    assert dict(sampled_sizes) == pytest.approx(targets, rel=tolerance)
    for row in plan:
        assert (row.source_size, row.target) == pytest.approx(
            (sizes[row.source], targets[row.source])
        )
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 2
        assert not row.size or abs(row.copies - row.target / row.source_size) < 1


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    sources = ["a", "B", "", "\uffff", "🙂", None, *["hot"] * 4]
    texts = ["w " * round(rng.lognormvariate(4, 1)) for _ in range(1200)]
    rows = [(*row, rng.choice(sources)) for row in with_edge_case_rows(texts)]
    return [*rows, rows[5], (5000, "w " * 30_000, "hot"), (5001, "", "wordless")]


def test_each_source_is_within_tolerance_of_target(spark, either_join, rows):
    plan = mixing.plan_mix(documents(spark, rows), queries.TRAINING_MIX).collect()
    assert_same_multiset(
        (row[:3] for row in plan), [(n, s, len(words(text))) for n, text, s in rows]
    )
    assert_matches_training_mix(plan, tolerance=0.03)


def test_mix_matches_plan_regardless_of_row_order_and_partitioning(spark, rows):
    plan = mixing.plan_mix(documents(spark, rows), queries.TRAINING_MIX).collect()
    docs = documents(spark, rows[::-1]).repartition(5)
    mixed_df = mixing.mix_documents(docs, queries.TRAINING_MIX)
    assert mixed_df.columns == docs.columns
    expected = [row[:2] for row in plan for _ in range(row.copies)]
    assert_same_multiset(mixed_df.select("doc_id", "source").collect(), expected)


def test_sample_has_fixed_size_and_probability_proportional_to_size(spark):
    sizes = [1] * 3000 + [2] * 3000 + [4] * 3000 + [700]
    rows = [(n, "w " * size, "web") for n, size in enumerate(sizes)] + [
        (-1, "left out", "other")
    ]
    # At probability 0.1 per word, expect 2,100 short documents; the long one is always selected.
    config = MixConfig({"web": 1, "absent": 9}, budget=7000 / (sum(sizes) + 2))
    plan = mixing.plan_mix(documents(spark, rows), config).collect()
    plan = pd.DataFrame(row.asDict() for row in plan).set_index("source")
    assert plan.copies["other"] == 0 and plan.copies["web"].sum() == 2101
    inclusion_rates = plan.loc["web"].groupby("size").copies.mean().to_dict()
    assert inclusion_rates == pytest.approx({1: 0.1, 2: 0.2, 4: 0.4, 700: 1}, abs=0.025)


def test_empty_input_returns_no_rows(spark):
    assert (
        mixing.mix_documents(documents(spark, []), queries.TRAINING_MIX).collect() == []
    )


@pytest.mark.parametrize("weights", [(), (1, -1), {}])
def test_mix_config_rejects_invalid_weights(weights):
    with pytest.raises(SetupError):
        MixConfig(weights)


def test_query_matches_training_mix_on_full_table(spark, typical_dir):
    assert_matches_training_mix(queries.source_mix(spark, typical_dir).collect(), 0.03)
