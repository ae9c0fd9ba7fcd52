"""Tests for tree training and scoring: parity with `pyspark.ml` and invariance to partitioning."""

import pickle
from collections.abc import Callable
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from venuelens.plans.modelling import (
    benchmark,
    diagnostics,
    encoding,
    frames,
    growing,
    regressors,
)
from venuelens.plans.modelling.blocks import (
    POISSON_CDF,
    Bag,
    Parcel,
    _poisson,
    deserialise_bags,
)
from venuelens.plans.modelling.examples import Examples, bootstrap_sample
from venuelens.plans.modelling.model import VotesModel
from venuelens.plans.modelling.regressors import Boosting, Forest
from venuelens.plans.modelling.splits import SplitGrid, Sapling
from venuelens.plans.modelling.trees import SLOT_VALUES, FeatureLayout, unpack_features


def make_synthetic_examples(spark, rows: int, places: int) -> Examples:
    """Generate outlets whose label is a function of rating, booking and locality, plus noise."""
    outlets_df = spark.range(rows).selectExpr(
        "if(pmod(hash(id, 1), 2) = 0, 'Yes', 'No') AS online_order",
        "if(pmod(hash(id, 2), 3) = 0, 'Yes', 'No') AS book_table",
        f"concat('Place ', id % {places}) AS location",
        "concat('Format ', pmod(hash(id, 3), 4)) AS rest_type",
        "'Delivery' AS listed_in_type",
        "100D * pmod(hash(id, 4), 6) AS clean_cost",
        "pmod(hash(id, 5), 10) / 2 AS clean_rate",
        "1 AS cuisine_count",
        "0 AS has_dish_liked",
        "clean_cost / 2 AS cost_per_cuisine",
        "clean_rate + length(book_table) + pmod(hash(location), 70) / 10"
        " + pmod(hash(id, 6), 1000) / 1000 AS label",
    )
    return Examples.of(outlets_df, [*frames.NUMERIC_FEATURES, *frames.CATEGORIES])


@pytest.fixture(scope="module")
def examples(spark) -> Examples:
    return make_synthetic_examples(spark, rows=4000, places=20)


@pytest.fixture(scope="module")
def indicators(examples) -> PipelineModel:
    return encoding.IndicatorEncoding.learn(examples.frame).pipeline()


@pytest.fixture(scope="module")
def mean_labels(examples) -> encoding.MeanLabelEncoding:
    return encoding.MeanLabelEncoding.learn(examples.frame)


def predictions(scored_df: DataFrame) -> list[float]:
    return [row.prediction for row in scored_df.select("prediction").collect()]


def count_spark_jobs(spark, action: Callable[[], object], job_group: str) -> int:
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))


def test_forest_runs_fewer_jobs_than_trees(spark, examples, indicators):
    forest = Forest(trees=30, depth=6)
    assert (
        0
        < count_spark_jobs(spark, lambda: forest.fit(examples, indicators), "forest")
        < 30
    )


@pytest.mark.parametrize("encoded_by", ["indicators", "mean_labels"])
def test_tree_matches_spark_ml_on_same_bootstrap_sample(
    spark, request, examples, encoded_by
):
    preprocessing = request.getfixturevalue(encoded_by)
    sample_df = bootstrap_sample(
        examples.vectors(preprocessing, 1), seed=7
    ).localCheckpoint()
    expected = DecisionTreeRegressor(weightCol="frequency", maxDepth=5, maxBins=64).fit(
        sample_df
    )
    model = Forest(trees=1, depth=5, seed=7).fit(examples, preprocessing)
    actual = predictions(model.regressor.transform(sample_df))
    assert actual == pytest.approx(predictions(expected.transform(sample_df)))
    if encoded_by == "indicators":
        importances = dict(diagnostics.feature_importances(spark, model).collect())
        assert importances["clean_rate"] == pytest.approx(
            expected.featureImportances[1]
        )


def test_boosting_cleans_up_caches_and_per_round_checkpoints(
    spark, examples, indicators
):
    sc = spark.sparkContext
    checkpoint_dir = Path(urlparse(sc.getCheckpointDir()).path)
    checkpoints = set(checkpoint_dir.glob("rdd-*"))
    cached_rdds = set(sc._jsc.getPersistentRDDs())
    Boosting(rounds=11, depth=1).fit(examples, indicators)
    assert set(sc._jsc.getPersistentRDDs()) <= cached_rdds
    assert len(set(checkpoint_dir.glob("rdd-*")) - checkpoints) == 1


def test_bootstrap_samples_by_xxhash64_of_example_seed_and_row(examples, mean_labels):
    vectors = examples.vectors(mean_labels, 1).filter("frequency = 1")
    hashes = vectors.select(
        xxhash64("identity", lit(7).cast("bigint"), lit(1))
    ).collect()
    uniforms = np.array([row_hash % 2**64 / 2**64 for (row_hash,) in hashes])
    counts = np.searchsorted(
        np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)])), uniforms
    )
    actual = [row.frequency for row in bootstrap_sample(vectors, seed=7).collect()]
    assert actual == list(counts[counts > 0])


@pytest.mark.parametrize(
    "trees", [Forest(trees=3, depth=4), Boosting(rounds=2, depth=2)]
)
def test_save_load_round_trip_with_unseen_category(
    spark, tmp_path, examples, indicators, trees
):
    model = trees.fit(examples, indicators)
    model.regressor.save(spark, str(tmp_path))
    loaded = VotesModel(indicators, model.regressor.load(spark, str(tmp_path)))
    df = examples.frame.replace("Place 3", "Nowhere", "location")
    expected = predictions(model.predict(df))
    assert predictions(loaded.predict(df)) == expected and np.isfinite(expected).all()


@pytest.mark.parametrize("encoded_by", ["indicators", "mean_labels"])
def test_tree_is_independent_of_task_count(request, monkeypatch, examples, encoded_by):
    preprocessing = request.getfixturevalue(encoded_by)
    forest = Forest(trees=1, depth=9)
    sample_df = bootstrap_sample(
        examples.vectors(preprocessing, 1), forest.seed
    ).localCheckpoint()
    expected = predictions(
        forest.fit(examples, preprocessing).regressor.transform(sample_df)
    )
    monkeypatch.setattr(regressors, "FEWEST_EXAMPLES_PER_TASK", 500)
    monkeypatch.setattr(growing, "MOST_EXAMPLES_PER_BRANCH", 400)
    monkeypatch.setattr(growing, "HISTOGRAMS_PER_MERGE", 2)
    actual = predictions(
        forest.fit(examples, preprocessing).regressor.transform(sample_df)
    )
    assert actual == pytest.approx(expected)


def test_forest_is_independent_of_tree_batch_size(monkeypatch, examples, indicators):
    forest = Forest(trees=5, depth=6)
    expected = predictions(forest.fit(examples, indicators).predict(examples.frame))
    monkeypatch.setattr(growing, "BAGGED_EXAMPLES_PER_CORE", 1000)
    assert (
        predictions(forest.fit(examples, indicators).predict(examples.frame))
        == expected
    )


def test_high_cardinality_indicators_share_one_column_with_separate_importances(spark):
    df = make_synthetic_examples(spark, rows=30_000, places=3000).frame
    df = df.withColumn("label", expr("double(location = 'Place 2999')"))
    examples = Examples.of(df, [*frames.NUMERIC_FEATURES, *frames.CATEGORIES])
    indicators = encoding.IndicatorEncoding.learn(examples.frame).pipeline()
    model = Forest(trees=2, depth=3).fit(examples, indicators)
    assert len(set(model.regressor.layout.columns)) == 9
    importances = diagnostics.feature_importances(spark, model).filter("importance > 0")
    assert importances.collect() == [("location_Place 2999", 1.0)]


def test_boosting_errors_are_independent_of_task_count(
    monkeypatch, examples, indicators
):
    def compute_errors() -> list[float]:
        regressor = Boosting(rounds=6, depth=2).fit(examples, indicators).regressor
        return regressor.running_errors(indicators.transform(examples.frame))

    expected = compute_errors()
    monkeypatch.setattr(regressors, "FEWEST_EXAMPLES_PER_TASK", 500)
    assert compute_errors() == pytest.approx(expected) and expected == sorted(
        expected, reverse=True
    )


def test_equivalent_splits_assign_importance_to_first_indicator(
    spark, examples, indicators
):
    model = Forest(trees=5, depth=8).fit(examples, indicators)
    importances = dict(diagnostics.feature_importances(spark, model).collect())
    assert importances["book_table_No"] > 0 == importances["book_table_Yes"]


def test_deep_target_encoded_forest_runs_fewer_jobs_than_trees(
    spark, examples, mean_labels
):
    forest = Forest(trees=40, depth=12, split_candidates=128)
    assert (
        0
        < count_spark_jobs(spark, lambda: forest.fit(examples, mean_labels), "deployed")
        < 40
    )


def test_dense_vectors_unpack_without_null_arrays(examples, mean_labels):
    unpacked = (
        mean_labels.transform(examples.frame).select(unpack_features()).first().features
    )
    assert (len(unpacked["values"]), unpacked["indices"]) == (10, [])


def make_synthetic_bag(size: int) -> tuple[Bag, SplitGrid]:
    """Generate two numeric features and one categorical, with weights prone to rounding error."""
    rng = np.random.default_rng(1)
    bins = rng.integers([[0], [0], [2]], [[30], [30], [22]], (3, size)).astype(np.uint8)
    label = (
        np.sin(bins[0] / 4)
        + bins[1] / 20
        + (bins[2] % 7 == 0)
        + rng.normal(0, 0.2, size)
    )
    layout = FeatureLayout(2, np.array([0, 1, *[2] * 20]))
    return Bag(bins, rng.uniform(0.6, 9, size), label), SplitGrid(
        layout, [np.arange(29.0)] * 2
    )


def test_sibling_subtraction_matches_direct_histograms_for_all_leaves():
    bag, grid = make_synthetic_bag(5000)
    tree_state, stats = Sapling.on(grid), None
    for level in range(7):
        subset, leaf_indices = bag.within(
            grid, tree_state.tree, tree_state.light_leaves()
        )
        assert len(leaf_indices) < 2500 or not level
        stats = tree_state.completed(
            subset.tally(grid, leaf_indices, len(tree_state.light_leaves())), stats
        )
        all_leaf_indices = tree_state.places(
            tree_state.tree.leaves(bag.bins, grid.layout)
        )
        expected = bag.tally(grid, all_leaf_indices, len(tree_state.open))
        assert list(stats.counts) == list(expected.counts)
        for actual_hist, expected_hist in zip(stats.histograms, expected.histograms):
            assert list(actual_hist.cells) == list(expected_hist.cells)
            assert actual_hist.sums == pytest.approx(expected_hist.sums, abs=1e-9)
        next_state = tree_state.grown(stats.histograms)
        tree_state = next_state.keeping(next_state.open % 5 > 0)


SMALL_CANDIDATES = benchmark.Candidates(
    forest=Forest(2, 3), boosting=Boosting(rounds=2, depth=2)
)


@pytest.fixture(scope="module")
def experiment(examples) -> benchmark.Experiment:
    df = examples.frame.drop("frequency").withColumn(
        "row_id", xxhash64(*examples.features)
    )
    return benchmark.Experiment.on(df)


def test_model_comparison_shares_one_encoding_and_one_python_udf_stage(
    experiment, capsys
):
    trials = SMALL_CANDIDATES.compete(experiment)
    result_df = benchmark.compare_predictions(
        experiment.holdout.withColumn("split", lit("test")), trials
    )
    result_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    for trial in trials:
        trial_df = result_df.select("row_id", benchmark.PREDICTION_COLUMNS[trial.name])
        assert dict(trial_df.collect()) == dict(
            trial.predictions.drop("label").collect()
        )


def test_histogram_subtraction_scans_fewer_examples_with_same_gains(monkeypatch):
    (bag, grid), original_tally, scanned_counts = (
        make_synthetic_bag(40_000),
        Bag.tally,
        [],
    )

    def spy_tally(self, split_grid, places, leaves):
        scanned_counts.append(len(places) if places.min() >= 0 else 0)
        return original_tally(self, split_grid, places, leaves)

    monkeypatch.setattr(Bag, "tally", spy_tally)
    actual = growing._grow_subtree(bag, grid, levels=6)
    assert sum(scanned_counts) < 40_000 * (1 + 5 / 2)
    monkeypatch.setattr(growing, "EXAMPLES_WORTH_SUBTRACTING", 40_000)
    expected = growing._grow_subtree(bag, grid, levels=6)
    assert list(actual.slot) == list(expected.slot)
    assert actual.gain == pytest.approx(expected.gain)


def test_boosting_on_small_data_exactly_matches_direct_histograms(
    spark, examples, indicators
):
    layout = encoding.slot_layout(indicators)
    blocks = regressors.in_blocks(examples.vectors(indicators, 1), layout)
    (block,) = blocks.collect()
    grid = block.grid(layout, 64, seed=None)
    mean, actual = growing.fit_boosted_trees(
        spark, blocks, grid, rounds=1, rate=1.0, depth=6
    )
    bins = [
        grid.bins(n, values)[block.ranks[n]] for n, values in enumerate(block.values)
    ]
    bag = Bag(
        np.stack(bins), block.figures["frequency"], block.figures["label"] - mean.value
    )
    assert list(actual.gain) == list(growing._grow_subtree(bag, grid, levels=6).gain)


def test_candidate_tree_models_pack_examples_once(monkeypatch, experiment):
    calls = []
    original_in_blocks = regressors.in_blocks

    def spy_in_blocks(vectors, layout):
        calls.append(layout)
        return original_in_blocks(vectors, layout)

    monkeypatch.setattr(regressors, "in_blocks", spy_in_blocks)
    trials = SMALL_CANDIDATES.compete(experiment)
    assert len(calls) == 1
    assert [trial.name for trial in trials] == list(benchmark.PREDICTION_COLUMNS)


def test_boosting_caches_residuals_deserialised_with_disk_spill(
    monkeypatch, examples, indicators
):
    storage_levels = []
    original_light_tallies = growing._light_tallies

    def spy_light_tallies(bags, tree_states):
        storage_levels.append(bags.getStorageLevel())
        return original_light_tallies(bags, tree_states)

    monkeypatch.setattr(growing, "_light_tallies", spy_light_tallies)
    Boosting(rounds=2, depth=2).fit(examples, indicators)
    assert storage_levels and all(
        level.deserialized and level.useDisk for level in storage_levels
    )


def test_forest_caches_examples_once_for_all_trees(monkeypatch, examples, mean_labels):
    cached_bytes = []
    original_cached = growing._cached

    def spy_cached(rows):
        cached_bytes.append(rows.map(lambda row: len(pickle.dumps(row))).sum())
        return original_cached(rows)

    monkeypatch.setattr(growing, "_cached", spy_cached)
    Forest(trees=40, depth=2).fit(examples, mean_labels)
    assert 0 < sum(cached_bytes) < 40 * examples.size * 4


def test_target_encoded_scoring_skips_vectors_with_same_predictions(
    examples, mean_labels, capsys
):
    model = Forest(trees=2, depth=6).fit(examples, mean_labels)
    scored_df = model.predict(examples.frame)
    scored_df.explain()
    assert "UDF(" not in capsys.readouterr().out
    vectors = mean_labels.transform(examples.frame).drop(SLOT_VALUES)
    assert predictions(scored_df) == predictions(model.regressor.transform(vectors))


@pytest.mark.parametrize(
    ("leaves", "cell_bytes"), [(8, 1), (9, 2), (2184, 2), (2185, 4)]
)
def test_cell_indices_use_smallest_dtype_without_overflow(leaves, cell_bytes):
    bag, grid = make_synthetic_bag(1000)
    assert grid.cell_type(leaves).itemsize == cell_bytes
    histogram, *_ = bag.tally(grid, np.full(1000, leaves - 1), leaves).histograms
    assert list(histogram.cells) == list(range(30 * (leaves - 1), 30 * leaves))
    assert list(histogram.sums[0]) == list(np.bincount(bag.bins[0], bag.weight))


@pytest.fixture(scope="module")
def packed(examples, mean_labels) -> regressors.PackedExamples:
    return regressors.PackedExamples.of(examples, mean_labels, seed=7)


def test_table_exceeding_shuffle_limit_is_not_rescanned_per_tree(
    spark, monkeypatch, packed
):
    monkeypatch.setattr(growing, "MOST_EXAMPLES_PER_BRANCH", 1000)
    monkeypatch.setattr(growing, "BAGGED_EXAMPLES_PER_CORE", 1)
    forest = Forest(trees=12, depth=5)
    assert (
        forest.depth
        < count_spark_jobs(spark, lambda: forest.grow(packed), "passes")
        < forest.trees
    )


def test_forest_is_unchanged_when_top_levels_need_multiple_caches(monkeypatch, packed):
    def fit_node_values() -> list[list[float]]:
        return [
            list(tree.value)
            for tree in Forest(trees=5, depth=6).grow(packed).regressor.trees
        ]

    monkeypatch.setattr(growing, "MOST_EXAMPLES_PER_BRANCH", 1000)
    expected = fit_node_values()
    monkeypatch.setattr(growing, "BAGGED_EXAMPLES_PER_CACHE", 2 * packed.examples.size)
    assert fit_node_values() == expected


def test_shuffle_serialisation_reduces_size_and_preserves_exact_weights():
    bag, _ = make_synthetic_bag(1000)
    bag = bag._replace(
        weight=np.append([0.5, 33.25, 255, 256, 1e12], np.arange(995) % 4 + 1)
    )
    serialised = [
        Parcel.of(bag.take(indices)) for indices in np.split(np.arange(1000), [3, 500])
    ]
    assert all(map(np.array_equal, deserialise_bags(serialised), bag))
    assert len(pickle.dumps(serialised)) < 0.75 * len(pickle.dumps(bag))


def test_poisson_count_increments_exactly_at_each_cdf_threshold():
    thresholds = np.ceil(np.array(POISSON_CDF) * 2**53).astype(np.uint64) << 11
    assert list(_poisson(thresholds - 1)) == list(range(12))
    assert list(_poisson(thresholds)) == list(range(1, 13))


def test_histograms_exactly_match_bincount_for_single_and_multi_bin_columns():
    bag, grid = make_synthetic_bag(1000)
    bag.bins[1], bag.bins[2], leaf_indices = 29, 5, np.arange(1000) % 10
    weighted = bag.weight * bag.label
    for column, actual in enumerate(bag.tally(grid, leaf_indices, 10).histograms):
        cell_indices = leaf_indices * grid.width(column) + bag.bins[column]
        cells, ranks = np.unique(cell_indices, return_inverse=True)
        sums = [
            np.bincount(ranks, term)
            for term in (bag.weight, weighted, weighted * bag.label)
        ]
        assert np.array_equal(actual.cells, cells) and np.array_equal(actual.sums, sums)
