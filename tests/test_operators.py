"""Tests comparing the distributed operators with NumPy and plain Python on skewed synthetic data."""

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, when

from tests.comparing import assert_same_rows
from venuelens.operators import charts, joins, ranking, sampling, statistics
from venuelens.operators.quantiles import (
    compute_distributions,
    nearest_rank_quantiles,
    quantiles,
)
from venuelens.operators.reshaping import literal_frame
from venuelens.operators.sketches import frequent_values
from venuelens.operators.tallies import value_counts_by_group, tally

FRACTIONS = {"low": 0.0, "q1": 0.25, "median": 0.5, "p60": 0.6, "high": 1.0}


@pytest.fixture(scope="module")
def groups() -> dict[str, list[float]]:
    rng = random.Random(0)
    return {
        "repeating": [rng.randint(10, 50) / 10 for _ in range(1500)],
        "crowded": [1000 + rng.random() * 10 ** -rng.randint(2, 9) for _ in range(400)],
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-20, 40) for _ in range(300)],
        "constant": [0.1] * 7,
        "pair": [1.0, 2.0],
        "single": [-3.0],
    }


@pytest.fixture(scope="module")
def rows(groups) -> list[tuple]:
    pairs = [(key, value) for key, values in groups.items() for value in values]
    return [(7 * index, *pair) for index, pair in enumerate(pairs)]


@pytest.fixture(scope="module")
def frame(spark, rows):
    cached_df = (
        spark.createDataFrame(rows, "id bigint, key string, x double")
        .repartition(5)
        .cache()
    )
    yield cached_df
    cached_df.unpersist()


def test_tally_rolls_up_preaggregated_counts(frame, groups):
    rollup_df = tally(tally(frame, "key", "x"), "key")
    assert dict(rollup_df.collect()) == {
        key: len(values) for key, values in groups.items()
    }


def test_quantiles_interpolate_like_numpy(frame, groups):
    actual = quantiles(
        value_counts_by_group(frame, ["key"], "x"), ["key"], FRACTIONS
    ).collect()
    expected = [
        (key, *np.quantile(xs, list(FRACTIONS.values()))) for key, xs in groups.items()
    ]
    assert_same_rows(actual, expected)


def test_nearest_rank_quantiles_return_observed_values(frame, groups):
    actual = nearest_rank_quantiles(
        value_counts_by_group(frame, ["key"], "x"), ["key"], FRACTIONS
    ).collect()
    for key, n, *values in actual:
        ranks = [max(math.ceil(Fraction(str(p)) * n), 1) for p in FRACTIONS.values()]
        assert values == [sorted(groups[key])[rank - 1] for rank in ranks]


@pytest.mark.parametrize("key", ["repeating", "crowded", "wide", "single"])
def test_distribution_ranks_are_exact_regardless_of_value_spacing(frame, groups, key):
    values = sorted(groups[key])
    distribution = compute_distributions(
        tally(frame.where(col("key") == key), "x"), {"x": "x"}
    )["x"]
    ranks = sorted({0, len(values) // 3, len(values) - 1})
    assert distribution.values_at(ranks) == [values[rank] for rank in ranks]
    assert distribution.quantile(0.6) == pytest.approx(
        np.quantile(values, 0.6), rel=1e-12
    )
    assert distribution.mean() == pytest.approx(np.mean(values), rel=1e-12)


def test_empty_distribution_returns_defaults(frame):
    distribution = compute_distributions(frame.where("x is null"), {"x": "x"})["x"]
    assert (distribution.size, distribution.quantile(0.5), distribution.mean(3.5)) == (
        0,
        None,
        3.5,
    )


def test_tied_rows_have_same_running_total(frame, rows, groups):
    bucket = ranking.magnitude_band("x")
    actual = ranking.with_running_total(frame, ["key"], bucket, ["x"], lit(2)).collect()
    expected = [
        (
            row_id,
            key,
            x,
            2 * sum(other <= x for other in groups[key]),
            2 * len(groups[key]),
        )
        for row_id, key, x in rows
    ]
    assert_same_rows(actual, expected)


def test_row_numbers_and_top_k_are_computed_per_group(frame, rows, groups):
    order_by = [desc("x"), "id"]
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[0]))
    expected = [
        (*row, position)
        for key in groups
        for position, row in enumerate(
            (row for row in sorted_rows if row[1] == key), start=1
        )
    ]
    assert_same_rows(ranking.number_rows(frame, ["key"], order_by).collect(), expected)
    top_rows = ranking.top_k_per_group(frame, ["key"], order_by, 3).collect()
    assert_same_rows(top_rows, [row for row in expected if row[-1] <= 3])


def test_moments_are_numerically_stable_and_handle_small_groups(frame, groups):
    actual = statistics.moments(
        value_counts_by_group(frame, ["key"], "x"), ["key"]
    ).collect()
    moments = {row.key: (row.std, row.skewness) for row in actual}
    assert moments["single"] == (None, None)
    assert moments["pair"] == (math.sqrt(0.5), None)
    assert moments["constant"] == (0.0, 0.0)
    for key in ("repeating", "crowded", "wide"):
        n = len(groups[key])
        centred = np.array(groups[key]) - np.mean(groups[key])
        skewness = (
            np.mean(centred**3)
            / np.mean(centred**2) ** 1.5
            * (n * (n - 1)) ** 0.5
            / (n - 2)
        )
        assert moments[key] == pytest.approx(
            (np.std(groups[key], ddof=1), skewness), rel=1e-7
        )


def test_value_on_bin_edge_falls_in_upper_bin(spark):
    tenths_df = spark.range(18, 39).select((col("id") / 10).alias("x"))
    bins = sorted(
        charts.histogram(
            value_counts_by_group(tenths_df, [], "x"), [], 20, "n"
        ).collect()
    )
    assert [row.n for row in bins] == [1] * 19 + [2]
    assert [row.bin_low for row in bins] == [tenth / 10 for tenth in range(18, 38)]


def test_histogram_counts_match_reported_bin_edges(frame, groups):
    bins = charts.histogram(
        value_counts_by_group(frame, ["key"], "x"), ["key"], 7, "n"
    ).collect()
    for row in bins:
        values, is_last = groups[row.key], row.bin_high == max(groups[row.key])
        assert row.n == sum(
            row.bin_low <= x and (x < row.bin_high or is_last) for x in values
        )
    assert Counter(row.key for row in bins) == {
        key: 7 if len(set(values)) > 1 else 1 for key, values in groups.items()
    }


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    ratings = [2.8, 2.9, 3.5, 3.5, 3.7, 3.9, 3.9, 4.5, 4.6]
    counts_df = value_counts_by_group(
        literal_frame(spark, zip(ratings), x="double"), [], "x"
    )
    assert charts.box_plot(counts_df, []).first() == (9, 3.5, 3.7, 3.9, 2.9, 4.5, 2)


def test_density_curves_integrate_to_one_and_skip_constant_groups(frame):
    curves = charts.density_curve(
        value_counts_by_group(frame, ["key"], "x"), ["key"], 200, "x"
    ).toPandas()
    assert set(curves.key) == {"repeating", "crowded", "wide", "pair"}
    for _, curve in curves.sort_values("point").groupby("key"):
        assert np.trapezoid(curve.density, curve.x) == pytest.approx(1, abs=0.005)


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [(1, 5, 1), (2, 5, 4), (3, 5, 2), (4, 6, None)]
    df = literal_frame(spark, rows, a="int", b="int", c="int")
    matrix = statistics.correlation_matrix(
        df, ["a", "b", "c"], with_gaps={"c"}
    ).collect()
    actual = {row.feature_a + row.feature_b: row.correlation for row in matrix}
    assert actual["ab"] == actual["ba"]
    assert actual["ab"] == pytest.approx(np.corrcoef([1, 2, 3, 4], [5, 5, 5, 6])[0, 1])
    assert actual["ac"] == pytest.approx(np.corrcoef([1, 2, 3], [1, 4, 2])[0, 1])
    assert (actual["bc"], actual["bb"]) == (None, 1.0)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, frame, how):
    lookup_df = literal_frame(
        spark, [("repeating", 1), ("pair", 2), ("no", 3)], key="string", y="int"
    )
    salted_df = joins.salted_join(frame, lookup_df, "key", spread_by="id", how=how)
    assert_same_rows(salted_df.collect(), frame.join(lookup_df, "key", how).collect())


def test_broadcast_hint_applies_only_within_size_limit(frame):
    assert joins.broadcast_if_small(frame, max_bytes=1000) is frame
    assert joins.broadcast_if_small(frame) is not frame


def test_sample_depends_on_rows_and_seed_but_not_partitioning(frame, rows):
    def sample_ids(df, **kwargs):
        return {
            row.id for row in sampling.seeded_sample(df, "id", 400, **kwargs).collect()
        }

    ids = [row[0] for row in rows]
    sample = sample_ids(frame)
    assert len(sample) == 400
    assert (
        sample == sample_ids(frame.repartition(3, "key")) != sample_ids(frame, seed=1)
    )
    assert abs(np.mean(list(sample)) - np.mean(ids)) < 4 * np.std(ids) / math.sqrt(400)


@pytest.mark.parametrize("size", [0, 1, 11, 200_003])
def test_sample_fraction_selects_exact_count_rounded_up(spark, size):
    ids_df = spark.range(size)
    is_sampled = sampling.in_sample_fraction(ids_df, "id", Fraction(1, 5))
    assert ids_df.repartition(3).where(is_sampled).count() == math.ceil(size / 5)


def test_frequent_values_stay_within_error_bounds_on_long_tail_data(spark):
    size, id_col = 300_000, col("id")
    name_col = (
        when(id_col % 3 == 0, "a third")
        .when(id_col % 1500 < 6, "just over")
        .when(id_col % 1500 == 7, "under half")
        .when(id_col % 1500 < 12, "on the limit")
        .otherwise(id_col.cast("string"))
    )
    names_df = spark.range(0, size, numPartitions=12).select(name_col.alias("name"))
    actual = dict(frequent_values(names_df, "name", share=0.002).collect())
    exact_counts = {"a third": 100_000, "just over": 800, "on the limit": 600}
    assert actual == pytest.approx(exact_counts, abs=0.001 * size)
    assert frequent_values(
        names_df.where("name is null"), "name", share=0.002
    ).isEmpty()


def test_mean_of_extreme_doubles_does_not_overflow(spark):
    df = literal_frame(spark, [(1.7e308,)] * 3 + [(-1.7e308,)] * 2, x="double")
    assert compute_distributions(df, {"x": "x"})["x"].mean() == pytest.approx(
        1.7e308 / 5
    )
