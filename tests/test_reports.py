"""Tests for report results with no SQL reference: samples, estimates, the t-test and row order."""

import math
from collections import Counter

import numpy as np
import pytest

from tests import tables
from tests.comparing import connect
from venuelens.functions.student_t import two_sided_p_value
from venuelens.plans.business import queries as business
from venuelens.plans.exploration import queries as exploration
from venuelens.plans.exploration.duckdb_sql import DEDUPE_AND_IMPUTE_LISTINGS
from venuelens.plans.market import queries as market
from venuelens.plans.modelling import queries as modelling
from venuelens.plans.modelling.duckdb_sql import BENCHMARK_MODEL_FRAME
from venuelens.plans.quality.duckdb_sql import STRICT_CLEAN_CTE


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (business.outlets_per_locality, "total_outlets"),
        (business.cost_by_restaurant_type, "avg_cost_for_two"),
        (business.pricing_tier_ratings, "avg_segment_rating"),
        (business.cost_by_service_type, "avg_cost"),
        (business.market_leaders, "votes"),
        (business.service_executive_summary, "average_rating"),
    ],
)
def test_report_is_sorted_descending(spark, odd_dir, query, column):
    values = [row[column] for row in query(spark, odd_dir).collect()]
    assert len(values) > 1 and values == sorted(values, reverse=True)


@pytest.mark.parametrize("data", ["typical_dir", "odd_dir"])
def test_booking_t_test_matches_welch_formulas(spark, request, data):
    data_dir = request.getfixturevalue(data)
    clean = (
        connect(data_dir)
        .sql(f"{STRICT_CLEAN_CTE} SELECT book_table, clean_rate FROM clean")
        .df()
    )
    yes, no = (clean.clean_rate[clean.book_table == group] for group in ("Yes", "No"))
    sq_errors = np.array([yes.var() / len(yes), no.var() / len(no)])
    t = (yes.mean() - no.mean()) / math.sqrt(sq_errors.sum())
    dof = sq_errors.sum() ** 2 / (sq_errors**2 / [len(yes) - 1, len(no) - 1]).sum()
    expected = (
        len(yes),
        len(no),
        yes.mean(),
        no.mean(),
        t,
        dof,
        two_sided_p_value(t, dof),
    )
    (actual,) = market.booking_rating_welch_test(spark, data_dir).collect()
    assert tuple(actual) == pytest.approx(expected, rel=1e-9, abs=0)


@pytest.mark.parametrize(
    ("yes", "no", "expected"),
    [
        ([], [], (0, 0, None, None)),
        ([4.5], [3.0, 4.0], (1, 2, 4.5, 3.5)),
        ([4.1] * 3, [3.3] * 7, (3, 7, 4.1, 3.3)),
    ],
)
def test_booking_t_test_is_undefined_without_variance(
    spark, tmp_path, yes, no, expected
):
    ratings = [("Yes", rating) for rating in yes] + [("No", rating) for rating in no]
    rows = [
        tables.listing(n, book_table=b, rate=f"{r}/5")
        for n, (b, r) in enumerate(ratings)
    ]
    tables.append_part_file(tmp_path, "listings", rows)
    (actual,) = market.booking_rating_welch_test(spark, str(tmp_path)).collect()
    assert tuple(actual) == pytest.approx((*expected, None, None, None))


@pytest.mark.parametrize("data", ["typical_dir", "odd_dir", "empty_dir"])
def test_frequent_brand_estimates_are_within_error_bounds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    names = (
        connect(data_dir)
        .sql("SELECT name FROM listings WHERE name IS NOT NULL")
        .fetchall()
    )
    exact_counts = Counter(name for (name,) in names)
    max_error = 0.001 * len(names)
    estimates = dict(market.approx_frequent_brands(spark, data_dir).collect())
    assert {
        name for name, count in exact_counts.items() if count >= 2 * max_error
    } <= set(estimates)
    for name, estimate in estimates.items():
        assert exact_counts[name] >= max_error >= abs(estimate - exact_counts[name])


@pytest.mark.parametrize(
    ("query", "size", "population", "value"),
    [
        (
            exploration.sample_rating_votes_points,
            2500,
            DEDUPE_AND_IMPUTE_LISTINGS,
            "rating_clean",
        ),
        (
            modelling.sample_cost_rating_points,
            3000,
            BENCHMARK_MODEL_FRAME,
            "clean_cost",
        ),
    ],
    ids=["rating_votes", "cost_rating"],
)
@pytest.mark.parametrize("data", ["typical_dir", "odd_dir"])
def test_sample_is_an_unbiased_subset(
    spark, request, data, query, size, population, value
):
    data_dir = request.getfixturevalue(data)
    rows = (
        connect(data_dir).sql(f"SELECT row_id, {value} FROM ({population})").fetchall()
    )
    sample = [row[:2] for row in query(spark, data_dir).collect()]
    assert len(set(sample)) == len(sample) == min(size, len(rows))
    assert set(sample) <= set(rows)
    bias = np.abs(np.mean(sample, axis=0) - np.mean(rows, axis=0))
    assert all(bias < 4 * np.std(rows, axis=0) / math.sqrt(len(sample)))


def test_split_holds_out_an_unbiased_20_percent(spark, typical_dir):
    rows = connect(typical_dir).sql(BENCHMARK_MODEL_FRAME).df()
    split = modelling.seeded_train_test_split(spark, typical_dir).toPandas()
    test_set = split[split.split == "test"]
    assert sorted(split.row_id) == sorted(rows.row_id)
    assert (
        len(test_set)
        == math.ceil(len(rows) / 5)
        == len(rows) - sum(split.split == "train")
    )
    for column in ("row_id", "label"):
        bias = abs(test_set[column].mean() - rows[column].mean())
        assert bias < 4 * rows[column].std() / math.sqrt(len(test_set))
