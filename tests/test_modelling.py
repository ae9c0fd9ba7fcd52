"""Tests for the vote models: exact solutions, baseline comparisons and save/load round trips."""

import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col, count, expr, lit

from tests import tables
from tests.comparing import assert_same_rows, configured, connect
from venuelens.concurrency import run_concurrently
from venuelens.errors import (
    ConvergenceError,
    EmptyInputError,
    MissingInputError,
    OversizedModelError,
)
from venuelens.operators import joins
from venuelens.plans.modelling import (
    diagnostics,
    encoding,
    frames,
    jobs,
    queries,
    regressors,
    store,
)
from venuelens.plans.modelling.benchmark import (
    PREDICTION_COLUMNS,
    Candidates,
    Experiment,
)
from venuelens.plans.modelling.duckdb_sql import (
    BENCHMARK_MODEL_FRAME,
    TRAINING_FEATURE_TABLE,
)
from venuelens.plans.modelling.examples import Examples, bootstrap_sample
from venuelens.plans.modelling.model import VotesModel
from venuelens.plans.modelling.regressors import Boosting, Forest
from venuelens.sources.listings import ListingSource
from venuelens.sources.publishing import publish_tables
from venuelens.sources.tables import read_listings, read_table

STUMPS = Candidates(
    forest=Forest(trees=1, depth=1), boosting=Boosting(rounds=1, depth=1)
)


def load_train_test_split(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    pdf = connect(data_dir).sql(BENCHMARK_MODEL_FRAME).df()
    return pdf[pdf.row_id % 5 != 0], pdf[pdf.row_id % 5 == 0]


def design(pdf: pd.DataFrame, training: pd.DataFrame) -> pd.DataFrame:
    columns = {"intercept": np.ones(len(pdf))}
    for name in frames.BENCHMARK_NUMERIC_FEATURES:
        std = training[name].std(ddof=0) if training[name].nunique() > 1 else math.inf
        columns[name] = (pdf[name] - training[name].mean()) / std
    for name in frames.CATEGORIES:
        columns |= {
            f"{name}_{value}": pdf[name] == value for value in set(training[name])
        }
    return pd.DataFrame(columns).astype(float)


def solve_exact_ridge(training: pd.DataFrame) -> pd.Series:
    x = design(training, training)
    penalty = np.diag((x.columns != "intercept").astype(float))
    return pd.Series(
        np.linalg.solve(x.T @ x + penalty, x.T @ training.label), x.columns
    )


def rmse(labels, predictions) -> float:
    return math.sqrt(np.mean((labels - predictions) ** 2))


def baseline_rmse(training: pd.DataFrame, test: pd.DataFrame) -> float:
    """Return the test RMSE of a baseline that predicts the mean training label per rating."""
    predictions = test.clean_rate.map(training.groupby("clean_rate").label.mean())
    return rmse(test.label, predictions.fillna(training.label.mean()))


def assert_matches_exact_ridge(spark, data_dir: str, tolerance: float) -> None:
    actual = dict(queries.ridge_votes_coefficients(spark, data_dir).collect())
    assert actual == pytest.approx(
        solve_exact_ridge(load_train_test_split(data_dir)[0]).to_dict(), abs=tolerance
    )


@pytest.mark.parametrize("data", ["typical_dir", "odd_dir"])
def test_ridge_matches_closed_form_solution(spark, request, data):
    assert_matches_exact_ridge(spark, request.getfixturevalue(data), 1e-7)


def test_ridge_iterative_solver_matches_closed_form_solution(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(regressors, "NORMAL_SOLVER_SLOTS", 10)
    assert_matches_exact_ridge(spark, odd_dir, 1e-5)


@pytest.mark.parametrize(
    "changes",
    [
        lambda n: {"votes": n * n, "rate": f"{3 + n % 7 / 10}/5"},
        lambda n: {"rate": f"{3 + n % 7 / 10}/5"},
        lambda n: {"votes": n},
    ],
    ids=["one feature varies", "constant label", "constant features"],
)
def test_ridge_handles_constant_columns(spark, tmp_path, changes):
    tables.append_part_file(
        tmp_path, "listings", [tables.listing(n, **changes(n)) for n in range(40)]
    )
    assert_matches_exact_ridge(spark, str(tmp_path), 1e-7)


def test_encoded_columns_match_feature_vectors(spark, odd_dir):
    experiment = Experiment.on(frames.benchmark_frame(read_listings(spark, odd_dir)))
    holdout_df = experiment.holdout.replace("Harbour", "Nowhere", "location")
    pipeline = experiment.encoding.pipeline()
    vectors = dict(
        pipeline.transform(holdout_df).select("row_id", "features").collect()
    )
    names = encoding.slot_names(pipeline)
    for row in encoding.with_encoded_columns(holdout_df, experiment.training).collect():
        z_scores = {
            name: row[f"z_{name}"] for name in frames.BENCHMARK_NUMERIC_FEATURES
        }
        nonzero_features = {
            name: value
            for name, value in zip(names, vectors[row.row_id].toArray())
            if value
        }
        assert nonzero_features == pytest.approx(
            z_scores | dict.fromkeys(row.indicators, 1.0)
        )


def test_only_high_cardinality_features_use_shuffle_join(
    spark, odd_dir, monkeypatch, capsys
):
    expected = queries.encode_model_features(spark, odd_dir).collect()
    df = frames.benchmark_frame(read_listings(spark, odd_dir))
    sizes = encoding.CategoryTable.learn(df, count("*")).bytes_by_feature
    monkeypatch.setattr(
        joins, "BROADCAST_BYTES", max(sizes["online_order"], sizes["book_table"])
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        encoded_df = queries.encode_model_features(spark, odd_dir)
        assert_same_rows(encoded_df.collect(), expected)
        encoded_df.explain()
    shuffle_keys = set(
        re.findall(r"hashpartitioning\((\w+)#\d+, _salt", capsys.readouterr().out)
    )
    assert "location" in shuffle_keys and not shuffle_keys & {
        "online_order",
        "book_table",
    }


def test_ridge_raises_when_not_converged(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(regressors, "NORMAL_SOLVER_SLOTS", 10)
    experiment = Experiment.on(frames.benchmark_frame(read_listings(spark, odd_dir)))
    with pytest.raises(ConvergenceError):
        regressors.Ridge(max_iterations=2).fit(experiment.examples, experiment.encoding)


@pytest.mark.parametrize("group_size", [1, 10, 10_000])
def test_grouped_bootstrap_matches_row_level_bootstrap_statistics(spark, group_size):
    df = spark.range(1000 * group_size).selectExpr(
        "id % 1000 AS x", "id div 1000 % 2 AS label"
    )
    examples = Examples.of(df, ["x"])
    assert (examples.size, examples.rows) == (1000, 1000 * group_size)
    assembler = PipelineModel([VectorAssembler(inputCols=["x"], outputCol="features")])
    vectors_df = examples.vectors(assembler, partitions=3)
    samples = [
        bootstrap_sample(vectors_df, seed).drop("features").toPandas()
        for seed in (1, 2)
    ]
    assert not samples[0].equals(samples[1])
    combined = pd.concat(samples)
    weights = np.pad(combined.frequency, (0, 2000 - len(combined)))
    assert (weights.mean(), weights.var()) == pytest.approx(
        (group_size, group_size), rel=0.1
    )
    if group_size > 1:
        assert np.mean(
            combined.frequency * (combined.label - 0.5) ** 2
        ) == pytest.approx(0.25, rel=0.1)


@pytest.fixture(scope="module")
def two_causes(spark, tmp_path_factory) -> Experiment:
    """Build an experiment whose label depends only on booking and rating.

    Booking adds 2 ln 2 to the label (80% of its variance) and rating adds ln 2 (20%).
    """
    combinations = [
        ("3/5", "No", 0),
        ("4/5", "No", 1),
        ("3/5", "Yes", 3),
        ("4/5", "Yes", 7),
    ]
    rows = [
        tables.listing(n, rate=rate, book_table=booking, votes=votes)
        for n, (rate, booking, votes) in enumerate(combinations * 5)
    ]
    data_dir = tables.write_tables(tmp_path_factory.mktemp("causes"), listings=rows)
    return Experiment.on(frames.benchmark_frame(read_listings(spark, data_dir)))


def test_boosting_applies_learning_rate_from_first_round(two_causes):
    model = Boosting(rounds=4, depth=2).fit(
        two_causes.examples, two_causes.encoding.pipeline()
    )
    actual = diagnostics.error_by_round(model, two_causes).toPandas()
    expected_rmse = [
        math.log(2) * math.sqrt(1.25) * 0.9**round_no for round_no in (1, 2, 3, 4)
    ]
    assert list(actual.boosting_round) == [1, 2, 3, 4]
    assert (
        list(actual.train_rmse)
        == pytest.approx(expected_rmse)
        == list(actual.test_rmse)
    )


def test_boosting_importances_match_explained_variance(spark, two_causes):
    model = Boosting(rounds=30, depth=1).fit(
        two_causes.examples, two_causes.encoding.pipeline()
    )
    importances = dict(diagnostics.feature_importances(spark, model).collect())
    booking_importance = importances["book_table_No"] + importances["book_table_Yes"]
    assert (booking_importance, importances["clean_rate"]) == pytest.approx(
        (0.8, 0.2), abs=0.03
    )


def make_listings_df(spark, num_rows: int, **column_exprs: str):
    """Build default listings with IDs from 0, overriding columns with SQL expressions on `id`."""
    defaults = {
        name: lit(value) for name, value in tables.listing(0, dish_liked="").items()
    }
    overrides = {name: expr(sql) for name, sql in column_exprs.items()}
    return spark.range(num_rows).withColumns(
        defaults | {"row_id": col("id")} | overrides
    )


def test_rare_predictive_localities_have_nonzero_importance(spark):
    listings_df = make_listings_df(
        spark,
        120_000,
        approx_cost_for_two="string(pmod(hash(id), 1000000))",
        location="if(id < 30, concat('Rare ', id div 3), concat('Common ', id % 40))",
        votes="if(id < 30, 5000, 1)",
    )
    experiment = Experiment.on(frames.benchmark_frame(listings_df))
    assert experiment.examples.size > 90_000
    for regressor in (Boosting(rounds=1, depth=10), Forest(trees=6, depth=10)):
        model = regressor.fit(experiment.examples, experiment.encoding.pipeline())
        importances = dict(diagnostics.feature_importances(spark, model).collect())
        assert all(importances[f"location_Rare {n}"] > 0.01 for n in range(10))


@pytest.fixture(scope="module")
def full_size_runs(spark, small_dir) -> dict[str, pd.DataFrame]:
    """Run both 100-round boosting queries concurrently to save time."""
    tasks = {
        "trace": lambda: queries.boosting_error_by_round(spark, small_dir).toPandas(),
        "leaderboard": lambda: queries.votes_model_benchmark(
            spark, small_dir
        ).toPandas(),
    }
    return dict(zip(tasks, run_concurrently(spark, tasks.values())))


def test_boosting_rmse_falls_below_baseline(small_dir, full_size_runs):
    history = full_size_runs["trace"]
    assert list(history.boosting_round) == list(range(1, 101))
    assert history.train_rmse.is_monotonic_decreasing
    assert history.test_rmse.iloc[-1] < baseline_rmse(*load_train_test_split(small_dir))


@pytest.fixture(scope="module")
def leaderboard(full_size_runs) -> pd.DataFrame:
    return full_size_runs["leaderboard"].set_index("model")


@pytest.fixture(scope="module")
def residuals(spark, small_dir, leaderboard) -> pd.DataFrame:
    return queries.best_model_holdout_residuals(spark, small_dir).toPandas()


def test_benchmark_evaluates_all_models_on_holdout(small_dir, leaderboard):
    training, test = load_train_test_split(small_dir)
    assert set(zip(leaderboard.train_rows, leaderboard.test_rows)) == {
        (len(training), len(test))
    }
    expected_rmse = rmse(
        test.label, design(test, training) @ solve_exact_ridge(training)
    )
    assert leaderboard.rmse["Ridge Regression"] == pytest.approx(expected_rmse)
    assert all(
        leaderboard.rmse.drop("Ridge Regression") < baseline_rmse(training, test)
    )
    assert np.allclose(leaderboard.r2, 1 - leaderboard.rmse**2 / test.label.var(ddof=0))
    assert list(leaderboard.index[leaderboard.is_best]) == [leaderboard.r2.idxmax()]


def test_saved_best_model_reproduces_benchmark_predictions(
    spark, small_dir, leaderboard, residuals
):
    model = VotesModel.load(
        spark, store.ensure_trained_output(spark, small_dir, jobs.run_benchmark)
    )
    holdout_df = frames.benchmark_frame(read_listings(spark, small_dir)).where(
        frames.is_holdout()
    )
    predictions = model.predict(holdout_df).select("row_id", "prediction").collect()
    assert_same_rows(predictions, zip(residuals.row_id, residuals.prediction))
    assert set(residuals.model) == {leaderboard.r2.idxmax()}
    assert sorted(residuals.row_id) == sorted(
        load_train_test_split(small_dir)[1].row_id
    )
    assert list(residuals.residual) == list(residuals.label - residuals.prediction)
    assert rmse(residuals.label, residuals.prediction) == pytest.approx(
        leaderboard.rmse.min()
    )


def test_residual_histogram_matches_numpy(spark, small_dir, residuals):
    bins = (
        queries.residual_error_histogram(spark, small_dir).toPandas().sort_values("bin")
    )
    counts, edges = np.histogram(residuals.residual, bins=50)
    assert list(bins.residuals) == list(counts)
    assert np.allclose(bins.bin_low, edges[:-1]) and np.allclose(
        bins.bin_high, edges[1:]
    )


def test_residual_density_matches_gaussian_kde(spark, small_dir, residuals):
    bins = (
        queries.residual_histogram_with_density(spark, small_dir)
        .toPandas()
        .sort_values("bin")
    )
    values = residuals.residual.to_numpy()
    counts, edges = np.histogram(values, bins=50)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    distances = ((edges[:-1] + edges[1:])[:, None] / 2 - values) / bandwidth
    count_density = np.exp(-(distances**2) / 2).sum(axis=1) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    assert list(bins.residuals) == list(counts)
    assert np.allclose(bins.smoothed, count_density * np.diff(edges))


def test_rating_is_top_feature_of_best_model(spark, small_dir, leaderboard):
    top = queries.top_feature_importances(spark, small_dir).toPandas()
    training = load_train_test_split(small_dir)[0]
    assert list(top.position) == list(range(1, 11))
    assert top.feature[0] == "clean_rate"
    assert set(top.feature) < set(design(training, training).columns)
    assert top.importance.is_monotonic_decreasing and 0.5 < top.importance.sum() <= 1


def test_only_predictive_indicator_has_importance(spark, tmp_path):
    rows = tables.generate_listings(200)
    rows = [row | {"votes": 900 if row["rest_type"] == "Diner" else 3} for row in rows]
    tables.append_part_file(tmp_path, "listings", rows)
    source = ListingSource.in_folder(str(tmp_path))
    published = jobs.run_benchmark(spark, source, str(tmp_path / "benchmark"), STUMPS)
    assert published["feature_importances"].where("importance > 0").collect() == [
        ("rest_type_Diner", 1.0)
    ]


def test_ridge_as_best_model_is_saved_without_importances(spark, tmp_path):
    (tmp_path / "listings.csv").write_text(
        tables.csv_text(tables.generate_listings(200))
    )
    source = ListingSource(str(tmp_path / "absent"), str(tmp_path / "listings.csv"))
    output = str(tmp_path / "benchmark")
    published = jobs.run_benchmark(spark, source, output, STUMPS)
    assert published["leaderboard"].where("is_best").first().model == "Ridge Regression"
    assert [name for name, df in published.items() if df.isEmpty()] == [
        "feature_importances"
    ]
    assert diagnostics.coefficients(spark, VotesModel.load(spark, output)).count() > 5


@pytest.mark.parametrize(
    "row_ids", [[], [5, 10], [1, 2]], ids=["none", "holdout", "training"]
)
def test_benchmark_raises_on_empty_training_or_holdout_split(spark, tmp_path, row_ids):
    data_dir = tables.write_tables(
        tmp_path, listings=list(map(tables.listing, row_ids))
    )
    with pytest.raises(EmptyInputError):
        jobs.run_benchmark(
            spark, ListingSource.in_folder(data_dir), f"{data_dir}/benchmark", STUMPS
        )


def test_experiment_raises_when_indicators_exceed_size_limit(spark, odd_dir):
    with pytest.raises(OversizedModelError):
        Experiment.on(
            frames.benchmark_frame(read_listings(spark, odd_dir)), indicator_bytes=1000
        )


def test_target_encoding_smooths_known_categories_and_maps_unseen_to_zero(
    spark, odd_dir
):
    df = frames.benchmark_frame(read_listings(spark, odd_dir))
    pdf = df.toPandas()
    labels = pdf.label[pdf.location == "Harbour"]
    global_mean = pdf.label.mean()
    encoder = encoding.MeanLabelEncoding.learn(Examples.of(df, frames.CATEGORIES).frame)
    harbour_effect = (
        encoder.transform(df.where("location = 'Harbour'")).first().location_figure
    )
    assert global_mean + harbour_effect == pytest.approx(
        (labels.sum() + 10 * global_mean) / (len(labels) + 10)
    )
    unseen_df = encoder.transform(
        df.withColumns(dict.fromkeys(frames.CATEGORIES, lit("Unseen")))
    )
    assert list(unseen_df.first().features.toArray())[-5:] == [0] * 5


def test_deployed_forest_handles_categories_exceeding_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1 << 20)
    listings_df = make_listings_df(
        spark, 110_000, location="concat('Place ', id)", votes="int(id % 2 * 99)"
    )
    listings_df.write.parquet(str(tmp_path / "listings"))
    source = ListingSource(str(tmp_path / "listings"))
    output = str(tmp_path / "model")
    published = jobs.run_forest_training(
        spark, source, output, Forest(trees=2, depth=2)
    )
    predictions = published["predictions"].toPandas()
    assert len(predictions) == 110_000 and np.allclose(
        predictions.label, predictions.prediction
    )


def test_training_from_csv_treats_unparseable_votes_as_zero(spark, tmp_path):
    listings = [
        tables.listing(n, votes=votes)
        for n, votes in enumerate(["many", "1,204", 7, None])
    ]
    (tmp_path / "listings.csv").write_text(tables.csv_text(listings))
    source = ListingSource(exports=str(tmp_path / "listings.csv"))
    output = str(tmp_path / "model")
    published = jobs.run_forest_training(
        spark, source, output, Forest(trees=30, depth=1)
    )
    assert sorted(row.label for row in published["predictions"].collect()) == [
        0,
        0,
        math.log(8),
    ]


def test_seeded_benchmark_fits_on_training_split_only(spark, odd_dir, tmp_path):
    published = jobs.run_seeded_benchmark(
        spark, ListingSource.in_folder(odd_dir), str(tmp_path), STUMPS
    )
    actual = published["predictions"].toPandas().set_index("row_id")
    split_df = queries.seeded_train_test_split(spark, odd_dir)
    assert actual.split.to_dict() == dict(split_df.select("row_id", "split").collect())
    pdf = (
        pd.concat(load_train_test_split(odd_dir)).set_index("row_id").loc[actual.index]
    )
    training = pdf[actual.split == "train"]
    test = actual[actual.split == "test"]
    assert np.allclose(
        actual.ridge_prediction, design(pdf, training) @ solve_exact_ridge(training)
    )
    errors = {
        name: rmse(test.label, test[column])
        for name, column in PREDICTION_COLUMNS.items()
    }
    assert dict(
        published["leaderboard"].select("model", "rmse").collect()
    ) == pytest.approx(errors)
    assert set(actual.best_model) == {min(errors, key=errors.get)}


def test_best_localities_match_top_scores_per_plan(spark, odd_dir, tmp_path):
    edge_cases = tables.make_edge_case_tables()
    locations = sorted(
        {r["location"] for r in edge_cases["listings"] if r["name"] is not None}
        - {None}
    )
    variants = [
        plan | {"location": location}
        for plan in edge_cases["venue_plans"]
        for location in locations
    ]
    tables.append_part_file(
        tmp_path,
        "venue_plans",
        [plan | {"plan_id": n} for n, plan in enumerate(variants)],
    )
    model_path = store.ensure_trained_output(spark, odd_dir, jobs.run_forest_training)
    plans_df = read_table(spark, str(tmp_path), "venue_plans")
    options_by_plan = {}
    scored_df = jobs.run_plan_scoring(spark, plans_df, model_path, str(tmp_path))[
        "estimates"
    ]
    for n, _, log_votes, votes in scored_df.dropna().collect():
        option = -log_votes, variants[n]["location"], votes
        options_by_plan.setdefault(variants[n]["plan_id"], set()).add(option)
    expected = [
        (plan.plan_id, position, location, -neg_log_votes, votes, plan.log_votes)
        for plan in queries.score_venue_plans(spark, odd_dir).dropna().collect()
        for position, (neg_log_votes, location, votes) in enumerate(
            sorted(options_by_plan[plan.plan_id])[:3], 1
        )
    ]
    assert_same_rows(
        queries.best_localities_for_plans(spark, odd_dir).collect(), expected
    )


def test_deployed_forest_beats_baseline_on_unseen_listings(spark, tmp_path):
    listings = tables.generate_listings(1500)
    tables.append_part_file(tmp_path / "seen", "listings", listings[:1200])
    tables.append_part_file(tmp_path / "unseen", "listings", listings[1200:])
    output = str(tmp_path / "model")
    jobs.run_forest_training(spark, ListingSource.in_folder(tmp_path / "seen"), output)
    training_df, test_df = (
        frames.training_table(read_listings(spark, tmp_path / name))
        for name in ("seen", "unseen")
    )
    test = VotesModel.load(spark, output).predict(test_df).toPandas()
    assert rmse(test.label, test.prediction) < 0.6 * baseline_rmse(
        training_df.toPandas(), test
    )


@pytest.mark.parametrize("data", ["small_dir", "odd_dir", "unreadable_dir"])
def test_deployed_forest_beats_baseline_on_training_data(spark, request, data):
    data_dir = request.getfixturevalue(data)
    training = connect(data_dir).sql(TRAINING_FEATURE_TABLE).df().fillna(0)
    predictions = queries.train_votes_forest(spark, data_dir).toPandas()
    assert sorted(predictions.row_id) == sorted(training.row_id)
    assert predictions.prediction.between(
        training.label.min(), training.label.max()
    ).all()
    assert rmse(predictions.label, predictions.prediction) < baseline_rmse(
        training, training
    )


def test_scoring_returns_one_row_per_plan_and_flags_invalid_plans(spark, odd_dir):
    actual = queries.score_venue_plans(spark, odd_dir).collect()
    assert sorted(row.plan_id for row in actual) == [*range(24), *range(30, 39)]
    for plan_id, status, log_votes, votes in actual:
        if plan_id <= 20:
            assert (status, votes) == ("scored", int(math.expm1(log_votes)))
        else:
            assert (status, log_votes, votes) == ("invalid", None, None)


def test_plan_prediction_matches_listing_with_same_features(spark, tmp_path):
    plans = [
        tables.make_venue_plan(1, rating=2.8),
        tables.make_venue_plan(2),
        tables.make_venue_plan(3, rating=4.8),
    ]
    listings = [*tables.generate_listings(400), tables.listing(9999)]
    data_dir = tables.write_tables(tmp_path, listings=listings, venue_plans=plans)
    reference = (
        queries.train_votes_forest(spark, data_dir).where("row_id = 9999").first()
    )
    low_rated, matching, high_rated = sorted(
        queries.score_venue_plans(spark, data_dir).collect()
    )
    assert (
        low_rated.log_votes
        < matching.log_votes
        == reference.prediction
        < high_rated.log_votes
    )


def test_forest_is_independent_of_file_layout_and_fits_large_group(spark, tmp_path):
    large_group = [
        tables.listing(10_000 + n, rate="2.55/5", votes=5000) for n in range(3000)
    ]
    listings = [*tables.generate_listings(600), *large_group]
    tables.append_part_file(tmp_path / "one", "listings", listings)
    tables.write_tables(tmp_path / "two", listings=listings[::-1])

    def train_and_predict(dir_name: str) -> dict[int, float]:
        source = ListingSource.in_folder(tmp_path / dir_name)
        output = str(tmp_path / "model")
        published = jobs.run_forest_training(
            spark, source, output, Forest(trees=10, depth=6)
        )
        return dict(published["predictions"].drop("label").collect())

    predictions = train_and_predict("one")
    assert predictions == train_and_predict("two")
    assert predictions[10_000] == pytest.approx(math.log(5001), abs=0.05)


def test_scoring_raises_when_model_is_missing(spark, odd_dir, tmp_path):
    plans_df = read_table(spark, odd_dir, "venue_plans")
    with pytest.raises(MissingInputError, match="no saved model"):
        jobs.run_plan_scoring(
            spark, plans_df, str(tmp_path / "model"), str(tmp_path / "estimates")
        )


def test_cached_model_is_reused_until_listings_change(spark, tmp_path):
    data_dir = tables.write_tables(tmp_path)
    output_paths = []

    def job(session, _source, output):
        output_paths.append(output)
        return publish_tables(session, output, {})

    assert store.ensure_trained_output(
        spark, data_dir, job
    ) == store.ensure_trained_output(spark, data_dir, job)
    assert len(output_paths) == 1
    store.train(spark, data_dir, job)
    tables.append_part_file(tmp_path, "listings", [tables.listing(1)])
    store.ensure_trained_output(spark, data_dir, job)
    assert output_paths[0] == output_paths[1] != output_paths[2]
