"""Jobs that benchmark vote models, train the deployed model, and score planned outlets."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from venuelens.concurrency import run_concurrently
from venuelens.plans.market import reports as market
from venuelens.plans.modelling import benchmark, diagnostics, expansion, frames, scoring
from venuelens.plans.modelling.benchmark import Candidates, Experiment, Trial
from venuelens.plans.modelling.encoding import MeanLabelEncoding
from venuelens.plans.modelling.examples import Examples
from venuelens.plans.modelling.model import VotesModel
from venuelens.plans.modelling.regressors import Forest
from venuelens.plans.quality import strict
from venuelens.sources.listings import ListingSource
from venuelens.sources.publishing import new_version, publish_tables, write_tables
from venuelens.sources.workspace import materialize_to_parquet

log = logging.getLogger(__name__)

DEFAULT_CANDIDATES = Candidates()
DEPLOYED_FOREST = Forest(trees=40, depth=12, split_candidates=128)


def run_benchmark(
    spark: SparkSession,
    source: ListingSource,
    output: str,
    candidates: Candidates = DEFAULT_CANDIDATES,
) -> dict[str, DataFrame]:
    """Train three models and publish the best, with a leaderboard, residuals and market statistics."""
    listings = source.load(spark).snapshot(frames.SOURCE_COLUMNS)
    benchmark_df = materialize_to_parquet(
        frames.benchmark_frame(listings), "model-frame"
    )
    experiment = Experiment.on(benchmark_df, indicator_bytes=candidates.indicator_bytes)
    with new_version(spark, output) as version_dir:
        tasks = [
            lambda: _write_best_model(
                spark, version_dir, candidates.compete(experiment)
            ),
            lambda: _write_statistics(spark, version_dir, listings, benchmark_df),
        ]
        model_tables, statistics = run_concurrently(spark, tasks)
    return model_tables | statistics


def run_seeded_benchmark(
    spark: SparkSession,
    source: ListingSource,
    output: str,
    candidates: Candidates = DEFAULT_CANDIDATES,
) -> dict[str, DataFrame]:
    """Train three models on a seeded 80/20 split and publish the best, plus all their predictions."""
    listings = source.load(spark).snapshot(frames.SOURCE_COLUMNS)
    benchmark_df = frames.seeded_split(
        materialize_to_parquet(frames.benchmark_frame(listings), "model-frame")
    )
    experiment = Experiment.on(
        benchmark_df, col("split") == "test", candidates.indicator_bytes
    )
    trials = candidates.compete(experiment)
    outputs = {
        "predictions": lambda: benchmark.compare_predictions(benchmark_df, trials)
    }
    with new_version(spark, output) as version_dir:
        return _write_best_model(spark, version_dir, trials) | write_tables(
            spark, version_dir, outputs
        )


def run_forest_training(
    spark: SparkSession,
    source: ListingSource,
    output: str,
    forest: Forest = DEPLOYED_FOREST,
) -> dict[str, DataFrame]:
    """Fit the deployed forest on all listings and publish it, replacing the previous version.

    The returned `predictions` come from the reloaded model, so they verify the saved artifact.
    Non-numeric vote values in exports are treated as 0.
    """
    listings = source.load(spark).snapshot(frames.SOURCE_COLUMNS, unreadable_votes=0)
    # A feature stays null after imputation only if it is null in every row, so any constant works.
    training_df = frames.training_table(listings).fillna(0, frames.NUMERIC_FEATURES)
    examples = Examples.of(training_df, [*frames.NUMERIC_FEATURES, *frames.CATEGORIES])
    model = forest.fit(examples, MeanLabelEncoding.learn(examples.frame))
    with new_version(spark, output) as version_dir:
        model.save(spark, version_dir)
    predictions = VotesModel.load(spark, output).predict(training_df)
    return {"predictions": predictions.select("row_id", "label", "prediction")}


def run_plan_scoring(
    spark: SparkSession, plans: DataFrame, model: str, output: str
) -> dict[str, DataFrame]:
    """Score each planned outlet with a saved model and publish the vote estimates."""
    saved_model = VotesModel.load(spark, model)
    features = scoring.plan_features(plans).distinct()
    return publish_tables(
        spark, output, {"estimates": lambda: scoring.estimates(features, saved_model)}
    )


def run_expansion_advice(
    spark: SparkSession,
    source: ListingSource,
    plans: DataFrame,
    model: str,
    output: str,
) -> dict[str, DataFrame]:
    """Publish the top three localities for each plan, ranked by a saved model's predicted votes."""
    saved_model = VotesModel.load(spark, model)
    features = scoring.plan_features(plans)
    localities = expansion.distinct_localities(
        source.load(spark).snapshot(["name", "location"])
    )
    outputs = {
        "best_localities": lambda: expansion.best_localities(
            features, localities, saved_model
        )
    }
    return publish_tables(spark, output, outputs)


def _write_best_model(
    spark: SparkSession, version_dir: str, trials: Sequence[Trial]
) -> dict[str, DataFrame]:
    best = benchmark.select_best_trial(trials)
    log.info(
        "%s predicts the held-out votes best, with an RMSE of %.4f",
        best.name,
        best.rmse,
    )
    best.model.save(spark, version_dir)
    residuals = diagnostics.residuals(best.predictions, best.name)
    outputs = {
        "leaderboard": lambda: benchmark.leaderboard(spark, trials),
        "residuals": lambda: residuals,
        "residual_histogram": lambda: diagnostics.smoothed_residual_histogram(
            residuals
        ),
        "feature_importances": lambda: diagnostics.feature_importances(
            spark, best.model
        ),
    }
    return write_tables(spark, version_dir, outputs)


def _write_statistics(
    spark: SparkSession, version_dir: str, listings: DataFrame, benchmark_df: DataFrame
) -> dict[str, DataFrame]:
    outputs = {
        "retention": lambda: strict.retention(listings),
        "summary_statistics": lambda: market.describe(listings),
        "booking_test": lambda: market.booking_rating_test(listings),
        "cost_histogram": lambda: market.cost_histogram(listings),
        "top_vote_markets": lambda: market.top_vote_markets(listings),
        "feature_correlations": lambda: diagnostics.feature_correlations(benchmark_df),
        "cost_rating_sample": lambda: diagnostics.cost_rating_sample(benchmark_df),
    }
    return write_tables(spark, version_dir, outputs)
