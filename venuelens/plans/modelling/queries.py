"""Feature, training and scoring queries for the vote models, run against a data directory.

`votes_model_benchmark` and `train_votes_forest` always retrain and save their model to the
application's scratch directory. Queries that depend on those models read the saved output, and
train first if the application has no model for the current listings.
"""

from pyspark.sql import DataFrame, SparkSession

from venuelens.plans.modelling import diagnostics, frames, jobs, store
from venuelens.plans.modelling.benchmark import Experiment
from venuelens.plans.modelling.encoding import with_encoded_columns
from venuelens.plans.modelling.regressors import Boosting, Ridge
from venuelens.sources.listings import ListingSource
from venuelens.sources.publishing import read_published
from venuelens.sources.tables import read_listings, read_table
from venuelens.sources.workspace import new_scratch_path, materialize_to_parquet


def training_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten features and the label used to train the deployed forest."""
    return frames.training_table(read_listings(spark, sf_dir)).drop("votes")


def benchmark_model_frame(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the complete, strictly cleaned rows used to compare candidate models."""
    return _load_benchmark_frame(spark, sf_dir).drop("votes")


def model_feature_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pairwise correlations among the numeric features and votes."""
    return diagnostics.feature_correlations(_load_benchmark_frame(spark, sf_dir))


def sample_cost_rating_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a reproducible sample of 3,000 benchmark rows for rating vs. cost scatter plots."""
    return diagnostics.cost_rating_sample(_load_benchmark_frame(spark, sf_dir))


def seeded_train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an exact, reproducible 80/20 random train/test split of the benchmark rows."""
    return frames.seeded_split(_load_benchmark_frame(spark, sf_dir)).select(
        "row_id", "label", "split"
    )


def encode_model_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the benchmark rows with standardised numeric features and one-hot encoded categories."""
    benchmark_df = _load_benchmark_frame(spark, sf_dir)
    encoded = with_encoded_columns(
        benchmark_df, training=benchmark_df.filter(~frames.is_holdout())
    )
    scaled_cols = (f"z_{name}" for name in frames.BENCHMARK_NUMERIC_FEATURES)
    return encoded.select(
        "row_id", frames.is_holdout().alias("is_holdout"), *scaled_cols, "indicators"
    )


def ridge_votes_coefficients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a ridge regression on log votes and return its coefficients."""
    experiment = Experiment.on(_load_benchmark_frame(spark, sf_dir))
    return diagnostics.coefficients(
        spark, Ridge().fit(experiment.examples, experiment.encoding)
    )


def boosting_error_by_round(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training and holdout error after each of 100 boosting rounds."""
    experiment = Experiment.on(
        materialize_to_parquet(_load_benchmark_frame(spark, sf_dir), "model-frame")
    )
    model = Boosting().fit(experiment.examples, experiment.encoding.pipeline())
    return diagnostics.error_by_round(model, experiment)


def votes_model_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train ridge, forest and boosting models, save the best, and return their holdout metrics."""
    return store.train(spark, sf_dir, jobs.run_benchmark)["leaderboard"]


def seeded_benchmark_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train all three models on the seeded 80/20 split and score every row with each."""
    return store.train(spark, sf_dir, jobs.run_seeded_benchmark)["predictions"]


def best_model_holdout_residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return actual, predicted and residual holdout log votes for the best benchmark model."""
    return _benchmark_table(spark, sf_dir, "residuals")


def residual_error_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a histogram of the best benchmark model's holdout residuals in 50 equal-width bins."""
    return diagnostics.residual_histogram(best_model_holdout_residuals(spark, sf_dir))


def residual_histogram_with_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 50-bin holdout residual histogram with expected counts from a density estimate."""
    return _benchmark_table(spark, sf_dir, "residual_histogram")


def top_feature_importances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the best benchmark model's ten most important features, or no rows if it is ridge."""
    return diagnostics.top_features(
        _benchmark_table(spark, sf_dir, "feature_importances")
    )


def train_votes_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save the deployed forest, and return its predictions on the training set."""
    return store.train(spark, sf_dir, jobs.run_forest_training)["predictions"]


def score_venue_plans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict votes for every planned outlet using the saved forest."""
    plans = read_table(spark, sf_dir, "venue_plans")
    model_path = store.ensure_trained_output(spark, sf_dir, jobs.run_forest_training)
    return jobs.run_plan_scoring(
        spark, plans, model_path, new_scratch_path(spark, "plans")
    )["estimates"]


def best_localities_for_plans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each planned outlet's top three localities by the saved forest's predicted votes."""
    tables = jobs.run_expansion_advice(
        spark,
        ListingSource.in_folder(sf_dir),
        read_table(spark, sf_dir, "venue_plans"),
        store.ensure_trained_output(spark, sf_dir, jobs.run_forest_training),
        new_scratch_path(spark, "expansion"),
    )
    return tables["best_localities"]


def _benchmark_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    return read_published(
        spark,
        store.ensure_trained_output(spark, sf_dir, jobs.run_benchmark),
        table_name,
    )


def _load_benchmark_frame(spark: SparkSession, sf_dir: str) -> DataFrame:
    return frames.benchmark_frame(read_listings(spark, sf_dir))
