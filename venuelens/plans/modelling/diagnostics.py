"""Vote model diagnostics: coefficients, importances, residuals and feature correlations."""

import math
from functools import partial
from itertools import count
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from venuelens.concurrency import run_concurrently
from venuelens.operators.charts import histogram, smoothed_histogram
from venuelens.operators.ranking import top_k
from venuelens.operators.reshaping import literal_frame
from venuelens.operators.sampling import seeded_sample
from venuelens.operators.statistics import correlation_matrix
from venuelens.plans.modelling.benchmark import Experiment
from venuelens.plans.modelling.encoding import slot_names
from venuelens.plans.modelling.frames import BENCHMARK_NUMERIC_FEATURES, CATEGORIES
from venuelens.plans.modelling.model import VotesModel
from venuelens.plans.modelling.trees import TreeEnsemble

RESIDUAL_BINS = 50


def feature_correlations(benchmark_df: DataFrame) -> DataFrame:
    """Return the correlation matrix of the numeric benchmark features and untransformed votes."""
    return correlation_matrix(benchmark_df, [*BENCHMARK_NUMERIC_FEATURES, "votes"])


def cost_rating_sample(benchmark_df: DataFrame, size: int = 3000) -> DataFrame:
    """Return a deterministic sample of the benchmark data for rating vs cost scatter plots."""
    points_df = benchmark_df.select(
        "row_id", "clean_cost", "clean_rate", "cuisine_count", "online_order"
    )
    return seeded_sample(points_df, "row_id", size)


def residuals(predictions_df: DataFrame, model_name: str) -> DataFrame:
    """Return each row's label, prediction and `residual` (label minus prediction)."""
    return predictions_df.select(
        "row_id",
        lit(model_name).alias("model"),
        "label",
        "prediction",
        (col("label") - col("prediction")).alias("residual"),
    )


def residual_histogram(residuals_df: DataFrame, bins: int = RESIDUAL_BINS) -> DataFrame:
    """Return an equal-width histogram of residuals; empty with fewer than two distinct values."""
    histogram_df = histogram(_residual_values(residuals_df), [], bins, "residuals")
    return histogram_df.filter(col("bin_low") < col("bin_high"))


def smoothed_residual_histogram(
    residuals_df: DataFrame, bins: int = RESIDUAL_BINS
) -> DataFrame:
    """Return the residual histogram with a smoothed curve, to help spot bias or heavy tails."""
    return smoothed_histogram(_residual_values(residuals_df), bins, "residuals")


def coefficients(spark: SparkSession, ridge_model: VotesModel) -> DataFrame:
    """Return the intercept and each feature's coefficient, which is 0 for constant features."""
    slicer, regression = ridge_model.regressor.stages
    coef_by_slot = dict(zip(slicer.getIndices(), regression.coefficients.toArray()))
    coef_by_name = {
        name: coef_by_slot.get(slot, 0.0)
        for slot, name in enumerate(slot_names(ridge_model.preprocessing))
    }
    # Moving a constant from a feature's one-hot coefficients to the intercept changes no
    # prediction, so on large datasets the solver barely constrains that offset. Centre the
    # coefficients to sum to zero, which minimises the penalty.
    intercept = regression.intercept
    for category in CATEGORIES:
        indicators = [name for name in coef_by_name if name.startswith(f"{category}_")]
        offset = fmean(coef_by_name[name] for name in indicators)
        coef_by_name |= {name: coef_by_name[name] - offset for name in indicators}
        intercept += offset
    rows = [("intercept", intercept), *coef_by_name.items()]
    return literal_frame(spark, rows, feature="string", coefficient="double")


def feature_importances(spark: SparkSession, model: VotesModel) -> DataFrame:
    """Return each feature's share of the squared error reduction; empty for non-tree models."""
    rows = []
    if isinstance(model.regressor, TreeEnsemble):
        rows = zip(slot_names(model.preprocessing), model.regressor.importances())
    return literal_frame(spark, rows, feature="string", importance="double")


def top_features(importances_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` features by importance, breaking ties by name in code-point order."""
    return top_k(importances_df, [desc("importance"), "feature"], k)


def error_by_round(boosted_model: VotesModel, experiment: Experiment) -> DataFrame:
    """Return the training and holdout RMSE after each boosting round."""
    examples = experiment.examples

    def compute_staged_rmse(
        weighted_df: DataFrame, irreducible_mse: float
    ) -> list[float | None]:
        staged_mse = boosted_model.regressor.running_errors(
            boosted_model.preprocessing.transform(weighted_df)
        )
        return [
            None if mse is None else math.sqrt(mse + irreducible_mse)
            for mse in staged_mse
        ]

    tasks = [
        partial(compute_staged_rmse, examples.frame, examples.scatter),
        partial(
            compute_staged_rmse, experiment.holdout.withColumn("frequency", lit(1)), 0.0
        ),
    ]
    spark = examples.frame.sparkSession
    _, *rounds = zip(count(), *run_concurrently(spark, tasks))
    return literal_frame(
        spark, rounds, boosting_round="int", train_rmse="double", test_rmse="double"
    )


def _residual_values(residuals_df: DataFrame) -> DataFrame:
    """Give each residual a frequency of 1; duplicates are too rare to justify a shuffle."""
    return residuals_df.select(
        col("residual").alias("value"), lit(1).alias("frequency")
    )
