"""Fit three model types on the same training set and compare them on the holdout set."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt, try_divide, var_pop

from venuelens.concurrency import run_concurrently
from venuelens.errors import EmptyInputError
from venuelens.operators.reshaping import literal_frame
from venuelens.plans.modelling.encoding import INDICATOR_BUDGET_BYTES, IndicatorEncoding
from venuelens.plans.modelling.examples import Examples
from venuelens.plans.modelling.frames import (
    BENCHMARK_NUMERIC_FEATURES,
    CATEGORIES,
    is_holdout,
)
from venuelens.plans.modelling.model import VotesModel
from venuelens.plans.modelling.regressors import Boosting, Forest, PackedExamples, Ridge
from venuelens.sources.workspace import materialize_to_parquet

RIDGE = "Ridge Regression"
FOREST = "Random Forest"
BOOSTING = "Gradient Boosting"
PREDICTION_COLUMNS = {
    RIDGE: "ridge_prediction",
    FOREST: "forest_prediction",
    BOOSTING: "boosting_prediction",
}


@dataclass(frozen=True)
class Trial:
    """A fitted model with its materialised holdout predictions and metrics.

    `r2` is None if the holdout labels are constant.
    """

    name: str
    model: VotesModel
    predictions: DataFrame
    train_rows: int
    test_rows: int
    r2: float | None
    rmse: float


@dataclass(frozen=True)
class Experiment:
    """A train/holdout split, with the encoding and examples derived from the training set only."""

    training: DataFrame
    holdout: DataFrame
    encoding: IndicatorEncoding
    examples: Examples

    @classmethod
    def on(
        cls,
        df: DataFrame,
        holdout_condition: Column | None = None,
        indicator_bytes: int = INDICATOR_BUDGET_BYTES,
    ) -> "Experiment":
        """Split off a holdout set (every fifth row id by default) and prepare the training set."""
        holdout_condition = (
            is_holdout() if holdout_condition is None else holdout_condition
        )
        train_df = df.filter(~holdout_condition)
        examples = Examples.of(train_df, [*BENCHMARK_NUMERIC_FEATURES, *CATEGORIES])
        encoding = IndicatorEncoding.learn(examples.frame, indicator_bytes)
        return cls(train_df, df.filter(holdout_condition), encoding, examples)

    def trial(self, name: str, model: VotesModel) -> Trial:
        """Evaluate a model on the holdout set."""
        scored_df = model.predict(self.holdout).select("row_id", "label", "prediction")
        predictions_df = materialize_to_parquet(scored_df, "holdout-predictions")
        mse = avg(F.pow(col("label") - col("prediction"), 2))
        r2 = 1 - try_divide(mse, var_pop("label"))
        metrics = predictions_df.agg(count("*"), r2, sqrt(mse)).first()
        return Trial(name, model, predictions_df, self.examples.rows, *metrics)


@dataclass(frozen=True)
class Candidates:
    """The models to benchmark and the per-machine memory budget for their one-hot encoding."""

    ridge: Ridge = Ridge()
    forest: Forest = Forest(trees=100, depth=15)
    boosting: Boosting = Boosting()
    indicator_bytes: int = INDICATOR_BUDGET_BYTES

    def compete(self, experiment: Experiment) -> list[Trial]:
        """Fit and evaluate all three models concurrently; boosting alone leaves most cores idle."""
        if experiment.holdout.isEmpty():
            raise EmptyInputError("No listing is held out to compare the models on.")
        examples = experiment.examples
        encoding = experiment.encoding
        evaluate = experiment.trial
        spark = examples.frame.sparkSession
        pipeline = encoding.pipeline()

        def run_tree_trials() -> list[Trial]:
            seeds = {self.forest.seed, self.boosting.seed}
            packed_by_seed = {
                seed: PackedExamples.of(examples, pipeline, seed) for seed in seeds
            }
            tree_tasks = [
                lambda: evaluate(
                    FOREST, self.forest.grow(packed_by_seed[self.forest.seed])
                ),
                lambda: evaluate(
                    BOOSTING, self.boosting.grow(packed_by_seed[self.boosting.seed])
                ),
            ]
            return run_concurrently(spark, tree_tasks)

        tasks = [
            lambda: evaluate(RIDGE, self.ridge.fit(examples, encoding)),
            run_tree_trials,
        ]
        ridge_trial, tree_trials = run_concurrently(spark, tasks)
        return [ridge_trial, *tree_trials]


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the lowest RMSE (and so the highest R-squared), the first if tied."""
    return min(trials, key=lambda trial: trial.rmse)


def compare_predictions(df: DataFrame, trials: Sequence[Trial]) -> DataFrame:
    """Return each row's `split` and `label`, every model's prediction, and the `best_model`.

    All trials must come from the same experiment, so that they share an encoding.
    """
    prediction_columns = [PREDICTION_COLUMNS[trial.name] for trial in trials]
    df = trials[0].model.preprocessing.transform(df)
    for trial, column in zip(trials, prediction_columns):
        df = trial.model.regressor.transform(df).withColumnRenamed("prediction", column)
    best_model = lit(select_best_trial(trials).name).alias("best_model")
    return df.select("row_id", "split", "label", *prediction_columns, best_model)


def leaderboard(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row of metrics per trial, flagging the best with `is_best`."""
    best_trial = select_best_trial(trials)
    return literal_frame(
        spark,
        [
            (t.name, t.train_rows, t.test_rows, t.r2, t.rmse, t is best_trial)
            for t in trials
        ],
        model="string",
        train_rows="bigint",
        test_rows="bigint",
        r2="double",
        rmse="double",
        is_best="boolean",
    )
