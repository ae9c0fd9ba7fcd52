"""Prediction and persistence for a fitted vote model and its preprocessing."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from venuelens.concurrency import run_concurrently
from venuelens.errors import MissingInputError
from venuelens.plans.modelling.encoding import MeanLabelEncoding, Preprocessing
from venuelens.plans.modelling.trees import TreeEnsemble
from venuelens.sources import filesystem
from venuelens.sources.publishing import find_latest_version

MODEL_FOLDER = "model"
INDICATORS = "indicators"
MEAN_LABELS = "mean-labels"
REGRESSOR = "regressor"
TREES = "trees"


@dataclass(frozen=True)
class VotesModel:
    """A fitted preprocessing step and regressor that predict ln(1 + votes)."""

    preprocessing: Preprocessing
    regressor: PipelineModel | TreeEnsemble

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column to a batch or streaming DataFrame. Features must be non-null."""
        scored = self.regressor.transform(self.preprocessing.transform(df))
        return scored.select(*df.columns, col("prediction").alias(output_col))

    def save(self, spark: SparkSession, version_dir: str) -> None:
        """Save the preprocessing and regressor to the version directory being published."""
        encoding_subdir = (
            MEAN_LABELS
            if isinstance(self.preprocessing, MeanLabelEncoding)
            else INDICATORS
        )
        model_dir = f"{version_dir}/{MODEL_FOLDER}"
        save_preprocessing = partial(
            self.preprocessing.save, f"{model_dir}/{encoding_subdir}"
        )
        save_regressor = partial(self.regressor.save, f"{model_dir}/{REGRESSOR}")
        if isinstance(self.regressor, TreeEnsemble):
            save_regressor = partial(self.regressor.save, spark, f"{model_dir}/{TREES}")
        run_concurrently(spark, [save_preprocessing, save_regressor])

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> "VotesModel":
        """Load the latest model published to `output` by a training or benchmark job."""
        version_dir = find_latest_version(spark, output)
        model_dir = f"{version_dir}/{MODEL_FOLDER}"
        if version_dir is not None and filesystem.exists(spark, f"{model_dir}/{TREES}"):
            load_regressor = partial(TreeEnsemble.load, spark, f"{model_dir}/{TREES}")
        elif version_dir is not None and filesystem.exists(
            spark, f"{model_dir}/{REGRESSOR}"
        ):
            load_regressor = partial(PipelineModel.load, f"{model_dir}/{REGRESSOR}")
        else:
            raise MissingInputError(
                f"There is no saved model at {output}. Train one first."
            )
        load_preprocessing = partial(PipelineModel.load, f"{model_dir}/{INDICATORS}")
        if filesystem.exists(spark, f"{model_dir}/{MEAN_LABELS}"):
            load_preprocessing = partial(
                MeanLabelEncoding.load, spark, f"{model_dir}/{MEAN_LABELS}"
            )
        return cls(*run_concurrently(spark, [load_preprocessing, load_regressor]))
