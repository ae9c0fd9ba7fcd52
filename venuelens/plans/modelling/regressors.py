"""Ridge regression, random forest and gradient boosting estimators.

Ridge uses `pyspark.ml`. The tree models use the aggregations in `growing` instead, because Spark's
tree learners scan every one-hot feature of every example at every level, including zeros.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark import RDD
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from venuelens.concurrency import run_concurrently
from venuelens.errors import ConvergenceError
from venuelens.operators.sampling import SEED
from venuelens.plans.modelling.blocks import (
    Block,
    drawn,
    in_blocks,
    to_arrow_compatible,
)
from venuelens.plans.modelling.encoding import (
    IndicatorEncoding,
    Preprocessing,
    slot_layout,
)
from venuelens.plans.modelling.examples import Examples
from venuelens.plans.modelling.growing import fit_bagged_trees, fit_boosted_trees
from venuelens.plans.modelling.model import VotesModel
from venuelens.plans.modelling.trees import FeatureLayout, TreeEnsemble

FEWEST_EXAMPLES_PER_TASK = 25_000

# Approximate sample size for finding candidate numeric thresholds. Splits are chosen on all examples.
THRESHOLD_SAMPLE = 32_768

# Maximum number of features supported by Spark's normal equation solver.
NORMAL_SOLVER_SLOTS = 4096


@dataclass(frozen=True)
class Ridge:
    """Minimises the sum of squared errors plus `penalty` times the sum of squared coefficients."""

    penalty: float = 1.0
    max_iterations: int = 2000

    def fit(self, examples: Examples, encoding: IndicatorEncoding) -> VotesModel:
        """Fit on the non-constant features; the unpenalised intercept absorbs constant ones."""
        feature_indices = encoding.varying_slots() or [0]
        use_normal_solver = len(feature_indices) <= NORMAL_SOLVER_SLOTS
        regression = LinearRegression(
            featuresCol="varying_features",
            weightCol="frequency",
            regParam=self.penalty * _penalty_unit(examples.frame, use_normal_solver),
            standardization=False,
            solver="normal" if use_normal_solver else "l-bfgs",
            maxIter=self.max_iterations,
            tol=1e-14,
        )
        slicer = VectorSlicer(
            inputCol="features", outputCol="varying_features", indices=feature_indices
        )
        preprocessing = encoding.pipeline()
        fitted = Pipeline(stages=[slicer, regression]).fit(
            preprocessing.transform(examples.frame)
        )
        if fitted.stages[-1].summary.totalIterations >= self.max_iterations:
            raise ConvergenceError(
                f"The ridge did not settle in {self.max_iterations} iterations."
            )
        return VotesModel(preprocessing, fitted)


@dataclass(frozen=True)
class PackedExamples:
    """Training examples partitioned into `blocks`, plus a `sample` for finding split thresholds."""

    examples: Examples
    preprocessing: Preprocessing
    layout: FeatureLayout
    blocks: RDD[Block]
    sample: Block

    @classmethod
    def of(
        cls, examples: Examples, preprocessing: Preprocessing, seed: int
    ) -> "PackedExamples":
        """Encode and persist the examples for reuse by tree models with the same seed."""
        spark = examples.frame.sparkSession
        layout = slot_layout(preprocessing)
        max_partitions = math.ceil(examples.size / FEWEST_EXAMPLES_PER_TASK)
        num_partitions = min(max_partitions, spark.sparkContext.defaultParallelism)
        hash_bucket = pmod(xxhash64(lit(seed), *examples.features), lit(examples.size))
        sampled = replace(
            examples, frame=examples.frame.filter(hash_bucket < THRESHOLD_SAMPLE)
        )
        tasks = [
            lambda: in_blocks(examples.vectors(preprocessing, num_partitions), layout),
            lambda: Block.of(
                to_arrow_compatible(sampled.vectors(preprocessing, 1)).toArrow(), layout
            ),
        ]
        return cls(examples, preprocessing, layout, *run_concurrently(spark, tasks))


@dataclass(frozen=True)
class Forest:
    """Bagged regression trees that consider every feature at every split.

    `split_candidates` is the number of bins per continuous feature.
    """

    trees: int
    depth: int
    seed: int = SEED
    split_candidates: int = 64

    def fit(self, examples: Examples, preprocessing: Preprocessing) -> VotesModel:
        """Pack the examples into blocks and fit the forest."""
        return self.grow(PackedExamples.of(examples, preprocessing, self.seed))

    def grow(self, packed: PackedExamples) -> VotesModel:
        """Fit each tree on its own bootstrap sample, or on all rows if that sample is empty."""
        layout, sample = packed.layout, packed.sample
        seeds = [
            seed if np.any(drawn(sample.figures, seed)[0]) else None
            for seed in range(self.seed, self.seed + self.trees)
        ]
        tree_specs = [
            (sample.grid(layout, self.split_candidates, seed), seed) for seed in seeds
        ]
        trees = fit_bagged_trees(
            packed.blocks, packed.examples.size, tree_specs, self.depth
        )
        return VotesModel(
            packed.preprocessing, TreeEnsemble(layout, trees, is_averaged=True)
        )


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees initialised with the mean label. `rate` is the learning rate."""

    rounds: int = 100
    rate: float = 0.1
    depth: int = 6
    seed: int = SEED
    split_candidates: int = 64

    def fit(self, examples: Examples, preprocessing: Preprocessing) -> VotesModel:
        """Pack the examples into blocks and fit the boosted trees."""
        return self.grow(PackedExamples.of(examples, preprocessing, self.seed))

    def grow(self, packed: PackedExamples) -> VotesModel:
        """Fit one tree per round, checkpointing residuals to limit recomputation on executor loss."""
        spark = packed.examples.frame.sparkSession
        layout = packed.layout
        grid = packed.sample.grid(layout, self.split_candidates, seed=None)
        trees = fit_boosted_trees(
            spark, packed.blocks, grid, self.rounds, self.rate, self.depth
        )
        return VotesModel(
            packed.preprocessing, TreeEnsemble(layout, trees, is_averaged=False)
        )


def _penalty_unit(examples: DataFrame, use_normal_solver: bool) -> float:
    """Return the `regParam` equivalent to a penalty of 1 on the sum of squared errors.

    Spark averages the errors and scales them by the label's standard deviation, using the
    population variance in the normal equation solver and the unbiased sample variance in L-BFGS.
    """
    weight = col("frequency").cast("double")
    label = col("label")
    weight_sum, weight_sq_sum, label_sum, label_sq_sum = examples.agg(
        F.sum(weight),
        F.sum(weight * weight),
        F.sum(weight * label),
        F.sum(weight * label * label),
    ).first()
    sum_sq_dev = max(label_sq_sum - label_sum * label_sum / weight_sum, 0.0)
    return (
        math.sqrt(
            sum_sq_dev
            / (
                weight_sum
                if use_normal_solver
                else weight_sum - weight_sq_sum / weight_sum
            )
        )
        / weight_sum
    )
