"""One-hot and target encoders that build a `features` vector, both fitted on training rows only.

`IndicatorEncoding` gives every category its own slot, and so its own coefficient or importance.
`MeanLabelEncoding` gives each categorical feature one slot. It keeps its categories in a lookup
table that scales to any cardinality, so it is used for the model trained on the full dataset.
"""

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    col,
    concat,
    count,
    expr,
    lit,
    octet_length,
    struct,
    when,
)

from venuelens.concurrency import run_concurrently
from venuelens.errors import OversizedModelError
from venuelens.operators import joins
from venuelens.operators.reshaping import stack_columns
from venuelens.operators.statistics import moments
from venuelens.operators.tallies import weighted_count, weighted_mean, tally
from venuelens.plans.modelling.frames import (
    BENCHMARK_NUMERIC_FEATURES,
    CATEGORIES,
    NUMERIC_FEATURES,
)
from venuelens.plans.modelling.trees import SLOT_VALUES, FeatureLayout
from venuelens.sources.workspace import materialize_to_parquet

# The one-hot vocabulary is part of the model, so it must fit in memory on every executor.
INDICATOR_BUDGET_BYTES = 256 << 20

# Per-category overhead in a lookup table, excluding the string itself.
BYTES_PER_CATEGORY = 100

# Weight of the prior, in rows, when shrinking a category's mean label towards the global mean.
CATEGORY_SMOOTHING = 10.0

INDICATORS_SQL = (
    "array(" + ", ".join(f"'{name}_' || {name}" for name in CATEGORIES) + ")"
)


@dataclass(frozen=True)
class Scale:
    """Mean and population standard deviation of a numeric feature; `mean` is None without data."""

    mean: float | None
    deviation: float

    def applied_to(self, column: str) -> str:
        """Return SQL that standardises the column; a constant column is only centred."""
        mean = "NULL" if self.mean is None else f"{self.mean!r}D"
        return f"({column} - {mean}) / {self.deviation or 1.0!r}D"


class CategoryTable:
    """A lookup table of any size with one statistic (`figure`) per `feature` and `value`."""

    def __init__(self, table: DataFrame):
        self.table = table
        size_bytes = F.sum(octet_length("value") + BYTES_PER_CATEGORY)
        self.bytes_by_feature = dict(table.groupBy("feature").agg(size_bytes).collect())

    @classmethod
    def learn(cls, df: DataFrame, agg_expr: Column) -> "CategoryTable":
        """Build the lookup table by evaluating `agg_expr` for each category."""
        unpivoted_df = df.select(
            "*", stack_columns({name: name for name in CATEGORIES}, "feature", "value")
        )
        stats_df = unpivoted_df.groupBy("feature", "value").agg(
            agg_expr.alias("figure")
        )
        return cls(materialize_to_parquet(stats_df, "categories"))

    def looked_up(self, df: DataFrame) -> DataFrame:
        """Add `<feature>_figure` for each categorical feature, with null for unseen values.

        Each feature is joined separately, so a Yes/No feature is broadcast whatever the cardinality
        of the others. In batch jobs, a lookup too large to broadcast is salted to handle skew.
        """
        salt_source = struct(*df.columns)
        for name in CATEGORIES:
            lookup_df = self.table.filter(col("feature") == name)
            lookup_df = lookup_df.select(
                col("value").alias(name), col("figure").alias(f"{name}_figure")
            )
            if self.bytes_by_feature.get(name, 0) <= joins.BROADCAST_BYTES:
                df = df.join(broadcast(lookup_df), name, "left")
            elif df.isStreaming:
                df = df.join(lookup_df, name, "left")
            else:
                df = joins.salted_join(df, lookup_df, name, salt_source, "left")
        return df


@dataclass(frozen=True)
class IndicatorEncoding:
    """Standardised numeric features, followed by one-hot indicators named `<column>_<value>`.

    A category not seen in training sets no indicator.
    """

    scales: Mapping[str, Scale]
    categories: Mapping[str, Collection[str]]

    @classmethod
    def learn(
        cls, examples: DataFrame, budget_bytes: int = INDICATOR_BUDGET_BYTES
    ) -> "IndicatorEncoding":
        """Fit the numeric scales and collect the categories from the weighted training examples.

        Raises `OversizedModelError` before collecting the categories if they exceed the budget.
        """
        fit_scales = partial(_fit_scales, examples)
        collect_categories = partial(_collect_categories, examples, budget_bytes)
        return cls(
            *run_concurrently(examples.sparkSession, [fit_scales, collect_categories])
        )

    def varying_slots(self) -> list[int]:
        """Return the vector slots that are not constant across the training set."""
        varying_mask = [scale.deviation > 0 for scale in self.scales.values()]
        varying_mask += [
            len(values) > 1 for values in self.categories.values() for _ in values
        ]
        return [slot for slot, is_varying in enumerate(varying_mask) if is_varying]

    def pipeline(self) -> PipelineModel:
        """Return the encoding as pipeline stages that can be saved with a model."""
        numeric_sql = ", ".join(_standardised_sql(self.scales))
        statement = (
            f"SELECT *, {numeric_sql}, {INDICATORS_SQL} AS indicators FROM __THIS__"
        )
        vocabulary = [
            f"{name}_{value}"
            for name, values in self.categories.items()
            for value in values
        ]
        input_columns = [*(f"z_{name}" for name in self.scales), "indicator_slots"]
        return PipelineModel(
            [
                SQLTransformer(statement=statement),
                CountVectorizerModel.from_vocabulary(
                    vocabulary, "indicators", "indicator_slots"
                ),
                VectorAssembler(inputCols=input_columns, outputCol="features"),
            ]
        )


@dataclass(frozen=True)
class MeanLabelEncoding:
    """Unscaled numeric features, followed by target-encoded categorical features.

    Each category is encoded as its smoothed mean label minus the global mean. Under squared error,
    the optimal binary split of categories follows the order of their means (Fisher, 1958), so one
    threshold separates whole groups of categories. Unseen categories are treated as average.
    """

    effects: CategoryTable

    @classmethod
    def learn(cls, examples: DataFrame) -> "MeanLabelEncoding":
        """Fit the target encoding on the weighted training examples."""
        global_mean = round(examples.agg(weighted_mean("label")).first()[0], 9)
        deviation_sum = F.sum((col("label") - global_mean) * col("frequency"))
        effect = F.round(deviation_sum / (weighted_count() + CATEGORY_SMOOTHING), 9)
        return cls(CategoryTable.learn(examples, effect))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MeanLabelEncoding":
        """Load an encoding written by `save`."""
        return cls(CategoryTable(spark.read.parquet(path)))

    def save(self, path: str) -> None:
        """Write the categories as a Parquet table."""
        self.effects.table.write.parquet(path)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `features` vector, and a `SLOT_VALUES` array with the same values."""
        encoded_columns = [f"{name}_figure" for name in CATEGORIES]
        assembler = VectorAssembler(
            inputCols=[*NUMERIC_FEATURES, *encoded_columns], outputCol="features"
        )
        values = array(*(col(name).cast("double") for name in assembler.getInputCols()))
        encoded_df = assembler.transform(
            self.effects.looked_up(df).fillna(0.0, encoded_columns)
        )
        return encoded_df.withColumn(SLOT_VALUES, values)


Preprocessing = PipelineModel | MeanLabelEncoding


def slot_names(indicator_pipeline: PipelineModel) -> list[str]:
    """Return the feature name for each slot of the vector built by `IndicatorEncoding.pipeline`."""
    _, vectoriser, _ = indicator_pipeline.stages
    return [*BENCHMARK_NUMERIC_FEATURES, *vectoriser.vocabulary]


def slot_layout(preprocessing: Preprocessing) -> FeatureLayout:
    """Return which vector slots are continuous and which one-hot encode the same feature."""
    if isinstance(preprocessing, MeanLabelEncoding):
        num_slots = len(NUMERIC_FEATURES) + len(CATEGORIES)
        return FeatureLayout(num_slots, np.arange(num_slots))
    prefixes = [*BENCHMARK_NUMERIC_FEATURES, *(f"{name}_" for name in CATEGORIES)]
    columns = [
        next(
            column for column, prefix in enumerate(prefixes) if name.startswith(prefix)
        )
        for name in slot_names(preprocessing)
    ]
    return FeatureLayout(len(BENCHMARK_NUMERIC_FEATURES), np.array(columns))


def with_encoded_columns(df: DataFrame, training: DataFrame) -> DataFrame:
    """Add the standardised `z_<feature>` columns and an array of the active one-hot `indicators`.

    No vector is built, so categories are never collected to the driver and any cardinality works.
    """
    tasks = [
        partial(_fit_scales, training),
        partial(CategoryTable.learn, training, count("*")),
    ]
    scales, category_table = run_concurrently(df.sparkSession, tasks)
    indicator_exprs = (
        when(col(f"{name}_figure") > 0, concat(lit(f"{name}_"), name)).otherwise("")
        for name in CATEGORIES
    )
    indicators = array_remove(array(*indicator_exprs), "").alias("indicators")
    numeric_exprs = map(expr, _standardised_sql(scales))
    return category_table.looked_up(df).select(*df.columns, *numeric_exprs, indicators)


def _collect_categories(examples: DataFrame, budget_bytes: int) -> dict[str, list[str]]:
    category_table = CategoryTable.learn(examples, weighted_count())
    required_bytes = sum(category_table.bytes_by_feature.values())
    if required_bytes > budget_bytes:
        raise OversizedModelError(
            f"The indicators need {required_bytes} bytes, but may use {budget_bytes}."
        )
    rows = sorted(category_table.table.collect())
    return {
        name: [row.value for row in rows if row.feature == name] for name in CATEGORIES
    }


def _standardised_sql(scales: Mapping[str, Scale]) -> list[str]:
    return [f"{scale.applied_to(name)} AS z_{name}" for name, scale in scales.items()]


def _fit_scales(training: DataFrame) -> dict[str, Scale]:
    numeric_columns = {
        name: col(name).cast("double") for name in BENCHMARK_NUMERIC_FEATURES
    }
    counts_df = tally(training, *numeric_columns).select(
        stack_columns(numeric_columns, "feature", "value"), "frequency"
    )
    scales = {
        row.feature: Scale(row.mean, math.sqrt(row.variance))
        for row in moments(counts_df, ["feature"]).collect()
    }
    return {
        name: scales.get(name, Scale(None, 0.0)) for name in BENCHMARK_NUMERIC_FEATURES
    }
