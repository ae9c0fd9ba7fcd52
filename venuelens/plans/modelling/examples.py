"""Aggregate training rows into weighted examples.

Listings have a few low-cardinality features, so duplicate feature vectors become more common as the
table grows. Under squared error, training on those rows is equivalent to training on one example
with their mean label, weighted by their count. The table is therefore scanned once, and tree
ensembles make their hundreds of passes over the aggregated examples only.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    count,
    greatest,
    least,
    struct,
    var_pop,
    when,
    xxhash64,
)

from venuelens.errors import EmptyInputError
from venuelens.operators.reshaping import with_columns_evaluated_once
from venuelens.operators.tallies import weighted_count, weighted_mean, tally
from venuelens.plans.modelling.blocks import (
    EXAMPLE_STAT_COLUMNS,
    LABEL_STAT_COLUMNS,
    drawn,
)
from venuelens.plans.modelling.encoding import Preprocessing
from venuelens.plans.modelling.trees import SLOT_VALUES
from venuelens.shipping import ship_library
from venuelens.sources.workspace import materialize_to_parquet


@dataclass(frozen=True)
class Examples:
    """Materialised training rows grouped by `features`, with each group's count and mean `label`.

    `size` is the number of examples and `rows` the number of source rows. `scatter` is the
    irreducible mean squared error among rows with identical features.
    """

    frame: DataFrame
    features: Sequence[str]
    size: int
    rows: int
    scatter: float

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> "Examples":
        """Aggregate labelled rows by `features`, raising `EmptyInputError` if there are no rows."""
        # Rounding masks floating-point differences due to summation order. It is slow, so skip it
        # when all labels in a group are equal.
        min_label = F.min("label")
        max_label = F.max("label")
        mean_label = _clip(F.round(avg("label"), 9), min_label, max_label)
        agg_exprs = {
            "label": when(min_label == max_label, min_label).otherwise(mean_label),
            "label_variance": F.round(var_pop("label"), 9),
            "lowest_label": min_label,
            "highest_label": max_label,
        }
        examples_df = materialize_to_parquet(
            tally(df, *features, **agg_exprs), "examples"
        )
        totals = examples_df.agg(
            count("*"), weighted_count(), weighted_mean("label_variance")
        ).first()
        if not totals[0]:
            raise EmptyInputError("No listing is left to train on.")
        return cls(examples_df, features, *totals)

    def vectors(self, preprocessing: Preprocessing, partitions: int) -> DataFrame:
        """Encode the examples and add an `identity` hash of their features.

        The result is partitioned and sorted by `identity` so that sampling is deterministic.
        """
        identity = xxhash64(*self.features).alias("identity")
        encoded_df = preprocessing.transform(self.frame)
        feature_columns = [
            name for name in ("features", SLOT_VALUES) if name in encoded_df.columns
        ]
        encoded_df = encoded_df.select(identity, *feature_columns, *LABEL_STAT_COLUMNS)
        return encoded_df.repartition(partitions, "identity").sortWithinPartitions(
            "identity"
        )


def bootstrap_sample(vectors: DataFrame, seed: int) -> DataFrame:
    """Return the `features`, `frequency` and mean `label` of the examples in a row-level bootstrap.

    This is the sample that a random forest tree with the same seed is trained on.
    """
    ship_library(vectors.sparkSession)

    @arrow_udf("frequency double, label double")
    def resample(examples: pa.Array) -> pa.Array:
        stats = {name: examples.field(name).to_numpy() for name in EXAMPLE_STAT_COLUMNS}
        return pa.StructArray.from_arrays(drawn(stats, seed), ["frequency", "label"])

    in_bag_df = with_columns_evaluated_once(
        vectors, drawn=resample(struct(*EXAMPLE_STAT_COLUMNS))
    ).filter("drawn.frequency > 0")
    return in_bag_df.select("features", "drawn.*")


def _clip(value: Column, low: Column | str, high: Column | str) -> Column:
    return least(greatest(value, low), high)
