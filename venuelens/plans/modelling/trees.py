"""Fitted regression trees, with inference, evaluation and persistence on Spark."""

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct, unwrap_udt

from venuelens.shipping import ship_library

NODE_FIELDS = ("slot", "threshold", "left", "value", "gain")

# Encoders may also emit the values of `features` as this array, which is much cheaper to build.
SLOT_VALUES = "slot_values"


def unpack_features(columns: Collection[str] = ()) -> Column:
    """Unpack the `features` vector into a struct of `values` and `indices` (empty if dense).

    If `columns` includes `SLOT_VALUES`, read that column instead so the vector is never built.
    """
    empty_indices = F.array().cast("array<int>")
    if SLOT_VALUES in columns:
        values = col(SLOT_VALUES).alias("values")
        return struct(values, empty_indices.alias("indices")).alias("features")
    vector = unwrap_udt("features")
    # Writing consecutive null arrays to Arrow takes quadratic time.
    indices = coalesce(vector["indices"], empty_indices)
    return struct(vector["values"].alias("values"), indices.alias("indices")).alias(
        "features"
    )


def take_unchecked(array: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take elements along the last axis. The caller must ensure the indices are in bounds."""
    # These lookups dominate tree runtime, and NumPy's default mode is much slower.
    return array.take(indices, axis=-1, mode="wrap")


@dataclass(frozen=True)
class FeatureLayout:
    """Mapping from vector slots to feature columns. The first `numbers` slots are continuous.

    The one-hot indicators of a categorical feature share a column that holds the active slot, or 0.
    Time and memory per row are therefore independent of the number of categories.
    """

    numbers: int
    columns: np.ndarray

    def matrix(self, vectors: pa.StructArray) -> np.ndarray:
        """Convert `unpack_features` output to a matrix of shape (feature columns, samples)."""
        lengths = vectors.field("values").value_lengths().to_numpy()
        values = vectors.field("values").flatten().to_numpy()
        if self.numbers == len(self.columns) and np.all(lengths == self.numbers):
            return np.ascontiguousarray(values.reshape(-1, self.numbers).T)
        rows = np.repeat(np.arange(len(vectors)), lengths)
        slots = np.arange(len(values)) - (np.cumsum(lengths) - lengths)[rows]
        indices = vectors.field("indices")
        is_sparse = indices.value_lengths().to_numpy() > 0
        slots[is_sparse[rows]] = indices.flatten().to_numpy()
        rows, slots, values = (array[values != 0] for array in (rows, slots, values))
        matrix = np.zeros((self.columns.max() + 1, len(vectors)))
        matrix[self.columns[slots], rows] = np.where(
            slots < self.numbers, values, slots
        )
        return matrix


@dataclass(frozen=True)
class Tree:
    """A regression tree stored as parallel arrays with one entry per node, root first.

    A leaf has an infinite threshold and its `left` points to itself. A row goes to the right child
    (`left` + 1) if the continuous value in `slot` exceeds `threshold`, or if the indicator in
    `slot` is set. `gain` is the split's reduction in the sum of squared errors.
    """

    slot: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    depth: int

    def descend(
        self, matrix: np.ndarray, layout: FeatureLayout, nodes: np.ndarray, levels: int
    ) -> np.ndarray:
        """Return the node each row reaches after descending `levels` from its current node."""
        flat_matrix = matrix.ravel()
        rows = np.arange(len(nodes))
        starts = take_unchecked(layout.columns * len(nodes), self.slot)
        is_indicator = self.slot >= layout.numbers
        upper_bounds = (
            np.where(is_indicator, self.slot, np.inf) if is_indicator.any() else None
        )
        for _ in range(levels):
            flat_indices = take_unchecked(starts, nodes)
            flat_indices += rows
            values = take_unchecked(flat_matrix, flat_indices)
            goes_right = values > take_unchecked(self.threshold, nodes)
            if upper_bounds is not None:
                goes_right &= values <= take_unchecked(upper_bounds, nodes)
            nodes = take_unchecked(self.left, nodes)
            nodes += goes_right
        return nodes

    def leaves(self, matrix: np.ndarray, layout: FeatureLayout) -> np.ndarray:
        """Return the leaf index of each row."""
        return self.descend(matrix, layout, np.zeros(matrix.shape[1], int), self.depth)

    def marks(
        self,
        leaves: np.ndarray,
        goes_right: Callable[[int, int], np.ndarray],
        num_rows: int,
    ) -> np.ndarray:
        """Return the 1-based position of each row's leaf in `leaves`, or 0 if absent.

        `goes_right` evaluates a split, given as slot and bin, for all rows at once. For trees with
        few splits, this is much faster than looking up the split for each row.
        """
        node_positions = np.zeros(len(self.left), np.min_scalar_type(len(leaves)))
        node_positions[leaves] = np.arange(1, len(leaves) + 1)
        return np.broadcast_to(
            self._marks_below(0, node_positions, goes_right), num_rows
        )

    def predict(self, matrix: np.ndarray, layout: FeatureLayout) -> np.ndarray:
        """Return the leaf value of each row."""
        return take_unchecked(self.value, self.leaves(matrix, layout))

    def grafted(self, subtrees: Sequence[tuple[int, "Tree"]], depth: int) -> "Tree":
        """Return a tree, at most `depth` deep, with each given leaf replaced by its subtree."""
        field_arrays = {name: [getattr(self, name).copy()] for name in NODE_FIELDS}
        num_nodes = len(self.left)
        for leaf, subtree in subtrees:
            if subtree.depth:
                for name, arrays in field_arrays.items():
                    values = (
                        subtree.left + num_nodes - 1
                        if name == "left"
                        else getattr(subtree, name)
                    )
                    arrays[0][leaf] = values[0]
                    arrays.append(values[1:])
                num_nodes += len(subtree.left) - 1
            else:
                field_arrays["value"][0][leaf] = subtree.value[0]
        return Tree(*map(np.concatenate, field_arrays.values()), depth)

    def _marks_below(
        self,
        node: int,
        node_positions: np.ndarray,
        goes_right: Callable[[int, int], np.ndarray],
    ) -> np.ndarray:
        child = self.left.item(node)
        if child == node:
            return node_positions[node]
        left = self._marks_below(child, node_positions, goes_right)
        xor_mask = left ^ self._marks_below(child + 1, node_positions, goes_right)
        if not xor_mask.ndim and not xor_mask:
            return left
        is_right = goes_right(self.slot.item(node), int(self.threshold.item(node)))
        return left ^ is_right.view(np.uint8) * xor_mask


@dataclass(frozen=True)
class TreeEnsemble:
    """An ensemble that averages its trees' predictions if `is_averaged`, or else sums them."""

    layout: FeatureLayout
    trees: Sequence[Tree]
    is_averaged: bool

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column computed from `features`."""
        ship_library(df.sparkSession)

        @arrow_udf("double")
        def predict(vectors: pa.Array) -> pa.Array:
            total = sum(self._predictions(vectors))
            return pa.array(total / len(self.trees) if self.is_averaged else total)

        return df.withColumn("prediction", predict(unpack_features(df.columns)))

    def running_errors(self, weighted_df: DataFrame) -> list[float | None]:
        """Return the MSE of the sum of the first 1, 2, ... trees. Each is None for empty input."""
        ship_library(weighted_df.sparkSession)

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            errors, num_rows = np.zeros(len(self.trees)), 0
            for vectors, labels, frequencies in (batch.columns for batch in batches):
                label, weight = labels.to_numpy(), frequencies.to_numpy()
                totals = accumulate(self._predictions(vectors))
                errors += [(weight * (label - total) ** 2).sum() for total in totals]
                num_rows += int(weight.sum())
            yield pa.record_batch({"errors": [errors], "rows": [num_rows]})

        labelled_df = weighted_df.select(
            unpack_features(weighted_df.columns), "label", "frequency"
        )
        partition_stats = labelled_df.mapInArrow(
            sum_squared_errors, "errors array<double>, rows bigint"
        ).collect()
        total_rows = sum(stats.rows for stats in partition_stats)
        return [
            (
                math.fsum(stats.errors[i] for stats in partition_stats) / total_rows
                if total_rows
                else None
            )
            for i in range(len(self.trees))
        ]

    def importances(self) -> np.ndarray:
        """Return normalized gain-based feature importances by slot. Averaged trees count equally."""
        scores = np.zeros(len(self.layout.columns))
        for tree in self.trees:
            gains = np.bincount(tree.slot, tree.gain, len(scores))
            scores += gains / (gains.sum() or 1.0) if self.is_averaged else gains
        return scores / (scores.sum() or 1.0)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write two Parquet tables: one with a row per tree, and one with ensemble metadata."""
        nodes = {
            name: [getattr(tree, name) for tree in self.trees] for name in NODE_FIELDS
        }
        nodes |= {
            "depth": [tree.depth for tree in self.trees],
            "tree": range(len(self.trees)),
        }
        metadata = {
            "numbers": [self.layout.numbers],
            "columns": [self.layout.columns],
            "is_averaged": [self.is_averaged],
        }
        for name, table in {"nodes": nodes, "common": metadata}.items():
            spark.createDataFrame(pa.table(table)).write.parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeEnsemble":
        """Load an ensemble written by `save`."""
        num_continuous, columns, is_averaged = spark.read.parquet(
            f"{path}/common"
        ).first()
        nodes = spark.read.parquet(f"{path}/nodes").toArrow().sort_by("tree")
        trees = [
            Tree(*(nodes[name][i].values.to_numpy() for name in NODE_FIELDS), depth)
            for i, depth in enumerate(nodes["depth"].to_pylist())
        ]
        return cls(FeatureLayout(num_continuous, np.array(columns)), trees, is_averaged)

    def _predictions(self, vectors: pa.StructArray) -> Iterator[np.ndarray]:
        matrix = self.layout.matrix(vectors)
        return (tree.predict(matrix, self.layout) for tree in self.trees)
