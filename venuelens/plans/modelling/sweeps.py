"""What trees predict as one number takes each of many values and the other features stay fixed.

The values share their path down a tree, and part only where it splits on that number. A row thus
visits a few leaves, each for a whole range of values, instead of one leaf per value.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, inline

from venuelens.plans.modelling.trees import (
    FeatureLayout,
    Tree,
    TreeEnsemble,
    unpack_features,
)
from venuelens.shipping import ship_library

ROWS_PER_SWEEP = 2_000


def best_options(
    rows: DataFrame, ensemble: TreeEnsemble, slot: int, k: int
) -> DataFrame:
    """Try all of each row's `options` in a continuous slot of its `features`, and keep the k best.

    Each gives a row with its index as `option` and its `prediction`; ties go to the earlier option.
    Rows with the same `block` must have the same options.
    """
    ship_library(rows.sparkSession)

    @arrow_udf("array<struct<option: bigint, prediction: double>>")
    def best(vectors: pa.Array, blocks: pa.Array, options: pa.Array) -> pa.Array:
        matrix = ensemble.layout.matrix(vectors)
        block = blocks.to_numpy()
        offsets = np.append(
            0, np.minimum(options.value_lengths().to_numpy(), k).cumsum()
        )
        option = np.zeros(offsets[-1], np.int64)
        prediction = np.zeros(offsets[-1])
        for members in (np.flatnonzero(block == number) for number in np.unique(block)):
            values = options[members[0]].values.to_numpy()
            for chunk in np.split(
                members, range(ROWS_PER_SWEEP, len(members), ROWS_PER_SWEEP)
            ):
                tried = _sweep_ensemble(
                    ensemble, matrix.take(chunk, axis=1), slot, values
                )
                order = np.argsort(-tried, axis=1, kind="stable")[:, :k]
                spots = offsets[chunk, None] + np.arange(order.shape[1])
                option[spots], prediction[spots] = order, np.take_along_axis(
                    tried, order, axis=1
                )
        found = pa.StructArray.from_arrays(
            [option, prediction], ["option", "prediction"]
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), found)

    return rows.select("*", inline(best(unpack_features(), "block", "options")))


def _sweep_ensemble(
    ensemble: TreeEnsemble, matrix: np.ndarray, slot: int, values: np.ndarray
) -> np.ndarray:
    distinct, ranks = np.unique(values, return_inverse=True)
    total = np.zeros((matrix.shape[1], len(distinct)))
    for tree in ensemble.trees:
        total += _sweep_tree(tree, ensemble.layout, matrix, slot, distinct)
    return (total / len(ensemble.trees) if ensemble.is_averaged else total)[:, ranks]


def _sweep_tree(
    tree: Tree, layout: FeatureLayout, matrix: np.ndarray, slot: int, values: np.ndarray
) -> np.ndarray:
    """Follow each row's ranges of the sorted values, from `low` up to `high`, to their leaves."""
    size = matrix.shape[1]
    cuts = np.searchsorted(values, tree.threshold, side="right")
    starts = layout.columns.take(tree.slot) * size
    is_swept = tree.slot == slot
    rows, nodes = np.arange(size), np.zeros(size, int)
    low = np.zeros(size, int)
    high = np.full(size, len(values))
    for _ in range(tree.depth):
        goes_left = matrix.take(starts.take(nodes) + rows) <= tree.threshold.take(nodes)
        cut = np.where(is_swept.take(nodes), cuts.take(nodes), goes_left * len(values))
        cut = cut.clip(low, high)
        low = np.column_stack([low, cut]).ravel()
        high = np.column_stack([cut, high]).ravel()
        sides = np.flatnonzero(low < high)
        rows = rows.take(sides >> 1)
        nodes = tree.left.take(nodes.take(sides >> 1)) + (sides & 1)
        low, high = low.take(sides), high.take(sides)
    return np.repeat(tree.value.take(nodes), high - low).reshape(size, len(values))
