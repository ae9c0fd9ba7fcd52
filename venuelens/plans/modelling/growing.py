"""Distributed, histogram-based tree training on the full set of examples.

Each tree level takes one aggregation: tasks aggregate labels by node and feature value, and the
merged histograms determine the splits. Only the smaller of two siblings is aggregated, because the
other's histogram can be derived by subtraction from the parent's. At the deep levels of a forest,
histograms have nearly as many cells as there are examples. Once a node is small enough, its
examples are therefore shuffled to a single task, which grows the remaining subtree locally.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

from venuelens.plans.modelling.blocks import (
    Bag,
    Block,
    Bootstrap,
    Parcel,
    concat_bags,
    deserialise_bags,
)
from venuelens.plans.modelling.splits import SplitGrid, Sapling, Tally
from venuelens.plans.modelling.trees import Tree, take_unchecked
from venuelens.sources import filesystem

MOST_EXAMPLES_PER_BRANCH = 200_000
BRANCH_EXAMPLES_PER_TASK = 1_000_000

# Limits the shuffle size for each batch of trees whose subtrees are grown together. Every batch
# scans the whole cache, so the batch count is capped and larger tables get larger batches instead.
BAGGED_EXAMPLES_PER_CORE = 4_000_000
MOST_WAVES_PER_CACHE = 4

# Limits histogram and cache size (one byte per example) for trees whose top levels grow together.
BAGGED_EXAMPLES_PER_CACHE = 1_500_000_000

HISTOGRAMS_PER_MERGE = 64
ROUNDS_PER_CHECKPOINT = 5

# Target chunk size per leaf, to amortise the fixed cost of aggregating or shuffling a chunk.
EXAMPLES_PER_PIECE = 1_000

# Number of examples a task may buffer in order to shuffle chunks larger than that target.
EXAMPLES_HELD_BACK = 2_000_000

# Histogram subtraction pays off once the example count exceeds the cell count by this margin.
EXAMPLES_WORTH_SUBTRACTING = 15_000

HistogramsByTree = dict[int, Tally]

# A tree index and that tree's training sample from one block.
TreeSample = tuple[int, Bag | Bootstrap]

# A split grid, its tree, and the leaves to select examples from.
LeafSelection = tuple[SplitGrid, Tree, np.ndarray]


def fit_bagged_trees(
    blocks: RDD[Block],
    size: int,
    tree_specs: Sequence[tuple[SplitGrid, int | None]],
    depth: int,
) -> list[Tree]:
    """Fit one tree per (split grid, bootstrap seed) pair. `size` is the total example count."""
    index_batches = _batch_trees(len(tree_specs), size, BAGGED_EXAMPLES_PER_CACHE)
    spec_batches = ([tree_specs[i] for i in batch] for batch in index_batches)
    return [
        tree
        for batch in spec_batches
        for tree in _grow_tree_batch(blocks, size, batch, depth)
    ]


def fit_boosted_trees(
    spark: SparkSession,
    blocks: RDD[Block],
    grid: SplitGrid,
    rounds: int,
    rate: float,
    depth: int,
) -> list[Tree]:
    """Fit a single-leaf tree predicting the mean label, then one tree per round on the residuals."""
    bags = _cached(blocks.map(lambda block: (0, block.bag(grid))))
    cached_rdds, checkpoint_path = [bags], None
    try:
        sums = bags.values().map(
            lambda bag: (bag.weight.sum(), (bag.weight * bag.label).sum())
        )
        weight_sum, label_sum = sums.map(np.array).sum()
        trees = [
            replace(Sapling.on(grid).tree, value=np.array([label_sum / weight_sum]))
        ]
        for round_num in range(1, rounds + 1):
            bags = _cached(bags.mapValues(partial(_update_residuals, grid, trees[-1])))
            cached_rdds.append(bags)
            if round_num % ROUNDS_PER_CHECKPOINT == 0:
                bags.checkpoint()
            builder, parent_stats = Sapling.on(grid), None
            while len(builder.open) and builder.tree.depth < depth:
                to_aggregate = (
                    replace(builder, lighter=builder.open)
                    if parent_stats is None
                    else builder
                )
                stats = builder.completed(
                    _light_tallies(bags, {0: to_aggregate})[0], parent_stats
                )
                builder, parent_stats = builder.grown(
                    stats.histograms
                ), _histogram_for_subtraction(stats)
            trees.append(replace(builder.tree, value=rate * builder.tree.value))
            cached_rdds.pop(0).unpersist()
            if bags.isCheckpointed():
                if checkpoint_path:
                    filesystem.remove_folder(spark, checkpoint_path)
                checkpoint_path = bags.getCheckpointFile()
        return [grid.unbinned(tree) for tree in trees]
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
        if checkpoint_path:
            filesystem.remove_folder(spark, checkpoint_path)


def _batch_trees(trees: int, size: int, capacity: int) -> list[range]:
    batch_size = math.ceil(trees / math.ceil(trees * size / capacity))
    return [
        range(trees)[start : start + batch_size]
        for start in range(0, trees, batch_size)
    ]


def _grow_tree_batch(
    blocks: RDD[Block],
    size: int,
    tree_specs: Sequence[tuple[SplitGrid, int | None]],
    depth: int,
) -> list[Tree]:
    grids, seeds = zip(*tree_specs)
    capacity = blocks.context.defaultParallelism * BAGGED_EXAMPLES_PER_CORE
    capacity = max(capacity, math.ceil(len(tree_specs) * size / MOST_WAVES_PER_CACHE))
    # Keep all bootstraps of a block in one row, so the block is cached and sent to Python only once.
    bootstraps = _cached(blocks.map(lambda block: block.bootstraps(seeds)))
    try:
        bags = bootstraps.flatMap(enumerate)
        partial_trees, all_subtree_roots = _grow_top_levels(bags, size, grids, depth)
        subtrees = [[] for _ in partial_trees]
        for batch in _batch_trees(len(partial_trees), size, capacity):
            subtree_roots = [root for root in all_subtree_roots if root[0] in batch]
            for key, subtree in _grow_subtrees(
                bags, size, grids, partial_trees, subtree_roots
            ):
                tree_idx, leaf, _ = subtree_roots[key]
                subtrees[tree_idx].append((leaf, subtree))
    finally:
        bootstraps.unpersist()
    return [
        grids[i].unbinned(tree.grafted(subtrees[i], depth))
        for i, tree in enumerate(partial_trees)
    ]


def _grow_top_levels(
    bags: RDD[TreeSample], size: int, grids: Sequence[SplitGrid], depth: int
) -> tuple[list[Tree], list[tuple[int, int, int]]]:
    """Split the large nodes and return the partial trees and their subtree roots.

    A subtree root is a node small enough to grow locally: (tree index, leaf, remaining levels).
    """
    builders = [Sapling.on(grid) for grid in grids]
    if size <= MOST_EXAMPLES_PER_BRANCH:
        return [builder.tree for builder in builders], [
            (i, 0, depth) for i in range(len(builders))
        ]
    subtree_roots, stats_by_tree = [], {}
    for levels_left in reversed(range(depth)):
        active = {
            tree_idx: builder
            for tree_idx, builder in enumerate(builders)
            if len(builder.open)
        }
        if not active:
            break
        for tree_idx, partial_stats in _light_tallies(bags, active).items():
            stats_by_tree[tree_idx] = stats = active[tree_idx].completed(
                partial_stats, stats_by_tree.get(tree_idx)
            )
            grown = active[tree_idx].grown(stats.histograms)
            is_small = stats.counts[grown.parent] <= MOST_EXAMPLES_PER_BRANCH
            if levels_left:
                subtree_roots += [
                    (tree_idx, leaf, levels_left)
                    for leaf in grown.open[is_small].tolist()
                ]
            builders[tree_idx] = grown.keeping(~is_small)
    return [builder.tree for builder in builders], subtree_roots


def _grow_subtrees(
    bags: RDD[TreeSample],
    size: int,
    grids: Sequence[SplitGrid],
    partial_trees: Sequence[Tree],
    subtree_roots: Sequence[tuple[int, int, int]],
) -> list[tuple[int, Tree]]:
    """Partition examples by subtree root and grow each subtree, keyed by its root's list index."""
    if not subtree_roots:
        return []
    keys_by_tree = [{} for _ in partial_trees]
    for key, (tree_idx, leaf, _) in enumerate(subtree_roots):
        keys_by_tree[tree_idx][leaf] = key
    choices = {
        tree_idx: (
            grids[tree_idx],
            partial_trees[tree_idx],
            np.array(list(key_by_leaf)),
        )
        for tree_idx, key_by_leaf in enumerate(keys_by_tree)
        if key_by_leaf
    }
    chunk_size = max(EXAMPLES_PER_PIECE, EXAMPLES_HELD_BACK // len(subtree_roots))

    def key_by_subtree(
        partition_idx: int, samples: Iterator[TreeSample]
    ) -> Iterator[tuple[int, tuple]]:
        for batch_idx, (tree_idx, bag, leaf_indices) in enumerate(
            _iter_leaf_batches(samples, choices, chunk_size)
        ):
            groups = np.split(
                np.argsort(leaf_indices, kind="stable"),
                np.cumsum(np.bincount(leaf_indices)),
            )
            for key, group in zip(keys_by_tree[tree_idx].values(), groups):
                if len(group):
                    yield key, (
                        (key, partition_idx, batch_idx),
                        Parcel.of(bag.take(group)),
                    )

    def fit_partition(
        chunks: Iterator[tuple[tuple, Parcel]],
    ) -> Iterator[tuple[int, Tree]]:
        # Concatenate chunks in a fixed order to keep floating-point sums bitwise reproducible.
        for key, group in groupby(
            sorted(chunks, key=itemgetter(0)), lambda chunk: chunk[0][0]
        ):
            tree_idx, _, levels = subtree_roots[key]
            yield key, _grow_subtree(
                deserialise_bags([payload for _, payload in group]),
                grids[tree_idx],
                levels,
            )

    num_cores = bags.context.defaultParallelism
    num_tasks = num_cores * math.ceil(
        len(choices) * size / BRANCH_EXAMPLES_PER_TASK / num_cores
    )
    # Unlike `groupByKey`, `partitionBy` streams chunks without buffering a whole partition first.
    shuffled = bags.mapPartitionsWithIndex(key_by_subtree).partitionBy(
        min(num_tasks, len(subtree_roots))
    )
    subtrees_rdd = shuffled.values().mapPartitions(fit_partition)
    subtrees = subtrees_rdd.collectAsMap()
    subtrees_rdd.cleanShuffleDependencies()
    return sorted(subtrees.items())


def _grow_subtree(bag: Bag, grid: SplitGrid, levels: int) -> Tree:
    builder = Sapling.on(grid)
    leaves = np.zeros(len(bag.label), int)
    parent_stats = None
    while len(builder.open) and builder.tree.depth < levels:
        leaves = builder.tree.descend(
            bag.bins, grid.layout, leaves, min(builder.tree.depth, 1)
        )
        selected_leaves = (
            builder.open if parent_stats is None else builder.light_leaves()
        )
        partial_stats = bag.tally(
            grid, builder.places(leaves, selected_leaves), len(selected_leaves)
        )
        stats = builder.completed(partial_stats, parent_stats)
        builder = builder.grown(stats.histograms)
        parent_stats = _histogram_for_subtraction(stats)
    return builder.tree


def _histogram_for_subtraction(stats: Tally) -> Tally | None:
    num_cells = sum(len(histogram.cells) for histogram in stats.histograms)
    return (
        stats if stats.counts.sum() > num_cells + EXAMPLES_WORTH_SUBTRACTING else None
    )


def _light_tallies(
    bags: RDD[TreeSample], saplings: Mapping[int, Sapling]
) -> HistogramsByTree:
    choices = {
        i: (builder.grid, builder.tree, builder.light_leaves())
        for i, builder in saplings.items()
    }

    def aggregate_partition(
        samples: Iterator[TreeSample],
    ) -> Iterator[HistogramsByTree]:
        stats_by_tree = {}
        for tree_idx, bag, leaf_indices in _iter_leaf_batches(
            samples, choices, EXAMPLES_PER_PIECE
        ):
            grid, _, leaves = choices[tree_idx]
            _merge_histograms(
                stats_by_tree, {tree_idx: bag.tally(grid, leaf_indices, len(leaves))}
            )
        yield stats_by_tree

    reduce_depth = max(
        math.ceil(math.log(bags.getNumPartitions(), HISTOGRAMS_PER_MERGE)), 1
    )
    return bags.mapPartitions(aggregate_partition).treeReduce(
        _merge_histograms, reduce_depth
    )


def _iter_leaf_batches(
    bags: Iterator[TreeSample], choices: Mapping[int, LeafSelection], chunk_size: int
) -> Iterator[tuple[int, Bag, np.ndarray]]:
    """Yield batches of the examples that fall in each tree's selected leaves.

    Each batch is (tree index, examples, each example's index into the selected leaves).
    """
    buffers = {}

    def flush(tree_idx: int) -> tuple[int, Bag, np.ndarray]:
        parts, leaf_indices = zip(*buffers.pop(tree_idx))
        return tree_idx, concat_bags(parts), np.hstack(leaf_indices)

    for tree_idx, bag in bags:
        if tree_idx in choices:
            grid, tree, leaves = choices[tree_idx]
            buffers.setdefault(tree_idx, []).append(bag.within(grid, tree, leaves))
            if sum(
                len(leaf_indices) for _, leaf_indices in buffers[tree_idx]
            ) >= chunk_size * len(leaves):
                yield flush(tree_idx)
    yield from map(flush, list(buffers))


def _merge_histograms(
    total: HistogramsByTree, more: HistogramsByTree
) -> HistogramsByTree:
    for tree_idx, stats in more.items():
        total[tree_idx] = total[tree_idx].plus(stats) if tree_idx in total else stats
    return total


def _update_residuals(grid: SplitGrid, tree: Tree, bag: Bag) -> Bag:
    leaves = bag.marks(grid, tree, np.arange(len(tree.left))) - 1
    return bag._replace(label=bag.label - take_unchecked(tree.value, leaves))


def _cached(rows: RDD) -> RDD:
    # Rows are already pickled, and a serialised cache would also decompress them on every pass.
    return rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
