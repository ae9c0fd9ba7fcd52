"""Examples packed into arrays of bounded size, which Spark caches and shuffles as single rows."""

import math
import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from venuelens.plans.modelling.splits import (
    SplitGrid,
    Histogram,
    Tally,
    quantile_thresholds,
    pack_as_complex,
)
from venuelens.plans.modelling.trees import (
    FeatureLayout,
    Tree,
    take_unchecked,
    unpack_features,
)
from venuelens.shipping import ship_library
from venuelens.sources.workspace import checkpoint_df

LABEL_STAT_COLUMNS = (
    "frequency",
    "label",
    "label_variance",
    "lowest_label",
    "highest_label",
)
EXAMPLE_STAT_COLUMNS = ("identity", *LABEL_STAT_COLUMNS)
EXAMPLES_PER_BLOCK = 50_000

# Poisson(1) CDF: the probability that a bootstrap draws a row at most 0, 1, 2, ... times.
POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))
MAX_PER_ROW_DRAWS = 32

# A row's hash prefix determines its draw count, unless the prefix's range spans a CDF boundary.
LEADING_BITS, UNDECIDED = 16, 255
_MIN_DRAWS_BY_PREFIX = np.searchsorted(
    POISSON_CDF, np.linspace(0, 1, 2**LEADING_BITS + 1), "right"
)
DRAWS_BY_HASH_PREFIX = np.where(
    np.diff(_MIN_DRAWS_BY_PREFIX), UNDECIDED, _MIN_DRAWS_BY_PREFIX[:-1]
).astype(np.uint8)

XXH64_SEED = 42
XXH64_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


class Bag(NamedTuple):
    """One tree's training examples: `bins` (one array row per column), `weight` and `label`."""

    bins: np.ndarray
    weight: np.ndarray
    label: np.ndarray

    def take(self, indices: np.ndarray) -> "Bag":
        """Return the examples at the given indices."""
        return Bag(*(take_unchecked(array, indices) for array in self))

    def marks(self, grid: SplitGrid, tree: Tree, leaves: np.ndarray) -> np.ndarray:
        """Route the examples through the tree and return their `Tree.marks`."""

        def goes_right(slot: int, split_bin: int) -> np.ndarray:
            bins = self.bins[grid.layout.columns[slot]]
            return bins > split_bin if slot < grid.layout.numbers else bins == slot

        return tree.marks(leaves, goes_right, len(self.label))

    def within(
        self, grid: SplitGrid, tree: Tree, leaves: np.ndarray
    ) -> tuple["Bag", np.ndarray]:
        """Return the examples that reach the given leaves, and each one's index into `leaves`."""
        leaf_marks = self.marks(grid, tree, leaves)
        indices = np.flatnonzero(leaf_marks > 0)
        return (
            self if len(indices) == len(leaf_marks) else self.take(indices)
        ), leaf_marks.take(indices) - 1

    def tally(self, grid: SplitGrid, places: np.ndarray, num_leaves: int) -> Tally:
        """Compute example counts and feature histograms per leaf.

        `places` holds each example's leaf index; examples with index -1 are excluded.
        """
        if places.min(initial=0) < 0:
            indices = np.flatnonzero(places >= 0)
            return self.take(indices).tally(grid, places.take(indices), num_leaves)
        weight = np.asarray(self.weight, float)
        weighted_label = weight * self.label
        terms = weight, pack_as_complex(weighted_label, weighted_label * self.label)
        leaf_indices = places.astype(grid.cell_type(num_leaves))
        histograms, leaf_totals = [], None
        for column, bins in enumerate(self.bins):
            width = grid.width(column)
            # Ancestor splits often reduce a column to one bin; such columns share the leaf totals.
            if len(bins) and bins.min() == bins.max():
                leaf_totals = leaf_totals or Histogram.of(places.astype(int), *terms)
                histograms.append(
                    leaf_totals._replace(cells=leaf_totals.cells * width + bins.item(0))
                )
            else:
                histograms.append(
                    Histogram.of((leaf_indices * width + bins).astype(int), *terms)
                )
        return Tally(np.bincount(places, minlength=num_leaves), histograms)


def concat_bags(bags: Sequence[Bag]) -> Bag:
    """Concatenate the bags, preserving example order."""
    return bags[0] if len(bags) == 1 else Bag(*map(np.hstack, zip(*bags)))


class Parcel(NamedTuple):
    """A compact encoding of a `Bag` for shuffling.

    Most weights are integers that fit in a byte and are stored in `whole`. The rest are stored in
    `others`, with a 0 placeholder in `whole`.
    """

    bins: np.ndarray
    whole: np.ndarray
    others: np.ndarray
    label: np.ndarray

    @classmethod
    def of(cls, bag: Bag) -> "Parcel":
        """Encode the bag losslessly."""
        byte_weights = np.minimum(bag.weight, np.iinfo(np.uint8).max).astype(np.uint8)
        byte_weights *= byte_weights == bag.weight
        return cls(bag.bins, byte_weights, bag.weight[byte_weights == 0], bag.label)


def deserialise_bags(parcels: Sequence[Parcel]) -> Bag:
    """Decode the parcels into a single bag, preserving example order."""
    bins, byte_weights, other_weights, label = (
        np.concatenate(parts, axis=-1) for parts in zip(*parcels)
    )
    weight = byte_weights.astype(float)
    weight[byte_weights == 0] = other_weights
    return Bag(bins, weight, label)


class Labels(NamedTuple):
    """Each example's `mean` label, plus the statistics needed only for multi-row examples.

    `group` is an example's 1-based index into those statistics, or 0 for a single-row example.
    """

    mean: np.ndarray
    group: np.ndarray
    group_figures: Sequence[np.ndarray]

    @classmethod
    def of(cls, stats: Mapping[str, np.ndarray]) -> "Labels":
        """Extract the statistics needed to weight the examples once their draw counts are known."""
        multi_row_indices = np.flatnonzero(stats["frequency"] > 1)
        identity, frequency, _, *spread_stats = (
            take_unchecked(stats[name], multi_row_indices)
            for name in EXAMPLE_STAT_COLUMNS
        )
        group_ids = np.zeros(
            len(stats["label"]), np.min_scalar_type(len(multi_row_indices))
        )
        group_ids[multi_row_indices] = np.arange(1, len(multi_row_indices) + 1)
        return cls(
            stats["label"],
            group_ids,
            [_hash_identity(identity), _downcast_counts(frequency), *spread_stats],
        )

    def weighed(
        self, seed: int | None, draw_counts: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bootstrap weights and labels at the given indices, as described in `drawn`.

        A single-row example keeps its label and uses its draw count as its weight.
        """
        weight = take_unchecked(draw_counts, indices).astype(float)
        label = take_unchecked(self.mean, indices)
        group_ids = take_unchecked(self.group, indices)
        multi_row_indices = np.flatnonzero(group_ids > 0)
        stat_indices = take_unchecked(group_ids, multi_row_indices).astype(int) - 1
        identity_hashes, frequency, variance, min_label, max_label = (
            take_unchecked(stat, stat_indices) for stat in self.group_figures
        )
        frequency = frequency.astype(float)
        if seed is None:
            weight[multi_row_indices] = frequency
            return weight, label
        group_weights = take_unchecked(weight, multi_row_indices)
        large_groups = np.flatnonzero(frequency > MAX_PER_ROW_DRAWS)
        row_counts = take_unchecked(frequency, large_groups)
        draw_deviation = take_unchecked(group_weights, large_groups) - MAX_PER_ROW_DRAWS
        group_weights[large_groups] = np.maximum(
            row_counts + draw_deviation * np.sqrt(row_counts / MAX_PER_ROW_DRAWS), 0
        )
        weight[take_unchecked(multi_row_indices, large_groups)] = take_unchecked(
            group_weights, large_groups
        )
        jitter_scale = np.sqrt(
            3 * variance / np.where(group_weights > 0, group_weights, np.inf)
        )
        uniform_samples = _uniform(
            _xxh64(np.zeros(1, np.uint32), _sampling_hashes(identity_hashes, seed))
        )
        jittered_label = (
            take_unchecked(label, multi_row_indices)
            + (2 * uniform_samples - 1) * jitter_scale
        )
        label[multi_row_indices] = np.minimum(
            np.maximum(jittered_label, min_label), max_label
        )
        return weight, label


@dataclass(frozen=True)
class Block:
    """A dictionary-encoded batch of examples.

    `values` holds each column's sorted distinct values, `ranks` the examples' indices into them,
    and `figures` the per-example statistics.
    """

    values: Sequence[np.ndarray]
    ranks: Sequence[np.ndarray]
    figures: Mapping[str, np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, layout: FeatureLayout) -> "Block":
        """Build a block from rows produced by `to_arrow_compatible`."""
        matrix = layout.matrix(table["features"].combine_chunks())
        values, ranks = zip(
            *(np.unique(column_values, return_inverse=True) for column_values in matrix)
        )
        stats = {name: table[name].to_numpy() for name in EXAMPLE_STAT_COLUMNS}
        return cls(
            values, [_downcast_counts(column_ranks) for column_ranks in ranks], stats
        )

    def grid(self, layout: FeatureLayout, num_bins: int, seed: int | None) -> SplitGrid:
        """Split each numeric feature into bins of roughly equal weight in the seed's bootstrap."""
        weight, _ = drawn(self.figures, seed)
        value_weights = (
            np.bincount(ranks, weight) for ranks in self.ranks[: layout.numbers]
        )
        return SplitGrid(
            layout,
            [
                quantile_thresholds(*pair, num_bins)
                for pair in zip(self.values, value_weights)
            ],
        )

    def bag(self, grid: SplitGrid) -> Bag:
        """Return all examples, binned and weighted by their row counts."""
        weight = _downcast_counts(self.figures["frequency"])
        bins = _bin_features(grid, self.values, self.ranks, np.arange(len(weight)))
        return Bag(bins, weight, self.figures["label"])

    def bootstraps(self, seeds: Sequence[int | None]) -> list["Bootstrap"]:
        """Draw one bootstrap sample per seed; a seed of None keeps every example unchanged."""
        labels = Labels.of(self.figures)
        seed_counts = zip(seeds, _bootstrap_counts(self.figures, seeds))
        return [
            Bootstrap(self.values, self.ranks, labels, *pair) for pair in seed_counts
        ]


class Bootstrap(NamedTuple):
    """A bootstrap sample of a block, where `times` is each example's draw count for `seed`.

    The other fields are shared by all samples of the same block.
    """

    values: Sequence[np.ndarray]
    ranks: Sequence[np.ndarray]
    labels: Labels
    seed: int | None
    times: np.ndarray

    def within(
        self, grid: SplitGrid, tree: Tree, leaves: np.ndarray
    ) -> tuple[Bag, np.ndarray]:
        """Return the sampled examples in the given leaves, and each one's index into `leaves`."""

        def goes_right(slot: int, split_bin: int) -> np.ndarray:
            column = grid.layout.columns[slot]
            values = self.values[column]
            ranks = self.ranks[column]
            if slot < grid.layout.numbers:
                return ranks >= int(
                    values.searchsorted(grid.thresholds[slot][split_bin], "right")
                )
            rank = int(values.searchsorted(slot))
            return ranks == (rank if slot in values[rank : rank + 1] else len(values))

        leaf_marks = tree.marks(leaves, goes_right, len(self.times))
        indices = np.flatnonzero((leaf_marks > 0) & (self.times > 0))
        bins = _bin_features(grid, self.values, self.ranks, indices)
        return (
            Bag(bins, *self.labels.weighed(self.seed, self.times, indices)),
            take_unchecked(leaf_marks, indices) - 1,
        )


def to_arrow_compatible(vectors: DataFrame) -> DataFrame:
    """Convert the output of `Examples.vectors` to Arrow-compatible types."""
    return vectors.select(unpack_features(vectors.columns), *EXAMPLE_STAT_COLUMNS)


def in_blocks(vectors: DataFrame, layout: FeatureLayout) -> RDD[Block]:
    """Checkpoint the examples as blocks, preserving their partitioning and order."""
    ship_library(vectors.sparkSession)

    def serialise_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            yield pa.record_batch({"block": [pickle.dumps(Block.of(table, layout))]})

    blocks_df = checkpoint_df(
        to_arrow_compatible(vectors).mapInArrow(serialise_blocks, "block binary")
    )
    return blocks_df.rdd.map(lambda row: pickle.loads(row.block))


def drawn(
    stats: Mapping[str, np.ndarray], seed: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's bootstrap weight and mean label, or the originals if `seed` is None.

    Each row is drawn a Poisson(1) number of times. For a large group, only `MAX_PER_ROW_DRAWS` rows
    are sampled, and their total is rescaled to the mean and variance of the full group. The label
    is jittered to match the variance of the sample mean, then clipped to the group's label range.
    """
    (draw_counts,) = _bootstrap_counts(stats, [seed])
    return Labels.of(stats).weighed(seed, draw_counts, np.arange(len(draw_counts)))


def _bootstrap_counts(
    stats: Mapping[str, np.ndarray], seeds: Sequence[int | None]
) -> Iterator[np.ndarray]:
    """For each seed, yield every example's total draws over at most `MAX_PER_ROW_DRAWS` rows."""
    identity_hashes = _hash_identity(stats["identity"])
    capped_counts = np.minimum(stats["frequency"], MAX_PER_ROW_DRAWS)
    example_indices = np.repeat(np.arange(len(capped_counts)), capped_counts)
    last_row_indices = np.cumsum(capped_counts) - 1
    row_numbers = (
        np.arange(len(example_indices))
        - take_unchecked(last_row_indices - capped_counts, example_indices)
    ).astype(np.uint32)
    for seed in seeds:
        if seed is None:
            yield np.ones(len(capped_counts), np.uint8)
            continue
        draw_counts = _poisson(
            _xxh64(
                row_numbers,
                take_unchecked(
                    _sampling_hashes(identity_hashes, seed), example_indices
                ),
            )
        )
        # The cumulative sum may overflow, but the differences are small enough to stay correct.
        cumulative_draws = take_unchecked(
            np.cumsum(draw_counts, dtype=np.uint16), last_row_indices
        )
        yield _downcast_counts(np.diff(cumulative_draws, prepend=np.uint16(0)))


def _poisson(hashes: np.ndarray) -> np.ndarray:
    draw_counts = take_unchecked(
        DRAWS_BY_HASH_PREFIX, (hashes >> 64 - LEADING_BITS).view(np.int64)
    )
    ambiguous_indices = np.flatnonzero(draw_counts == UNDECIDED)
    draw_counts[ambiguous_indices] = np.searchsorted(
        POISSON_CDF, _uniform(hashes[ambiguous_indices]), "right"
    )
    return draw_counts


def _hash_identity(identity: np.ndarray) -> np.ndarray:
    return _xxh64(identity, np.array([XXH64_SEED], np.uint64))


def _sampling_hashes(identity_hashes: np.ndarray, seed: int) -> np.ndarray:
    return _xxh64(np.array([seed], np.int64), identity_hashes)


def _uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 11).view(np.int64) * 2.0**-53


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _bin_features(
    grid: SplitGrid,
    values: Sequence[np.ndarray],
    ranks: Sequence[np.ndarray],
    indices: np.ndarray,
) -> np.ndarray:
    """Return the bins of a block's examples at the given indices, with one array row per column."""
    bins_by_rank = (
        grid.bins(column, distinct_values)
        for column, distinct_values in enumerate(values)
    )
    return np.stack(
        [
            take_unchecked(bins, take_unchecked(column_ranks, indices))
            for bins, column_ranks in zip(bins_by_rank, ranks)
        ]
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EXAMPLES_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _xxh64(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Compute the XXH64 hash of each 4-byte or 8-byte integer."""

    def rotate_multiply(bits: np.ndarray, shift: int, prime: np.uint64) -> np.ndarray:
        high_bits = bits >> (64 - shift)
        bits <<= shift
        bits |= high_bits
        bits *= prime
        return bits

    # In-place operations keep the few working arrays in the CPU cache.
    p1, p2, p3, p4, p5 = XXH64_PRIMES
    state = seeds + (p5 + np.uint64(values.itemsize))
    words = values.astype(np.uint64)
    if values.itemsize == 8:
        state = rotate_multiply(state ^ rotate_multiply(words * p2, 31, p1), 27, p1)
        state += p4
    else:
        words *= p1
        state = rotate_multiply(state ^ words, 23, p2)
        state += p3
    for shift, prime in ((33, p2), (29, p3)):
        state ^= state >> shift
        state *= prime
    state ^= state >> 32
    return state
