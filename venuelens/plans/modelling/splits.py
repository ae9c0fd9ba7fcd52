"""Label histograms by tree node and feature bin, and histogram-based split selection."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from venuelens.plans.modelling.trees import FeatureLayout, Tree, take_unchecked

# Above this many possible cells per entry, sorting the entries is faster than using a dense array.
CELLS_PER_ENTRY = 8

# Indicator gains carry rounding error from a subtraction, so gains within this tolerance are tied.
RELATIVE_TIE_TOLERANCE = 1e-9

# Every sample weight is over twice this, so a smaller cell weight is only subtraction round-off.
EMPTY_WEIGHT_THRESHOLD = 0.25


class Histogram(NamedTuple):
    """Sparse histogram of one column. `cells` holds the sorted, non-empty (node, bin) indices.

    `sums` has three rows: weights, weighted labels and weighted squared labels.
    """

    cells: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(
        cls, cells: np.ndarray, weights: np.ndarray, packed_labels: np.ndarray
    ) -> "Histogram":
        """Sum positive weights, and weighted labels and squares (`pack_as_complex`), by cell."""
        max_cell = cells.max(initial=0)
        if max_cell > CELLS_PER_ENTRY * len(cells):
            occupied, inverse = np.unique(cells, return_inverse=True)
            return cls(occupied, cls.of(inverse, weights, packed_labels).sums)
        weight_sums = np.bincount(cells, weights)
        label_sums = np.zeros(max_cell + 1, complex)
        np.add.at(label_sums, cells, packed_labels)
        (occupied,) = (weight_sums > 0).nonzero()
        label_sums = take_unchecked(label_sums, occupied)
        return cls(
            occupied,
            np.array(
                [
                    take_unchecked(weight_sums, occupied),
                    label_sums.real,
                    label_sums.imag,
                ]
            ),
        )

    def plus(self, other: "Histogram") -> "Histogram":
        """Merge two histograms by summing matching cells."""
        if np.array_equal(self.cells, other.cells):
            return Histogram(self.cells, self.sums + other.sums)
        cells, sums = (np.concatenate(arrays, axis=-1) for arrays in zip(self, other))
        return Histogram.of(cells, sums[0], pack_as_complex(sums[1], sums[2]))

    def moved(self, new_positions: np.ndarray, num_bins: int) -> np.ndarray:
        """Remap cell indices to new node positions. Position -1 yields negative indices."""
        return self.cells + take_unchecked(
            (new_positions - np.arange(len(new_positions))) * num_bins,
            self.cells // num_bins,
        )


def pack_as_complex(real: np.ndarray, imag: np.ndarray) -> np.ndarray:
    """Pack two arrays into one complex array so both can be summed in a single pass."""
    packed = np.empty(len(real), complex)
    packed.real, packed.imag = real, imag
    return packed


class Tally(NamedTuple):
    """Sample `counts` and per-column histograms for a set of leaves."""

    counts: np.ndarray
    histograms: Sequence[Histogram]

    def plus(self, other: "Tally") -> "Tally":
        """Merge the counts and histograms of two sets of samples."""
        histograms = list(map(Histogram.plus, self.histograms, other.histograms))
        return Tally(self.counts + other.counts, histograms)


@dataclass(frozen=True)
class SplitGrid:
    """Candidate splits: the `thresholds` of each continuous feature, plus every indicator."""

    layout: FeatureLayout
    thresholds: Sequence[np.ndarray]

    def bins(self, column: int, values: np.ndarray) -> np.ndarray:
        """Map a column's values to bin indices."""
        is_continuous = column < self.layout.numbers
        bins = (
            np.searchsorted(self.thresholds[column], values)
            if is_continuous
            else values
        )
        return bins.astype(np.min_scalar_type(self.width(column)))

    def width(self, column: int) -> int:
        """Return the number of bins in a column."""
        is_continuous = column < self.layout.numbers
        return (
            len(self.thresholds[column]) + 1
            if is_continuous
            else len(self.layout.columns)
        )

    def cell_type(self, num_leaves: int) -> np.dtype:
        """Return the smallest, and therefore fastest, integer dtype that can index every cell."""
        max_bins = max(map(self.width, range(self.layout.numbers + 1)))
        return np.min_scalar_type(num_leaves * max_bins)

    def unbinned(self, tree: Tree) -> Tree:
        """Convert a tree's thresholds from bin indices to raw feature values."""
        threshold = tree.threshold.copy()
        for slot, bin_edges in enumerate(self.thresholds):
            split_mask = (tree.slot == slot) & np.isfinite(tree.threshold)
            threshold[split_mask] = bin_edges[tree.threshold[split_mask].astype(int)]
        return replace(tree, threshold=threshold)


def quantile_thresholds(
    values: np.ndarray, weights: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return midpoints dividing sorted, distinct values into up to `max_bins` of similar weight."""
    values = values[weights > 0]
    cum_weights = np.cumsum(weights[weights > 0]).tolist()
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= max_bins:
        return midpoints
    target = stride = cum_weights[-1] / max_bins
    selected = []
    for i in range(len(midpoints)):
        if abs(cum_weights[i] - target) < abs(cum_weights[i + 1] - target):
            selected.append(i)
            target += stride
    return midpoints[selected]


@dataclass(frozen=True)
class Sapling:
    """A partially built tree, with its `open` (still splittable) leaves and their label `variance`.

    For each open leaf, `parent` is its parent's position among the previous level's open leaves,
    and `lighter` is that parent's child with the lower total weight.
    """

    grid: SplitGrid
    tree: Tree
    open: np.ndarray
    variance: np.ndarray
    parent: np.ndarray
    lighter: np.ndarray

    @classmethod
    def on(cls, grid: SplitGrid) -> "Sapling":
        """Create an unfitted tree with only a root node."""
        root, placeholder = np.zeros(1, int), np.zeros(1)
        tree = Tree(
            root.astype(np.int32),
            np.full(1, np.inf),
            root,
            placeholder,
            placeholder,
            depth=0,
        )
        return cls(grid, tree, root, placeholder, root, root)

    def places(
        self, leaves: np.ndarray, candidates: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each leaf's position in `candidates` (default: open leaves), or -1 if absent."""
        candidates = self.open if candidates is None else candidates
        positions = np.full(len(self.tree.left), -1)
        positions[candidates] = np.arange(len(candidates))
        return take_unchecked(positions, leaves)

    def keeping(self, selector: np.ndarray) -> "Sapling":
        """Return the same tree with only the selected leaves left open."""
        leaf_arrays = self.open, self.variance, self.parent, self.lighter
        return Sapling(
            self.grid, self.tree, *(array[selector] for array in leaf_arrays)
        )

    def light_leaves(self) -> np.ndarray:
        """Return the lower-weight siblings, whose samples must be aggregated for `completed`."""
        return np.unique(self.lighter)

    def completed(self, light_stats: Tally, parent_stats: Tally | None) -> Tally:
        """Return statistics for all open leaves using histogram subtraction.

        Each higher-weight leaf is computed as its parent minus its lower-weight sibling.
        """
        if parent_stats is None:
            return light_stats
        _, first_indices, sibling = np.unique(
            self.lighter, return_index=True, return_inverse=True
        )
        is_light = self.open == self.lighter
        parents = self.parent[first_indices]
        light_positions = np.full(len(parents), -1)
        heavy_positions = np.full(len(parent_stats.counts), -1)
        light_positions[sibling[is_light]] = np.flatnonzero(is_light)
        heavy_positions[self.parent[~is_light]] = np.flatnonzero(~is_light)
        histograms = []
        for column, (light_hist, parent_hist) in enumerate(
            zip(light_stats.histograms, parent_stats.histograms)
        ):
            num_bins = self.grid.width(column)
            heavy_sums = parent_hist.sums.copy()
            indices = np.searchsorted(
                parent_hist.cells, light_hist.moved(parents, num_bins)
            )
            for heavy_row, light_row in zip(heavy_sums, light_hist.sums):
                heavy_row[indices] -= light_row
            cells = np.append(
                light_hist.moved(light_positions, num_bins),
                parent_hist.moved(heavy_positions, num_bins),
            )
            sums = np.hstack([light_hist.sums, heavy_sums])
            valid_indices = np.flatnonzero(
                (cells >= 0) & (sums[0] > EMPTY_WEIGHT_THRESHOLD)
            )
            valid_indices = valid_indices.take(
                np.argsort(cells.take(valid_indices), kind="stable")
            )
            histograms.append(
                Histogram(
                    take_unchecked(cells, valid_indices),
                    take_unchecked(sums, valid_indices),
                )
            )
        counts = light_stats.counts[sibling]
        return Tally(
            np.where(is_light, counts, parent_stats.counts[self.parent] - counts),
            histograms,
        )

    def grown(self, histograms: Sequence[Histogram]) -> "Sapling":
        """Apply each open leaf's highest-gain split, breaking ties by the lowest slot."""
        tree, variance = self.tree, self.variance
        if not tree.depth:
            total = histograms[0].sums.sum(axis=1, keepdims=True)
            tree, variance = replace(tree, value=total[1] / total[0]), _variance(total)
        candidates = np.stack(
            [self._offer(*column, variance) for column in enumerate(histograms)]
        )
        margins = RELATIVE_TIE_TOLERANCE * np.cumsum(
            np.arange(len(candidates)) >= self.grid.layout.numbers
        )
        best_columns = (candidates[:, 0] * (1 - margins[:, None])).argmax(axis=0)
        best = candidates[best_columns, :, np.arange(len(self.open))]
        positions = np.flatnonzero(best[:, 0] > 0)
        parents = self.open[positions]
        best = best[positions]
        if not len(parents):
            return replace(self, tree=tree).keeping(positions)
        sums = best[:, 3:].reshape(-1, 3).T
        children = len(tree.left) + np.arange(2 * len(parents))
        slot = np.append(tree.slot, np.zeros(len(children), np.int32))
        threshold = np.append(tree.threshold, np.full(len(children), np.inf))
        left = np.append(tree.left, children)
        gain = np.append(tree.gain, np.zeros(len(children)))
        gain[parents] = best[:, 0] * (sums[0, ::2] + sums[0, 1::2])
        slot[parents], threshold[parents], left[parents] = (
            best[:, 1],
            best[:, 2],
            children[::2],
        )
        value, variance = np.append(tree.value, sums[1] / sums[0]), _variance(sums)
        tree = Tree(slot, threshold, left, value, gain, tree.depth + 1)
        lighter = children[::2] + (sums[0, 1::2] < sums[0, ::2])
        next_state = Sapling(
            self.grid, tree, children, variance, positions.repeat(2), lighter.repeat(2)
        )
        return next_state.keeping(variance >= np.spacing(1))

    def _offer(
        self, column: int, histogram: Histogram, variance: np.ndarray
    ) -> np.ndarray:
        """Find each open leaf's best split on a column: gain, slot, threshold and child sums."""
        (cells, sums), num_bins = histogram, self.grid.width(column)
        nodes = cells // num_bins
        sizes = np.bincount(nodes)
        starts = np.cumsum(sizes) - sizes
        ranks = np.arange(len(cells)) - take_unchecked(starts, nodes)
        is_continuous = column < self.grid.layout.numbers
        if is_continuous:
            cum_sums = np.zeros((3, len(sizes), sizes.max()))
            flat_indices = nodes * sizes.max() + ranks
            for row, terms in zip(cum_sums.reshape(3, -1), sums):
                row[flat_indices] = terms
            cum_sums.cumsum(axis=2, out=cum_sums)
            left = take_unchecked(cum_sums.reshape(3, -1), flat_indices)
            right = take_unchecked(cum_sums[:, :, -1], nodes) - left
        else:
            left = take_unchecked(np.add.reduceat(sums, starts, axis=1), nodes) - sums
            right = sums
        weight = left[0] + right[0]
        gain = take_unchecked(variance, nodes)
        with np.errstate(divide="ignore", invalid="ignore"):
            for side in (left, right):
                gain -= side[0] / weight * _variance(side)
        gain[(left[0] <= 0) | (right[0] <= 0)] = 0
        max_gain = np.maximum.reduceat(gain, starts)
        is_best = gain >= take_unchecked(
            (
                max_gain
                if is_continuous
                else max_gain - RELATIVE_TIE_TOLERANCE * abs(max_gain)
            ),
            nodes,
        )
        best = starts + np.minimum.reduceat(np.where(is_best, ranks, num_bins), starts)
        bins = cells[best] % num_bins
        slot, threshold = (
            (np.full(len(best), column), bins) if is_continuous else (bins, bins - 1)
        )
        return np.vstack([gain[best], slot, threshold, left[:, best], right[:, best]])


def _variance(sums: np.ndarray) -> np.ndarray:
    weight_sum, label_sum, square_sum = sums
    return (square_sum - label_sum * label_sum / weight_sum) / weight_sum
