"""Per-leaf histogram aggregation for multiple trees, accumulating each row only once."""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np

from tillwatch.models.trees import Tree

# Limits on memory use per task. These affect performance only, not the result.
_MAX_COMBINATIONS = 2**15
_MAX_CELLS = 2**13

# Sized so that a chunk's rows, values and offsets fit in one core's CPU cache.
_CHUNK_ROWS = 16_384


def group_trees_by_cell_limit(trees: Sequence[Tree]) -> Iterator[list[Tree]]:
    """Yield groups of consecutive trees with few enough leaf combinations to enumerate."""
    group, combinations = [], 1
    for tree in trees:
        leaf_count = len(tree.leaves())
        if group and combinations * leaf_count > _MAX_COMBINATIONS:
            yield group
            group, combinations = [], 1
        group.append(tree)
        combinations *= leaf_count
    yield group


class LeafHistograms:
    """Accumulator that sums complex values by leaf and bin.

    Rows that reach the same leaf in every tree form a *cell*. Consecutive boosted trees are
    similar, so few cells occur. Rows are pre-aggregated by cell, then rolled up to the leaves.
    """

    def __init__(self, trees: Sequence[Tree], bin_counts: Sequence[int]):
        self._trees = trees
        self._shape = [len(tree.leaves()) for tree in trees]
        *self._first_bins, self._width = accumulate(bin_counts, initial=0)
        self._leaf_sums = np.zeros((sum(self._shape), self._width), complex)
        self._clear_cells()

    def add(self, bins: np.ndarray, values: np.ndarray) -> None:
        """Accumulate one value per sample; ``bins`` has shape (features, samples)."""
        cells = np.zeros(len(values), np.int32)
        for tree, leaf_count in zip(self._trees, self._shape):
            cells *= leaf_count
            cells += tree.reached(bins, among_leaves=True)
        for start in range(0, len(values), _CHUNK_ROWS):
            chunk = slice(start, start + _CHUNK_ROWS)
            self._add_to_cells(cells[chunk], bins[:, chunk], values[chunk])

    def sums(self) -> np.ndarray:
        """Return sums with a row per leaf (in tree order) and a column per bin (feature order)."""
        self._pass_on_cells()
        return self._leaf_sums

    def _add_to_cells(
        self, cells: np.ndarray, bins: np.ndarray, values: np.ndarray
    ) -> None:
        offsets = self._starts.take(cells, mode="clip")
        if offsets.min() < 0:
            new_cells = np.unique(cells[offsets < 0])
            if len(self._cells) + len(new_cells) > _MAX_CELLS:
                self._pass_on_cells()
                for rows in np.array_split(np.argsort(cells), min(2, len(cells))):
                    self._add_to_cells(cells[rows], bins[:, rows], values[rows])
                return
            self._open_cells(new_cells)
            offsets = self._starts.take(cells)
        for first_bin, feature_bins in zip(self._first_bins, bins):
            np.add.at(
                self._cell_sums.ravel()[first_bin:], offsets + feature_bins, values
            )

    def _open_cells(self, new: np.ndarray) -> None:
        self._starts[new] = (len(self._cells) + np.arange(len(new))) * self._width
        self._cells = np.append(self._cells, new)
        if len(self._cells) > len(self._cell_sums):
            extra_rows = min(2 * len(self._cells), _MAX_CELLS) - len(self._cell_sums)
            self._cell_sums = np.pad(self._cell_sums, [(0, extra_rows), (0, 0)])

    def _pass_on_cells(self) -> None:
        tree_offsets = np.cumsum([0, *self._shape[:-1]])
        leaf_indices = np.column_stack(np.unravel_index(self._cells, self._shape))
        for leaf_rows, sums in zip(tree_offsets + leaf_indices, self._cell_sums):
            self._leaf_sums[leaf_rows] += sums
        self._clear_cells()

    def _clear_cells(self) -> None:
        self._cells = np.empty(0, np.intp)
        self._starts = np.full(math.prod(self._shape), -1)
        self._cell_sums = np.zeros((0, self._width), complex)
