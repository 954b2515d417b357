"""Bitmap index that finds the boxes containing a point with one table lookup per dimension.

A decision tree leaf is an axis-aligned box, so this scores all trees at once without traversing
them, similar to QuickScorer (Lucchese et al., SIGIR 2015).
"""

from collections.abc import Sequence

import numpy as np

WORD_BITS = 64

# Sized so that a chunk's bitmasks fit in one core's CPU cache.
_CHUNK_POINTS = 256

# Inclusive lower bounds and exclusive upper bounds, one of each per dimension.
Box = tuple[list[float], list[float]]


class BoxIndex:
    """Index over sets of up to ``WORD_BITS`` disjoint boxes: one bitmask per set, one bit per box.

    The box bounds split each dimension into intervals. A lookup table per dimension maps each
    interval to the boxes that span it; intersecting the lookups gives the boxes containing a point.
    """

    def __init__(self, box_sets: Sequence[Sequence[Box]]):
        self._words = len(box_sets)
        set_indices = np.repeat(
            range(len(box_sets)), [len(boxes) for boxes in box_sets]
        )
        bits = np.array(
            [1 << bit for boxes in box_sets for bit in range(len(boxes))], np.uint64
        )
        self._tables = []
        for bounds in np.array([box for boxes in box_sets for box in boxes], float).T:
            edges = np.unique(bounds)
            starts, stops = np.searchsorted(edges, bounds, "right")
            bit_flips = np.zeros((len(edges) + 1, len(box_sets)), np.uint64)
            for rows in (starts, np.maximum(starts, stops)):
                np.bitwise_xor.at(bit_flips, (rows, set_indices), bits)
            self._tables.append(
                (edges, np.bitwise_xor.accumulate(bit_flips, out=bit_flips))
            )

    def find(self, points: Sequence[np.ndarray]) -> np.ndarray:
        """Return the index of the box containing each point, with one row per set.

        The index is ``WORD_BITS`` if no box matches. ``points`` holds one array per dimension.
        NaN and positive infinity are treated as the largest finite float.
        """
        intervals = [
            np.searchsorted(edges, np.fmin(values, np.finfo(float).max), "right")
            for (edges, _), values in zip(self._tables, points)
        ]
        box_indices = np.empty((self._words, len(points[0])), np.uint8)
        for start in range(0, len(points[0]), _CHUNK_POINTS):
            chunk = slice(start, start + _CHUNK_POINTS)
            masks = (
                table.take(rows[chunk], axis=0)
                for (_, table), rows in zip(self._tables, intervals)
            )
            matches = next(masks)
            for mask in masks:
                matches &= mask
            matches -= 1
            box_indices[:, chunk] = np.bitwise_count(matches).T
        return box_indices
