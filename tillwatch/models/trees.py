"""Array-based decision trees, their serialization, and scoring on Spark columns."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property, reduce
from itertools import accumulate, batched, groupby
from operator import add, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct

from tillwatch.models.boxes import WORD_BITS, Box, BoxIndex
from tillwatch.schemas import MODEL_INPUTS

LEAF = -1

# Trees are loaded and scored in groups of about this many nodes. Default settings need one group.
GROUP_NODES = 200_000

# Approximate costs, in split evaluations, of selecting a branch's rows and of copying a row.
_SMALL_BRANCH_SPLITS = 3
_SPLITS_PER_COPY = 64

# Index size is quadratic in the number of bitmask words, reaching about 8 MB at this limit.
_INDEX_WORDS = 128

# Arrow batches are buffered to about this many rows before computing value counts.
_COUNTED_ROWS = 100_000


class Tree(NamedTuple):
    """A decision tree as parallel per-node arrays. Node 0 is the root; parents precede children.

    A row goes ``left`` if its input at index ``feature`` is below ``threshold``, else ``right``.
    Traversal stops where ``feature`` is ``LEAF``, and that node's ``value`` is the prediction.
    """

    feature: list[int]
    threshold: list[float]
    left: list[int]
    right: list[int]
    value: list[float]

    @classmethod
    def single_leaf(cls) -> "Tree":
        return cls([LEAF], [0.0], [LEAF], [LEAF], [0.0])

    def split(self, node: int, feature: int, threshold: float) -> tuple[int, int]:
        """Turn a leaf into an internal node and return the IDs of its two new leaves."""
        children = len(self.feature), len(self.feature) + 1
        for field_values, leaf_default in zip(self, self.single_leaf()):
            field_values.extend(2 * leaf_default)
        self.feature[node], self.threshold[node] = feature, threshold
        self.left[node], self.right[node] = children
        return children

    def leaves(self) -> list[int]:
        return [node for node, feature in enumerate(self.feature) if feature == LEAF]

    def depths(self) -> list[int]:
        """Return the depth of each node, with the root at depth 0."""
        depths = [0] * len(self.feature)
        for node, feature in enumerate(self.feature):
            if feature != LEAF:
                depths[self.left[node]] = depths[self.right[node]] = depths[node] + 1
        return depths

    def boxes(self) -> dict[int, Box]:
        """Return each leaf's bounding box in feature space."""
        boxes = {0: ([-math.inf] * len(MODEL_INPUTS), [math.inf] * len(MODEL_INPUTS))}
        for node, (feature, threshold) in enumerate(zip(self.feature, self.threshold)):
            if feature != LEAF:
                lower, upper = boxes.pop(node)
                left_upper = upper.copy()
                right_lower = lower.copy()
                split_point = min(upper[feature], max(lower[feature], threshold))
                left_upper[feature] = right_lower[feature] = split_point
                boxes[self.left[node]] = lower, left_upper
                boxes[self.right[node]] = right_lower, upper
        return boxes

    def reached(
        self, inputs: Sequence[np.ndarray], *, among_leaves: bool = False
    ) -> np.ndarray:
        """Return each row's leaf as a node ID, or as an index into the leaves if ``among_leaves``.

        ``inputs`` holds one array per feature. Evaluation is vectorized and bottom-up: each node
        selects between its children's results. On small trees this branchless arithmetic is several
        times faster than path traversal. A large subtree that few rows reach is evaluated on those
        rows only.
        """
        id_type = np.min_scalar_type(-len(self.feature)).type
        leaves = enumerate(self.leaves())
        leaf_ids = {
            node: id_type(index if among_leaves else node) for index, node in leaves
        }
        num_splits = [0] * len(self.feature)
        for node in reversed(range(len(self.feature))):
            if node not in leaf_ids:
                num_splits[node] = (
                    1 + num_splits[self.left[node]] + num_splits[self.right[node]]
                )

        def evaluate(node: int, columns: Sequence[np.ndarray]):
            if node in leaf_ids:
                return leaf_ids[node]
            left, right = self.left[node], self.right[node]
            left_mask = columns[self.feature[node]] < self.threshold[node]
            if max(num_splits[left], num_splits[right]) > _SMALL_BRANCH_SPLITS:
                ratio = np.count_nonzero(left_mask) / max(1, len(left_mask))
                (ratio, minority), (_, majority) = sorted(
                    [(ratio, left), (1 - ratio, right)]
                )
                if (
                    num_splits[minority]
                    > _SMALL_BRANCH_SPLITS + ratio * _SPLITS_PER_COPY
                ):
                    indices = np.flatnonzero(
                        left_mask if minority == left else ~left_mask
                    )
                    result = np.full(
                        len(left_mask), evaluate(majority, columns), id_type
                    )
                    result[indices] = evaluate(
                        minority, [column[indices] for column in columns]
                    )
                    return result
            right_ids = evaluate(right, columns)
            return right_ids + left_mask.view(np.int8) * (
                evaluate(left, columns) - right_ids
            )

        return np.broadcast_to(evaluate(0, list(inputs)), len(inputs[0]))

    @classmethod
    def from_nodes(cls, nodes: Sequence[Mapping], value_field: str) -> "Tree":
        """Deserialize a tree from node records, reading leaf values from ``value_field``."""
        tree, queue = cls.single_leaf(), [(0, 0)]
        for node, position in queue:
            record = nodes[position]
            if record["feature"] is None:
                tree.value[node] = record[value_field]
            else:
                feature = MODEL_INPUTS.index(record["feature"])
                children = tree.split(node, feature, record["threshold"])
                queue.extend(zip(children, (record["left_node"], record["right_node"])))
        return tree

    def to_nodes(self, value_field: str) -> list[dict]:
        """Serialize to node records, storing features by name so their order does not matter."""
        return [
            (
                {value_field: value}
                if feature == LEAF
                else {
                    "feature": MODEL_INPUTS[feature],
                    "threshold": threshold,
                    "left_node": left,
                    "right_node": right,
                }
            )
            for feature, threshold, left, right, value in zip(*self)
        ]


class TreeScorer:
    """Computes per-tree predictions. Each task builds the leaf index lazily on first use."""

    def __init__(self, trees: Sequence[Tree]):
        self._trees = trees

    @cached_property
    def _indexes(self) -> list[tuple[Sequence[int], Sequence[np.ndarray], BoxIndex]]:
        words = []
        for tree_id, tree in enumerate(self._trees):
            for leaves in batched(tree.boxes().items(), WORD_BITS):
                # The trailing 0 is for rows whose leaf is in another bitmask word of this tree.
                values = np.array([*(tree.value[leaf] for leaf, _ in leaves), 0])
                words.append((tree_id, values, [box for _, box in leaves]))
        chunks = (zip(*chunk) for chunk in batched(words, _INDEX_WORDS))
        return [
            (tree_ids, values, BoxIndex(boxes)) for tree_ids, values, boxes in chunks
        ]

    def of(self, inputs: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the per-row leaf values of each tree, given one array per model input."""
        word_scores = (
            (tree_id, leaf_values.take(leaf_indices, mode="clip"))
            for tree_ids, values, index in self._indexes
            for tree_id, leaf_values, leaf_indices in zip(
                tree_ids, values, index.find(inputs)
            )
        )
        for _, tree_scores in groupby(word_scores, itemgetter(0)):
            yield reduce(add, map(itemgetter(1), tree_scores))


def to_input_arrays(inputs: pa.StructArray) -> list[np.ndarray]:
    """Convert an Arrow batch of model inputs to one NumPy array per field."""
    return [field.to_numpy() for field in inputs.flatten()]


def group_trees_by_node_count[T](
    trees: Sequence[T], node_counts: Sequence[int]
) -> list[list[T]]:
    """Split trees into consecutive groups of about ``GROUP_NODES`` nodes."""
    keys = (offset // GROUP_NODES for offset in accumulate(node_counts, initial=0))
    return [
        [tree for _, tree in group]
        for _, group in groupby(zip(keys, trees), itemgetter(0))
    ]


def leaf_sum(trees: Sequence[Tree], inputs: Sequence[Column]) -> Column:
    """Sum each row's leaf values across all trees, using one partial sum per tree group.

    Thousands of nodes are too many for Spark codegen, so Arrow batches are scored with NumPy.
    """
    groups = group_trees_by_node_count(trees, [len(tree.feature) for tree in trees])
    return reduce(add, (_group_sum(group, inputs) for group in groups))


def _group_sum(trees: Sequence[Tree], inputs: Sequence[Column]) -> Column:
    scorer = TreeScorer(trees)

    @arrow_udf("double")
    def sum_leaves(batch: pa.Array) -> pa.Array:
        return pa.array(sum(scorer.of(to_input_arrays(batch))))

    return sum_leaves(struct(*inputs))


def _rebatch_by_label(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Combine input batches into larger ones, then split each by its label (the last column)."""

    def buffer_batches() -> Iterator[pa.Table]:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(batch)
            if (row_count := row_count + len(batch)) >= _COUNTED_ROWS:
                yield pa.Table.from_batches(buffer)
                buffer, row_count = [], 0
        if buffer:
            yield pa.Table.from_batches(buffer)

    for table in buffer_batches():
        *inputs, labels = (column.to_numpy() for column in table.columns)
        for label in np.unique(labels):
            yield int(label), [values[labels == label] for values in inputs]


def cumulative_leaf_sums(
    trees: Sequence[Tree], labelled_df: DataFrame, inputs: Sequence[Column]
) -> DataFrame:
    """Compute each row's ``margin`` after every tree: its :func:`leaf_sum` through ``tree_no``.

    Within a task, rows with the same margin and ``is_fraud`` are pre-aggregated, with their
    count in ``copies``.
    """
    scorer = TreeScorer(trees)

    def count_margins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, arrays in _rebatch_by_label(batches):
            for tree_no, sums in enumerate(accumulate(scorer.of(arrays))):
                margins, counts = np.unique(sums, return_counts=True)
                yield pa.record_batch(
                    {
                        "tree_no": np.full(len(margins), tree_no, np.int32),
                        "is_fraud": np.full(len(margins), label, np.int32),
                        "margin": margins,
                        "copies": counts,
                    }
                )

    output_schema = "tree_no int, is_fraud int, margin double, copies long"
    return labelled_df.select(*inputs, "is_fraud").mapInArrow(
        count_margins, output_schema
    )
