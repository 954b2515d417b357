"""Fraud classifier: second-order boosted trees, trained on all rows by histogram aggregation.

The objective follows Chen and Guestrin (KDD 2016): logistic loss, Newton steps and an L2 penalty
on leaves. MLlib's ``GBTClassifier`` takes first-order steps only, and it needs one pass over the
data for every level of every tree, about 600 in total.

Here tree growth is pipelined: each pass adds one level to up to ``max_depth`` trees and completes
the oldest, so 100 trees of depth 6 take 105 passes. As a result, upper splits use gradients that
are stale by a few trees; a tree's final splits and all its leaf values use current gradients.
A pass depends only on the binned rows and the existing trees, so failed tasks are safe to retry.

The model is independent of row partitioning and order: bins come from counts on a fixed grid, and
gradients and Hessians are quantized so that their sums are exact.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import astuple, dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    exp,
    expr,
    floor,
    lit,
    posexplode,
    xxhash64,
)

from tillwatch.errors import JobError, MissingClassError
from tillwatch.models.histograms import LeafHistograms, group_trees_by_cell_limit
from tillwatch.models.trees import LEAF, TreeScorer, Tree, leaf_sum
from tillwatch.operators.features import is_labelled, model_inputs
from tillwatch.schemas import MODEL_INPUTS

# Feature values are counted in cells of about 1% relative width; under 200,000 cover all doubles.
_CELLS_PER_UNIT = 128
_MIN_GAIN = 1e-6

# Batching and partitioning of each pass. These affect performance only, not the result.
_BLOCK_ROWS = 120_000
_BLOCKS_HELD = 8
_MAX_PIECE_ROWS = 1_000
_MIN_TASK_ROWS = 30_000
_MAX_TASK_ROWS = 20_000_000
_REDUCE_FAN_IN = 64
_TREES_PER_CACHE_UPDATE = 4

# Each cache update extends the RDD lineage, so updates become less frequent as trees accumulate.
_TREES_PER_LONGER_WAIT = 40

# A batch of samples: a byte matrix with one row per feature plus a label row, and their log-odds.
Block = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for the classifier's size and regularization.

    Each feature has up to ``bins`` - 1 candidate splits, half from each class's quantiles. With
    more than ``max_rows`` labelled transactions, training uses a random sample of about that size.
    """

    tree_count: int = 100
    max_depth: int = 6
    learning_rate: float = 0.1
    l2_penalty: float = 1.0
    min_child_weight: float = 1.0
    bins: int = 96
    max_rows: int = 10**12

    def __post_init__(self) -> None:
        if min(astuple(self)) <= 0:
            raise JobError(f"Every setting must be positive: {self}")
        if not 3 <= self.bins <= 255:
            raise JobError("The number of bins must be from 3 to 255")

    def for_record(self, imbalance_ratio: float) -> dict[str, float]:
        """Return the training parameters to record in the registry and the ledger."""
        return {
            "tree_count": self.tree_count,
            "max_depth": self.max_depth,
            "learning_rate": self.learning_rate,
            "imbalance_ratio": imbalance_ratio,
        }


@dataclass(frozen=True)
class Classifier:
    """Boosted trees whose leaf values sum to the log-odds of fraud."""

    trees: Sequence[Tree]

    def fraud_prob(self, inputs: Sequence[Column]) -> Column:
        return 1 / (1 + exp(-leaf_sum(self.trees, inputs)))


class TrainingSet:
    """The labelled rows of a feature table, binned to one byte per feature and cached as blocks.

    Use it as a context manager. Multiple classifiers can be fitted on it, including concurrently;
    they share the ``bins`` and ``max_rows`` of ``settings``. ``features`` is read twice, so it
    should be cheap to read.
    """

    def __init__(
        self, features: DataFrame, settings: BoostingSettings = BoostingSettings()
    ):
        labelled = features.filter(is_labelled())
        class_counts, self._edges = _compute_class_counts_and_bin_edges(
            labelled, settings.bins
        )
        if sum(class_counts) > settings.max_rows:
            uniform_hash = xxhash64("transaction_id", lit("fit")) / 2.0**64 + 0.5
            labelled = labelled.filter(
                uniform_hash < settings.max_rows / sum(class_counts)
            )
            class_counts, self._edges = _compute_class_counts_and_bin_edges(
                labelled, settings.bins
            )
        self.rows = sum(class_counts)
        self.imbalance_ratio = class_counts[0] / class_counts[1]
        training_df = labelled.select(*model_inputs(), "is_fraud")
        self._blocks = _build_binned_blocks(training_df, self._edges, self.rows)

    def __enter__(self) -> "TrainingSet":
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def __exit__(self, *_) -> None:
        self._blocks.unpersist()

    def fit(self, settings: BoostingSettings) -> Classifier:
        """Fit a classifier with balanced class weights, giving both classes equal total weight."""
        return self.fit_each([settings])[0]

    def fit_each(self, trials: Sequence[BoostingSettings]) -> list[Classifier]:
        """Fit one classifier per trial as :meth:`fit` would, sharing the passes over the data."""
        bin_counts = [len(edges) + 1 for edges in self._edges]
        # The total weight is less than twice the row count, so no sum needs more than 53 bits.
        grid = 2.0 ** (self.rows.bit_length() - 51)
        finished: list[list[Tree]] = [[] for _ in trials]
        growing: list[list[Tree]] = [[] for _ in trials]
        histogram_fn = partial(
            _compute_histograms_by_fit, growing, bin_counts, self.imbalance_ratio, grid
        )
        with closing(_ScoredBlocks(self._blocks)) as blocks:
            for step in range(
                1, max(trial.tree_count + trial.max_depth for trial in trials)
            ):
                for trial, trees in zip(trials, growing):
                    if step <= trial.tree_count:
                        trees.append(Tree.single_leaf())
                leaf_counts = [
                    sum(len(tree.leaves()) for tree in trees) for trees in growing
                ]
                by_fit = np.split(
                    blocks.total(finished, histogram_fn), np.cumsum(leaf_counts)
                )
                for trial, trees, ensemble, histograms in zip(
                    trials, growing, finished, by_fit
                ):
                    if trees:
                        _deepen(trees, histograms, bin_counts, trial)
                        if step >= trial.max_depth:
                            ensemble.append(trees.pop(0))
        return [
            Classifier(list(map(self._with_real_thresholds, trees)))
            for trees in finished
        ]

    def _with_real_thresholds(self, tree: Tree) -> Tree:
        """Convert a tree's thresholds from the bin indices used in training to feature values."""
        thresholds = [
            0.0 if feature == LEAF else float(self._edges[feature][first_right_bin - 1])
            for feature, first_right_bin in zip(tree.feature, tree.threshold)
        ]
        return tree._replace(threshold=thresholds)


class _ScoredBlocks:
    """Training blocks cached with one row of log-odds per fit, refreshed every few trees."""

    def __init__(self, blocks: RDD):
        self._shared = self._current = blocks
        self._trees_cached: dict[int, int] = {}
        self._reduce_depth = max(
            1, math.ceil(math.log(blocks.getNumPartitions(), _REDUCE_FAN_IN))
        )

    def total(
        self, fits: Sequence[Sequence[Tree]], partition_fn: Callable
    ) -> np.ndarray:
        """Score the blocks with each fit's trees and sum ``partition_fn`` over all partitions."""
        previous = self._current
        pending = [
            trees[self._trees_cached.get(i, 0) :] for i, trees in enumerate(fits)
        ]
        scored = previous.map(partial(_add_trees_by_fit, pending))
        cache_interval = max(
            _TREES_PER_CACHE_UPDATE, max(map(len, fits)) // _TREES_PER_LONGER_WAIT
        )
        if max(map(len, pending)) >= cache_interval:
            self._current = scored.persist(StorageLevel.MEMORY_AND_DISK)
            self._trees_cached = dict(enumerate(map(len, fits)))
        result = scored.mapPartitions(partition_fn).treeReduce(
            np.add, self._reduce_depth
        )
        if previous is not self._current:
            self._release(previous)
        return result

    def close(self) -> None:
        self._release(self._current)

    def _release(self, blocks: RDD) -> None:
        if blocks is not self._shared:
            blocks.unpersist()


def fit_classifier(
    features: DataFrame, settings: BoostingSettings
) -> tuple[Classifier, float]:
    """Fit a classifier on a feature table and return it with the fraud class weight."""
    with TrainingSet(features, settings) as training_set:
        return training_set.fit(settings), training_set.imbalance_ratio


def _compute_class_counts_and_bin_edges(
    labelled: DataFrame, bins: int
) -> tuple[list[int], list[np.ndarray]]:
    """Return the row count of each class and the bin edges of each feature.

    Edges use per-class quantiles, since overall quantiles would bin the rare fraud class too
    coarsely. Each quantile is approximated by the minimum value in its grid cell.
    """
    values = labelled.select("is_fraud", posexplode(array(*model_inputs())))
    cells = values.groupBy(
        "is_fraud", "pos", floor(asinh("col") * _CELLS_PER_UNIT)
    ).agg(F.min("col").alias("value"), F.count("*").alias("inside"))
    window = Window.partitionBy("is_fraud", "pos")
    bins_per_class = (bins + 1) // 2
    cumulative_count = F.sum("inside").over(window.orderBy("value"))
    quantiles = (
        cells.withColumns(
            {"through": cumulative_count, "size": F.sum("inside").over(window)}
        )
        .withColumn("passed", expr(f"(through - inside) * {bins_per_class} div size"))
        .filter(
            f"least(through * {bins_per_class} div size, {bins_per_class - 1}) > passed"
        )
        .collect()
    )
    class_counts = {quantile.is_fraud: quantile.size for quantile in quantiles}
    for label in (0, 1):
        if label not in class_counts:
            raise MissingClassError(
                f"Cannot train: no training row has is_fraud = {label}"
            )
    by_feature = [
        [q.value for q in quantiles if q.pos == pos] for pos in range(len(MODEL_INPUTS))
    ]
    return [class_counts[0], class_counts[1]], [
        _compute_bin_edges(values) for values in by_feature
    ]


def _compute_bin_edges(quantiles: Sequence[float]) -> np.ndarray:
    """Place edges just below observed values, so noise in a recomputed feature cannot cross one."""
    values = np.array(quantiles)
    return np.unique(values - 1e-7 * np.maximum(1, np.abs(values)))


def _build_binned_blocks(
    df: DataFrame, edges: Sequence[np.ndarray], row_count: int
) -> RDD:
    """Bin the training rows and pack them into blocks with log-odds initialized to zero.

    This uses an RDD because each pass is just a loop over a partition's arrays and a tree
    reduction. Planning a new query a hundred times would cost more than the work itself.
    """

    def bin_and_serialize(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *inputs, labels = (column.to_numpy() for column in batch.columns)
            bins = [
                np.searchsorted(cuts, values, "right")
                for cuts, values in zip(edges, inputs)
            ]
            matrix = np.array([*bins, labels], np.uint8)
            chunks = np.hsplit(matrix, range(chunk_rows, len(labels), chunk_rows))
            yield pa.record_batch({"block": [chunk.tobytes() for chunk in chunks]})

    def assemble_blocks(serialized_chunks: Iterable[Row]) -> Iterator[Block]:
        pending = [np.empty((len(edges) + 1, 0), np.uint8)]
        size = 0
        for row in serialized_chunks:
            if size >= _BLOCK_ROWS:
                yield np.hstack(pending), np.zeros(size, np.float32)
                pending, size = [], 0
            pending.append(
                np.frombuffer(row.block, np.uint8).reshape(len(edges) + 1, -1)
            )
            size += pending[-1].shape[1]
        yield np.hstack(pending), np.zeros(size, np.float32)

    cores = df.sparkSession.sparkContext.defaultParallelism
    partition_count = max(
        min(cores, math.ceil(row_count / _MIN_TASK_ROWS)),
        math.ceil(row_count / _MAX_TASK_ROWS),
    )
    chunk_rows = min(_MAX_PIECE_ROWS, math.ceil(row_count / partition_count))
    # Every pass waits for its largest partition, so one shuffle to remove skew is worth the cost.
    return (
        df.mapInArrow(bin_and_serialize, "block binary")
        .repartition(partition_count)
        .rdd.mapPartitions(assemble_blocks)
    )


def _add_trees(trees: Sequence[Tree], block: Block) -> Block:
    matrix, log_odds = block
    for tree in trees:
        log_odds = log_odds + np.float32(tree.value).take(
            tree.reached(matrix), mode="clip"
        )
    return matrix, log_odds


def _add_trees_by_fit(fits: Sequence[Sequence[Tree]], block: Block) -> Block:
    matrix, log_odds = block
    by_fit = zip(fits, np.broadcast_to(log_odds, (len(fits), matrix.shape[1])))
    return matrix, np.array(
        [_add_trees(trees, (matrix, scores))[1] for trees, scores in by_fit]
    )


def _compute_histograms_by_fit(
    fits: Sequence[Sequence[Tree]],
    bin_counts: Sequence[int],
    fraud_weight: float,
    grid: float,
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """For each batch of blocks, yield :func:`_compute_histograms` concatenated across fits."""
    for batch in batched(blocks, _BLOCKS_HELD):
        histograms = []
        for fit_index, growing in enumerate(fits):
            fit_blocks = ((matrix, log_odds[fit_index]) for matrix, log_odds in batch)
            histograms += (
                _compute_histograms(growing, bin_counts, fraud_weight, grid, fit_blocks)
                if growing
                else []
            )
        yield np.concatenate(histograms)


def _compute_histograms(
    growing: Sequence[Tree],
    bin_counts: Sequence[int],
    fraud_weight: float,
    grid: float,
    blocks: Iterable[Block],
) -> list[np.ndarray]:
    """Sum gradients and Hessians over the blocks, with a row per growing leaf and a column per bin.

    The gradient is the real part and the Hessian the imaginary part, so one addition sums both.
    """
    accumulators = [
        LeafHistograms(trees, bin_counts)
        for trees in group_trees_by_cell_limit(growing)
    ]
    class_weights = np.array([1.0, fraud_weight]) / grid
    for matrix, log_odds in blocks:
        labels = matrix[-1]
        prob = 0.5 + np.tanh(log_odds / 2) / 2
        weight = class_weights.take(labels, mode="clip")
        derivatives = np.empty(len(labels), complex)
        np.multiply(weight, prob - labels, out=derivatives.real)
        np.multiply(weight, prob * (1 - prob), out=derivatives.imag)
        np.rint(derivatives.view(float), out=derivatives.view(float))
        for accumulator in accumulators:
            accumulator.add(matrix[:-1], derivatives)
    return [np.concatenate([accumulator.sums() for accumulator in accumulators]) * grid]


def _deepen(
    growing: Sequence[Tree],
    histograms: np.ndarray,
    bin_counts: Sequence[int],
    settings: BoostingSettings,
) -> None:
    """Split each leaf with sufficient gain and set every leaf value to its Newton step."""
    by_feature = np.hsplit(histograms, np.cumsum(bin_counts)[:-1])
    left = np.hstack([np.cumsum(sums, axis=1) for sums in by_feature])
    parent = by_feature[0].sum(axis=1, keepdims=True)
    right = parent - left

    def node_score(sums: np.ndarray) -> np.ndarray:
        return sums.real**2 / (sums.imag + settings.l2_penalty)

    def newton_step(sums: complex) -> float:
        return float(
            -settings.learning_rate * sums.real / (sums.imag + settings.l2_penalty)
        )

    meets_min_weight = np.minimum(left.imag, right.imag) >= settings.min_child_weight
    gains = np.where(
        meets_min_weight, node_score(left) + node_score(right) - node_score(parent), 0
    )
    splits = [
        (feature, b + 1)
        for feature, count in enumerate(bin_counts)
        for b in range(count)
    ]
    leaves = [(tree, node) for tree in growing for node in tree.leaves()]
    for leaf_index, (tree, node) in enumerate(leaves):
        tree.value[node] = newton_step(parent[leaf_index, 0])
        best_split = gains[leaf_index].argmax()
        if gains[leaf_index, best_split] > _MIN_GAIN:
            for child, sums in zip(
                tree.split(node, *splits[best_split]), (left, right)
            ):
                tree.value[child] = newton_step(sums[leaf_index, best_split])


def count_rows_per_node(classifier: Classifier, features: DataFrame) -> DataFrame:
    """Count the feature rows that pass through each node of each tree, as ``train_rows``."""
    scorer = TreeScorer(
        [tree._replace(value=range(len(tree.value))) for tree in classifier.trees]
    )

    def count_visits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        visits = [np.zeros(len(tree.feature), np.int64) for tree in classifier.trees]
        for batch in batches:
            inputs = [column.to_numpy() for column in batch.columns]
            for leaf_ids, counts in zip(scorer.of(inputs), visits):
                counts += np.bincount(leaf_ids, minlength=len(counts))
        for tree, counts in zip(classifier.trees, visits):
            for node in reversed(range(len(counts))):
                if tree.feature[node] != LEAF:
                    counts[node] = counts[tree.left[node]] + counts[tree.right[node]]
        yield pa.record_batch(
            {"tree_no": np.arange(len(visits), dtype=np.int32), "visits": visits}
        )

    return (
        features.select(*model_inputs())
        .mapInArrow(count_visits, "tree_no int, visits array<bigint>")
        .select("tree_no", posexplode("visits").alias("node_no", "visits"))
        .groupBy("tree_no", "node_no")
        .agg(F.sum("visits").alias("train_rows"))
    )
