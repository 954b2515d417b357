"""Anomaly detector: an isolation forest (Liu, Ting and Zhou, ICDM 2008).

Each tree splits a small random sample at random thresholds. Outliers are isolated after few
splits, so a short average path length indicates an anomaly. Training is unsupervised.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, row_number, sequence, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.errors import JobError
from tillwatch.models.node_tables import NODE_KEY, SPLIT_COLUMNS, trees_from_nodes
from tillwatch.models.trees import Tree, leaf_sum
from tillwatch.operators.features import model_inputs
from tillwatch.operators.quantiles import exact_quantiles
from tillwatch.operators.splits import SEED
from tillwatch.schemas import MODEL_INPUTS
from tillwatch.scratch import materialize

SAMPLE_SIZE = 256

_NODE_SCHEMA = pa.schema(
    {
        **NODE_KEY,
        "node_depth": pa.int32(),
        "sample_ids": pa.list_(pa.string()),
        **SPLIT_COLUMNS,
    }
)


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for the forest's size and the fraction of training rows flagged anomalous."""

    tree_count: int = 100
    sample_size: int = SAMPLE_SIZE
    contamination: float = 0.015
    seed: int = SEED

    def __post_init__(self) -> None:
        if (
            min(self.tree_count, self.sample_size) < 1
            or not 0 <= self.contamination <= 1
        ):
            raise JobError(
                f"Sizes must be positive, and the contamination a share: {self}"
            )


def average_path_length(size: int) -> float:
    """Return the expected number of splits needed to isolate one of ``size`` points."""
    if size <= 2:
        return max(0.0, size - 1.0)
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


@dataclass(frozen=True)
class Forest:
    """Isolation trees whose leaves store how many of the ``sample_size`` samples reached them."""

    trees: Sequence[Tree]
    sample_size: int = SAMPLE_SIZE
    offset: float = 0.0

    def path_score(self, inputs: Sequence[Column]) -> Column:
        """Return a path length score between -1 and 0; lower is more anomalous."""
        path_length_trees = [
            tree._replace(
                value=[
                    d + average_path_length(n)
                    for d, n in zip(tree.depths(), tree.value)
                ]
            )
            for tree in self.trees
        ]
        mean_length = leaf_sum(path_length_trees, inputs) / len(path_length_trees)
        return -F.pow(
            2.0, -mean_length / (average_path_length(self.sample_size) or 1.0)
        )

    def anomaly_score(self, inputs: Sequence[Column]) -> Column:
        """Return the path score, shifted so that anomalies are negative."""
        return self.path_score(inputs) - self.offset


def _lowest_hash_prefilter(
    row_hash: Column, sample_size: int, population_size: int
) -> Column:
    """Build a cheap predicate that keeps the ``sample_size`` lowest hashes plus a safety margin.

    The probability that fewer than ``sample_size`` rows pass is below 1e-40.
    """
    fraction = min(1.0, (2 * sample_size + 200) / max(1, population_size))
    return row_hash <= min(2**63 - 1, int(fraction * 2**64) - 2**63)


def _sample_per_tree(features: DataFrame, settings: ForestSettings) -> DataFrame:
    """Draw a separate uniform sample without replacement for each ``tree_no``.

    The samples come from one random pool larger than their combined size, so the full table
    is hashed once rather than once per tree.
    """
    row_count = features.count()
    pool_size = settings.tree_count * settings.sample_size
    pool = features.select("transaction_id", *model_inputs()).where(
        _lowest_hash_prefilter(
            xxhash64("transaction_id", lit(settings.seed)), pool_size, row_count
        )
    )
    row_hash = xxhash64("transaction_id", lit(settings.seed), "tree_no")
    rank = row_number().over(
        Window.partitionBy("tree_no").orderBy(row_hash, "transaction_id")
    )
    return (
        pool.withColumn(
            "tree_no", explode(sequence(lit(0), lit(settings.tree_count - 1)))
        )
        .where(
            _lowest_hash_prefilter(
                row_hash, settings.sample_size, min(row_count, pool_size)
            )
        )
        .withColumn("place", rank)
        .where(col("place") <= settings.sample_size)
    )


def _build_isolation_tree(
    ids: np.ndarray, points: np.ndarray, max_depth: int, rng
) -> Iterator[dict]:
    """Yield the nodes of one isolation tree in breadth-first order."""
    queue = [(np.arange(len(ids)), 0)]
    for node_no, (indices, depth) in enumerate(queue):
        node = {
            "node_no": node_no,
            "node_depth": depth,
            "sample_ids": ids[indices].tolist(),
        }
        mins = points[indices].min(axis=0)
        maxs = points[indices].max(axis=0)
        splittable_features = np.flatnonzero(mins < maxs)
        if depth < max_depth and len(splittable_features):
            feature = rng.choice(splittable_features)
            weight = rng.random()
            low, high = mins[feature], maxs[feature]
            threshold = min(
                high, max(np.nextafter(low, high), weight * low + (1 - weight) * high)
            )
            left_mask = points[indices, feature] < threshold
            node.update(
                feature=MODEL_INPUTS[feature],
                threshold=threshold,
                left_node=len(queue),
                right_node=len(queue) + 1,
            )
            queue += [(indices[left_mask], depth + 1), (indices[~left_mask], depth + 1)]
        yield node


def build_forest_nodes(features: DataFrame, settings: ForestSettings) -> DataFrame:
    """Build a forest as one row per node, with the IDs of the sampled transactions that reach it.

    ``features`` is read twice, so it should be cheap to read.
    """
    max_depth = math.ceil(math.log2(settings.sample_size))

    def build_tree_nodes(sample: pa.Table) -> pa.Table:
        sample, tree_no = sample.sort_by("transaction_id"), sample["tree_no"][0].as_py()
        nodes = _build_isolation_tree(
            sample["transaction_id"].to_numpy(),
            np.column_stack([sample[name].to_numpy() for name in MODEL_INPUTS]),
            max_depth,
            np.random.default_rng([settings.seed, tree_no]),
        )
        return pa.Table.from_pylist(
            [{"tree_no": tree_no, **node} for node in nodes], _NODE_SCHEMA
        )

    samples = _sample_per_tree(features, settings)
    return samples.groupBy("tree_no").applyInArrow(
        build_tree_nodes, from_arrow_schema(_NODE_SCHEMA)
    )


def fit_forest(features: DataFrame, settings: ForestSettings) -> Forest:
    """Fit a forest and set its offset to the ``contamination`` quantile of all rows' scores."""
    nodes = build_forest_nodes(features, settings).withColumn(
        "leaf_size", F.size("sample_ids")
    )
    trees = trees_from_nodes(nodes, "leaf_size")
    if not trees:
        raise JobError("Cannot grow a forest: there are no transactions")
    forest = Forest(
        trees, sample_size=sum(trees[0].value[leaf] for leaf in trees[0].leaves())
    )

    scores = materialize(
        features.select(forest.path_score(model_inputs()).alias("path_score"))
    )
    quantiles = exact_quantiles(
        scores, [], "path_score", {"offset": settings.contamination}
    )
    return replace(forest, offset=quantiles.first()["offset"])
