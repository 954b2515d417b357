"""Tests that training and scoring optimizations exactly match the naive implementations."""

from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.expected import average_precision
from tests.sizes import as_if_huge
from tillwatch.models import boosting, histograms
from tillwatch.models.trees import LEAF, TreeScorer, Tree, cumulative_leaf_sums
from tillwatch.operators import quantiles, splits
from tillwatch.operators.evaluation import compute_average_precision
from tillwatch.operators.features import model_inputs
from tillwatch.operators.slices import Slices
from tillwatch.schemas import MODEL_INPUTS

BINS = 20

# Synthetic feature matrix: one row of small integers per feature.
POINTS = np.random.default_rng(1).integers(
    BINS, size=(len(MODEL_INPUTS), 3000), dtype=np.uint8
)
LABELS = ((POINTS[1] > 12) & (POINTS[4] > 9)).astype(np.int32)
TABLE = pa.table({**dict(zip(MODEL_INPUTS, POINTS.astype(float))), "is_fraud": LABELS})


def _random_tree(depth: int, seed: int = 0) -> Tree:
    tree = Tree.single_leaf()
    rng = np.random.default_rng([depth, seed])
    for _ in range(depth):
        for leaf in tree.leaves():
            tree.split(leaf, int(rng.integers(len(POINTS))), int(rng.integers(1, BINS)))
    return tree._replace(value=rng.normal(size=len(tree.feature)).tolist())


def _reference_leaf_indices(tree: Tree, points: np.ndarray) -> np.ndarray:
    def find_leaf(point: list) -> int:
        node = 0
        while tree.feature[node] != LEAF:
            goes_left = point[tree.feature[node]] < tree.threshold[node]
            node = tree.left[node] if goes_left else tree.right[node]
        return node

    return np.array([find_leaf(point) for point in points.T.tolist()], int)


@pytest.mark.parametrize("depth", [0, 1, 6, 9])
def test_vectorized_traversal_matches_reference_leaves(depth):
    for tree in (_random_tree(depth, seed) for seed in range(4)):
        assert np.array_equal(
            tree.reached(POINTS), _reference_leaf_indices(tree, POINTS)
        )
        assert len(tree.reached(POINTS[:, :0])) == 0


@pytest.mark.parametrize("max_cells", [40, 10_000])
def test_leaf_histograms_aggregate_multiple_trees_in_one_pass(max_cells, monkeypatch):
    monkeypatch.setattr(histograms, "_MAX_CELLS", max_cells)
    trees = [_random_tree(depth) for depth in (7, 6, 5, 4, 3, 2, 1, 0)]
    deep, shallow = histograms.group_trees_by_cell_limit(trees)
    assert (deep, shallow) == (trees[:2], trees[2:])

    values = np.arange(POINTS.shape[1]) - 1j
    leaf_histograms = histograms.LeafHistograms(shallow, [BINS] * len(POINTS))
    for batch in (slice(1000), slice(0), slice(1000, None)):
        leaf_histograms.add(POINTS[:, batch], values[batch])
    bin_mask = np.vstack(
        [feature_values == np.arange(BINS)[:, None] for feature_values in POINTS]
    )
    leaf_mask = np.vstack(
        [
            _reference_leaf_indices(t, POINTS) == np.array(t.leaves())[:, None]
            for t in shallow
        ]
    )
    assert np.array_equal(leaf_histograms.sums(), (leaf_mask * values) @ bin_mask.T)


def test_fold_assignment_avoids_timestamp_conversion(spark, capsys):
    start = datetime(2025, 3, 9, 2, 30)
    timestamps = [start + timedelta(microseconds=n // 3) for n in range(14)] + [
        None
    ] * 6
    rows = [(f"T{index:02}", ts) for index, ts in enumerate(timestamps)]
    sales_df = spark.createDataFrame(
        rows, "transaction_id string, txn_ts timestamp_ntz"
    )
    fold_col = splits.fold_number(sales_df, 5)
    assignments = sorted(sales_df.select("transaction_id", fold_col).collect())
    assert [fold_id for _, fold_id in assignments] == [
        position // 4 for position in range(20)
    ]
    sales_df.filter(fold_col < 2).explain()
    assert " div " not in capsys.readouterr().out


def test_binned_blocks_preserve_all_rows(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_MAX_PIECE_ROWS", 7)
    monkeypatch.setattr(boosting, "_BLOCK_ROWS", 100)
    edges = [np.arange(1.0, BINS)] * len(POINTS)
    blocks = boosting._build_binned_blocks(
        spark.createDataFrame(TABLE), edges, len(TABLE)
    ).collect()
    assert all(matrix.shape[1] == len(log_odds) < 107 for matrix, log_odds in blocks)
    binned = np.hstack([matrix for matrix, _ in blocks])
    assert sorted(binned.T.tolist()) == sorted(np.vstack([POINTS, LABELS]).T.tolist())


def test_tree_scorer_matches_reference_leaf_values(monkeypatch):
    monkeypatch.setattr("tillwatch.models.trees._INDEX_WORDS", 3)
    trees = [_random_tree(depth) for depth in (0, 6, 9, 1, 7, 3)]
    trees[-1].threshold[1:3] = [np.nan, -np.inf]
    points = POINTS.astype(float)
    points[:, :4] = [np.nan, np.inf, -np.inf, 1e300]
    scorer = TreeScorer(trees)
    for tree, values in zip(trees, scorer.of(points), strict=True):
        assert np.array_equal(
            values, np.take(tree.value, _reference_leaf_indices(tree, points))
        )
    assert [len(values) for values in scorer.of(points[:, :0])] == [0] * len(trees)


def test_equal_margins_are_preaggregated_per_task_and_weighted_by_count(spark):
    trees = [_random_tree(2, seed) for seed in range(3)]
    counts_df = cumulative_leaf_sums(
        trees, spark.createDataFrame(TABLE).coalesce(1), model_inputs()
    )
    assert counts_df.count() <= 2 * (4 + 16 + 64)

    metrics = compute_average_precision(
        counts_df, ["tree_no"], "margin", col("copies")
    ).collect()
    margins = np.cumsum(
        [np.take(tree.value, _reference_leaf_indices(tree, POINTS)) for tree in trees],
        axis=0,
    )
    for row, scores in zip(sorted(metrics), margins, strict=True):
        assert (row.scored_rows, row.frauds) == (len(LABELS), LABELS.sum())
        assert row.average_precision == pytest.approx(
            average_precision(LABELS, scores), abs=1e-12
        )


def test_fit_each_shares_data_passes_across_trials(spark, monkeypatch):
    trials = [boosting.BoostingSettings(*params) for params in [(5, 1), (6, 3), (2, 4)]]
    original_total = boosting._ScoredBlocks.total
    passes = []

    def spy_total(*args):
        passes.append(1)
        return original_total(*args)

    with boosting.TrainingSet(spark.createDataFrame(TABLE)) as training_set:
        individual_fits = [training_set.fit(trial) for trial in trials]
        monkeypatch.setattr(boosting._ScoredBlocks, "total", spy_total)
        assert training_set.fit_each(trials) == individual_fits
    assert len(passes) == 8


@pytest.mark.parametrize("decimals", [1, 9])
def test_exact_quantiles_sort_only_values_near_target_ranks(spark, decimals):
    values = np.random.default_rng(3).normal(size=2000).round(decimals)
    df = as_if_huge(spark).createDataFrame(pa.table({"score": values}))
    counts_df = quantiles._counts_near_levels(
        df, [], "score", [0.015], Slices(df, [], ["score"])
    )
    counts = [row["_copies"] for row in counts_df.collect()]
    assert sum(counts) == len(values) > 8 * len(counts)

    probabilities = {"least": 0.0, "offset": 0.015, "median": 0.5, "most": 1.0}
    row = quantiles.exact_quantiles(df, [], "score", probabilities).first()
    assert list(row) == pytest.approx(
        np.quantile(values, list(probabilities.values())), abs=1e-12
    )


def test_count_rows_per_node_avoids_evaluating_every_split(spark):
    class NoTraversalTree(Tree):
        reached = None

    trees = [NoTraversalTree(*_random_tree(depth)) for depth in (0, 8)]
    features_df = spark.createDataFrame(TABLE)
    rows = boosting.count_rows_per_node(
        boosting.Classifier(trees), features_df
    ).collect()
    counts = {(tree_no, node): count for tree_no, node, count in rows}
    for tree_no, tree in enumerate(trees):
        expected = np.bincount(
            _reference_leaf_indices(tree, POINTS), minlength=len(tree.feature)
        )
        assert counts[tree_no, 0] == len(TABLE)
        assert [counts[tree_no, leaf] for leaf in tree.leaves()] == expected[
            tree.leaves()
        ].tolist()
