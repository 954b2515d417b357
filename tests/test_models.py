"""Check the classifier and isolation forest against NumPy references, and test registry storage."""

from collections import Counter
from itertools import count

import numpy as np
import pyarrow as pa
import pytest

from tests.expected import average_precision
from tillwatch.errors import JobError, MissingClassError, MissingModelError
from tillwatch.models import boosting
from tillwatch.models.boosting import (
    BoostingSettings,
    fit_classifier,
    count_rows_per_node,
)
from tillwatch.models.forest import ForestSettings, fit_forest, average_path_length
from tillwatch.models.registry import PRODUCTION, STAGING, Registry, TrainedRun, utc_now
from tillwatch.models.trees import LEAF, Tree
from tillwatch.operators.features import model_inputs
from tillwatch.plans.inputs import load_train_holdout_split
from tillwatch.schemas import MODEL_INPUTS

BOOSTING = BoostingSettings(tree_count=25, max_depth=3, learning_rate=0.3)

# Synthetic features: a sale is labelled as fraud when two of them both exceed a threshold.
POINTS = np.random.default_rng(0).normal(size=(1500, len(MODEL_INPUTS))).round(2)
LABELS = ((POINTS[:, 1] > 0.5) & (POINTS[:, 4] > 0.5)).astype(np.int32)


def _decision_path(tree: Tree, point: np.ndarray) -> list[int]:
    path = [0]
    while tree.feature[node := path[-1]] != LEAF:
        goes_left = point[tree.feature[node]] < tree.threshold[node]
        path.append(tree.left[node] if goes_left else tree.right[node])
    return path


@pytest.fixture(scope="module")
def features(spark):
    ids = [f"T{i:04}" for i in range(len(POINTS))]
    columns = {
        "transaction_id": ids,
        "is_fraud": LABELS,
        **dict(zip(MODEL_INPUTS, POINTS.T)),
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture(scope="module")
def classifier(features):
    return fit_classifier(features, BOOSTING)[0]


@pytest.fixture(scope="module")
def forest(features):
    return fit_forest(
        features, ForestSettings(tree_count=10, sample_size=64, contamination=0.1)
    )


def _collect_scores(features, score_col) -> np.ndarray:
    rows = sorted(features.select("transaction_id", score_col).collect())
    return np.array([score for _, score in rows])


def test_leaf_values_are_newton_steps_given_previous_trees(features, classifier):
    weights = np.where(LABELS, (1 - LABELS).sum() / LABELS.sum(), 1)
    log_odds = np.zeros(len(POINTS))
    for tree in classifier.trees:
        assert max(tree.depths()) <= BOOSTING.max_depth
        prob = 1 / (1 + np.exp(-log_odds))
        leaf_ids = np.array([_decision_path(tree, point)[-1] for point in POINTS])
        for leaf in tree.leaves():
            gradient = (weights * (prob - LABELS))[leaf_ids == leaf].sum()
            hessian = (weights * prob * (1 - prob))[leaf_ids == leaf].sum()
            step = -BOOSTING.learning_rate * gradient / (hessian + BOOSTING.l2_penalty)
            assert tree.value[leaf] == pytest.approx(step, abs=1e-4)
        log_odds += np.take(tree.value, leaf_ids)

    assert len(classifier.trees) == BOOSTING.tree_count
    fraud_prob = _collect_scores(features, classifier.fraud_prob(model_inputs()))
    assert fraud_prob == pytest.approx(1 / (1 + np.exp(-log_odds)))
    assert ((fraud_prob > 0.5) == LABELS).mean() > 0.99


def test_fit_is_independent_of_task_count(features, classifier, monkeypatch):
    monkeypatch.setattr(boosting, "_MAX_TASK_ROWS", 200)
    monkeypatch.setattr(boosting, "_REDUCE_FAN_IN", 3)
    assert fit_classifier(features, BOOSTING)[0] == classifier


def test_fit_is_independent_of_partitioning_and_on_par_with_sequential_boosting(
    spark, small_shop
):
    train_df, holdout_df = load_train_holdout_split(spark, small_shop)
    settings = BoostingSettings(tree_count=40)
    model, class_ratio = fit_classifier(train_df, settings)
    assert train_df.count() > 20_000
    assert fit_classifier(train_df.repartition(7, "total_amount"), settings)[0] == model

    # The reference model grows each tree to full depth on up-to-date gradients, with the same bins.
    bin_edges = boosting._compute_class_counts_and_bin_edges(train_df, settings.bins)[1]
    bin_counts = [len(edges) + 1 for edges in bin_edges]

    def to_block(df) -> boosting.Block:
        *inputs, labels = df.select(*model_inputs(), "is_fraud").toPandas().to_numpy().T
        bins = [
            np.searchsorted(edges, values, "right")
            for edges, values in zip(bin_edges, inputs)
        ]
        return np.array([*bins, labels], np.uint8), np.zeros(len(labels), np.float32)

    train = to_block(train_df)
    holdout = to_block(holdout_df)
    for _ in range(settings.tree_count):
        trees = [Tree.single_leaf()]
        for _ in range(settings.max_depth):
            [hist] = boosting._compute_histograms(
                trees, bin_counts, class_ratio, 2.0**-30, [train]
            )
            boosting._deepen(trees, hist, bin_counts, settings)
        train = boosting._add_trees(trees, train)
        holdout = boosting._add_trees(trees, holdout)
    scored = holdout_df.select("is_fraud", model.fraud_prob(model_inputs())).collect()
    assert (
        average_precision(*zip(*scored))
        >= average_precision(holdout[0][-1], holdout[1]) - 0.03
    )


def test_fit_respects_row_and_bin_limits(features):
    settings = BoostingSettings(tree_count=5, max_depth=2, bins=8, max_rows=500)
    with boosting.TrainingSet(features, settings) as train_set:
        splits = {
            split
            for t in train_set.fit(settings).trees
            for split in zip(t.feature, t.threshold)
        }
    assert (
        400 < train_set.rows < 600 and max(Counter(f for f, _ in splits).values()) < 8
    )


def test_large_run_is_loaded_and_scored_in_tree_groups(
    spark, tmp_path, features, classifier, forest, monkeypatch
):
    registry = Registry(spark, tmp_path)
    [run_id] = registry.register(TrainedRun(utc_now(), {}, classifier, forest))
    ungrouped_scores = _collect_scores(
        features, registry.models(run_id).risk_score(model_inputs())
    )
    monkeypatch.setattr("tillwatch.models.trees.GROUP_NODES", 150)
    grouped_scores = _collect_scores(
        features, registry.models(run_id).risk_score(model_inputs())
    )
    assert grouped_scores == pytest.approx(ungrouped_scores, abs=1e-12)


def test_fit_recovers_from_full_cache_eviction(
    spark, features, classifier, monkeypatch
):
    original_deepen = boosting._deepen
    call_counter = count()

    def deepen_and_evict_cache(*args):
        original_deepen(*args)
        if next(call_counter) in (3, 15, 24):
            for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                rdd.unpersist(True)

    monkeypatch.setattr(boosting, "_deepen", deepen_and_evict_cache)
    assert fit_classifier(features, BOOSTING)[0] == classifier


def test_rejects_invalid_settings():
    with pytest.raises(JobError, match="max_depth=0"):
        BoostingSettings(max_depth=0)
    with pytest.raises(JobError, match="contamination=1.5"):
        ForestSettings(contamination=1.5)


def test_node_row_counts_match_decision_paths(features, classifier):
    expected = {
        (tree_no, node, row_count)
        for tree_no, tree in enumerate(classifier.trees)
        for node, row_count in enumerate(
            np.bincount([n for p in POINTS for n in _decision_path(tree, p)])
        )
    }
    assert set(count_rows_per_node(classifier, features).collect()) == expected


def test_training_requires_both_classes(features):
    with pytest.raises(MissingClassError, match="is_fraud = 1"):
        fit_classifier(features.where("is_fraud = 0"), BOOSTING)


def test_forest_scores_by_mean_path_length_and_sets_offset(features, forest):
    def path_length(tree: Tree, point: np.ndarray) -> float:
        *internal_nodes, leaf = _decision_path(tree, point)
        return len(internal_nodes) + average_path_length(tree.value[leaf])

    lengths = np.array(
        [[path_length(tree, point) for tree in forest.trees] for point in POINTS]
    )
    expected = -(2 ** -(lengths.mean(axis=1) / average_path_length(64)))
    assert _collect_scores(
        features, forest.path_score(model_inputs())
    ) == pytest.approx(expected)
    assert forest.offset == pytest.approx(np.quantile(expected, 0.1))


def test_forest_sample_size_is_capped_at_row_count(features):
    small_df = features.where(features.transaction_id < "T0005")
    assert fit_forest(small_df, ForestSettings(tree_count=3)).sample_size == 5


def test_registry_round_trips_models(spark, tmp_path, classifier, forest):
    registry = Registry(spark, tmp_path)
    [full_run_id] = registry.register(TrainedRun(utc_now(), {}, classifier, forest))
    [no_forest_run_id] = registry.register(TrainedRun(utc_now(), {}, classifier))

    staged = registry.in_stage(STAGING)
    assert (staged.run_id, staged.forest) == (full_run_id, forest)
    stored_trees = [
        tree.to_nodes("value") for tree in registry.classifier(no_forest_run_id).trees
    ]
    assert len(stored_trees) == len(classifier.trees)
    for stored, tree in zip(staged.classifier.trees, classifier.trees):
        values = [
            [t.value[_decision_path(t, point)[-1]] for point in POINTS]
            for t in (stored, tree)
        ]
        assert values[0] == values[1]

    with pytest.raises(MissingModelError, match="no forest trees"):
        registry.models(no_forest_run_id)
    with pytest.raises(MissingModelError, match="no run in stage Production"):
        registry.in_stage(PRODUCTION)
