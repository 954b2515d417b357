"""Tests for the training jobs with default settings, evaluated on held-out sales."""

import numpy as np
import pandas as pd
import pytest

from tests import made_up
from tests.expected import assert_same_rows, average_precision, run_sql
from tests.sizes import as_if_huge
from tillwatch.jobs import JOBS
from tillwatch.models.boosting import BoostingSettings
from tillwatch.models.forest import ForestSettings
from tillwatch.models.registry import STAGING, Registry
from tillwatch.operators.features import feature_table
from tillwatch.plans import experiments, shared_sql as sql, training
from tillwatch.schemas import MODEL_INPUTS
from tillwatch.sources.catalog import read_table
from tillwatch.sources.tables import Outputs

FEW_TREES = {"boosting": BoostingSettings(tree_count=4, max_depth=2)}
SMALL_FOREST = {"forest": ForestSettings(tree_count=4)}


def _to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def sales(small_shop) -> pd.DataFrame:
    """Return labels and features indexed by transaction ID, computed without Spark."""
    pdf = run_sql(
        small_shop,
        f"""WITH {sql.SALES} SELECT transaction_id, is_fraud, {sql.MODEL_INPUTS} AS inputs
            FROM {sql.with_derived_features(sql.with_rolling_features("sales"))}""",
    ).to_pandas()
    features_pdf = pd.DataFrame(list(pdf.inputs), pdf.transaction_id, MODEL_INPUTS)
    return features_pdf.assign(is_fraud=pdf.is_fraud.to_numpy())


def test_both_models_are_trained_evaluated_and_registered(
    spark, small_shop, sales, tmp_path
):
    result_df = training.train_and_register_models(spark, small_shop, tmp_path)
    pdf = _to_pandas(result_df)
    assert sorted(pdf.transaction_id) == sorted(sales.query("is_fraud in (0, 1)").index)
    assert pdf[~pdf.held_out].iloc[:, 3:].isna().all(axis=None)

    holdout = pdf[pdf.held_out]
    assert dict(holdout.is_fraud.value_counts()) == dict(
        (pdf.is_fraud.value_counts() / 5).round()
    )
    avg_precision = average_precision(holdout.is_fraud, holdout.fraud_prob)
    integrity = holdout.groupby("is_fraud").integrity_score.mean()
    assert avg_precision >= 0.65 and integrity[0] - integrity[1] >= 40
    assert 0.005 <= (holdout.anomaly_score < 0).mean() <= 0.03
    weighted_risk = 0.7 * holdout.fraud_prob + 0.3 * holdout.anomaly_risk
    assert np.allclose(holdout.integrity_score, 100 * (1 - weighted_risk))

    [run_record] = Outputs(spark, tmp_path).appended("run_ledger").read().collect()
    train_labels = pdf[~pdf.held_out].is_fraud
    settings = (100, 6, 0.1, 0.015, (train_labels == 0).sum() / train_labels.sum())
    assert run_record[2:] == pytest.approx(
        (*settings, avg_precision, integrity[1], integrity[0])
    )

    def read_report(name: str) -> pd.DataFrame:
        return _to_pandas(
            Outputs(spark, tmp_path).snapshot(f"reports/run_1/{name}").read()
        )

    sizes = read_report("split_sizes").set_index(["held_out", "is_fraud"])["count"]
    assert dict(sizes) == dict(pdf.groupby(["held_out", "is_fraud"]).size())
    recall = read_report("classification").set_index("report_row").recall_score["1"]
    assert recall == pytest.approx(
        (holdout.query("is_fraud == 1").fraud_prob > 0.5).mean()
    )
    assert len(read_report("precision_recall")) == holdout.fraud_prob.nunique()
    assert read_report("integrity_histogram").row_count.sum() == len(holdout)
    assert (
        sorted(read_report("lowest_integrity").integrity_score)
        == sorted(holdout.integrity_score)[:5]
    )
    unexplained = holdout.query("is_fraud == 0 and anomaly_risk > 0.8")
    assert set(read_report("unexplained_anomalies").transaction_id) == set(
        unexplained.transaction_id
    )

    features_df = feature_table(read_table(spark, small_shop, "till_transactions"))
    rescored = Registry(spark, tmp_path).in_stage(STAGING).predict(features_df)
    scores = result_df.where("held_out").select(
        "transaction_id", "fraud_prob", "anomaly_score"
    )
    assert_same_rows(
        rescored.join(scores, "transaction_id", "semi").select(*scores.columns), scores
    )


def test_classifier_has_high_recall_and_low_false_positive_rate(spark, small_shop):
    pdf = _to_pandas(training.train_boosted_classifier(spark, small_shop))
    assert (
        pdf.fraud_prob.between(0, 1).all()
        and (pdf.predicted == (pdf.fraud_prob > 0.5)).all()
    )
    holdout = pdf[pdf.held_out]
    positive_rate = holdout.groupby("is_fraud").predicted.mean()
    assert average_precision(holdout.is_fraud, holdout.fraud_prob) >= 0.65
    assert positive_rate[1] >= 0.7 and positive_rate[0] <= 0.05


def test_isolation_forest_scores_outliers_as_more_anomalous(spark, small_shop, sales):
    pdf = _to_pandas(training.train_isolation_forest(spark, small_shop)).set_index(
        "transaction_id"
    )
    assert (
        sorted(pdf.index) == sorted(sales.index) and pdf.path_score.between(-1, 0).all()
    )
    assert np.allclose(
        pdf.path_score - pdf.anomaly_score, pdf.path_score.quantile(0.015)
    )
    assert 0.013 <= pdf.is_anomaly.mean() <= 0.017

    is_outlier = (sales.item_count >= 300) | (sales.total_amount >= 5000)
    outlier_scores = pdf.path_score[is_outlier]
    inlier_scores = pdf.path_score[~is_outlier]
    assert np.mean([(score < inlier_scores).mean() for score in outlier_scores]) >= 0.9


def test_forest_nodes_split_samples_by_feature_threshold(spark, small_shop, sales):
    nodes_df = training.grow_forest_node_table(spark, small_shop)
    nodes = {(node.tree_no, node.node_no): node for node in nodes_df.collect()}
    samples = {tuple(nodes[tree_no, 0].sample_ids) for tree_no in range(100)}
    assert len(samples) == 100 and {len(set(sample)) for sample in samples} == {256}
    assert {node.feature for node in nodes.values()} == {None, *MODEL_INPUTS}

    features = dict(zip(sales.index, sales[list(MODEL_INPUTS)].itertuples(index=False)))
    for node in nodes.values():
        assert node.sample_ids and node.sample_ids == sorted(node.sample_ids)
        all_identical = len({features[txn] for txn in node.sample_ids}) == 1
        assert (node.feature is None) == (node.node_depth == 8 or all_identical)
        if node.feature:
            left = nodes[node.tree_no, node.left_node]
            right = nodes[node.tree_no, node.right_node]
            column = MODEL_INPUTS.index(node.feature)
            left_ids = [
                txn for txn in node.sample_ids if features[txn][column] < node.threshold
            ]
            assert (
                left.sample_ids == left_ids
                and sorted(left_ids + right.sample_ids) == node.sample_ids
            )
            assert left.node_depth == right.node_depth == node.node_depth + 1
    assert_same_rows(training.grow_forest_node_table(spark, small_shop), nodes_df)


def test_exported_trees_support_standalone_scoring(spark, small_shop, sales):
    exported = training.export_boosted_trees(spark, small_shop).collect()
    nodes = {(node.tree_no, node.node_no): node for node in exported}
    labelled_pdf = sales.query("is_fraud in (0, 1)")
    log_odds = np.zeros(len(labelled_pdf))
    queue = [
        (nodes[tree_no, 0], np.arange(len(labelled_pdf))) for tree_no in range(100)
    ]
    for node, row_indices in queue:
        assert node.train_rows == len(row_indices) > 0
        if node.feature is None:
            log_odds[row_indices] += node.leaf_value
            continue
        goes_left = labelled_pdf[node.feature].to_numpy()[row_indices] < node.threshold
        queue.append((nodes[node.tree_no, node.left_node], row_indices[goes_left]))
        queue.append((nodes[node.tree_no, node.right_node], row_indices[~goes_left]))
    assert len(queue) == len(nodes)
    assert average_precision(labelled_pdf.is_fraud, log_odds) >= 0.7
    assert (log_odds[labelled_pdf.is_fraud == 1] > 0).mean() >= 0.8


def test_learning_curve_training_loss_decreases(spark, small_shop, sales):
    curve = _to_pandas(
        experiments.boosting_learning_curve(spark, small_shop)
    ).set_index("round_no")
    assert sorted(curve.index) == list(range(1, 101))
    assert (
        np.log(2)
        > curve.train_loss[1]
        > curve.train_loss[10]
        > curve.train_loss[100]
        > 0
    )
    assert set(curve.held_out_frauds) == {round((sales.is_fraud == 1).sum() / 5)}
    assert curve.average_precision[100] >= 0.65


def test_backtest_meets_minimum_average_precision_in_every_fold(
    spark, small_shop, tmp_path
):
    pdf = _to_pandas(experiments.walk_forward_backtest(spark, small_shop, tmp_path))
    report_rows = (
        Outputs(spark, tmp_path).snapshot("reports/backtest_precision").read().collect()
    )
    assert sorted(row.fold_no for row in report_rows) == [1, 2, 3, 4]
    for row in report_rows:
        fold_pdf = pdf[(pdf.fold_no == row.fold_no) & pdf.is_fraud.isin([0, 1])]
        avg_precision = average_precision(fold_pdf.is_fraud, fold_pdf.fraud_prob)
        assert avg_precision >= 0.6 and row.average_precision == pytest.approx(
            avg_precision
        )


def test_backtest_has_no_label_leakage(spark, odd_shop, tmp_path):
    scores_df = experiments.walk_forward_backtest(spark, odd_shop, folds=2, **FEW_TREES)
    holdout_ids = {row.transaction_id for row in scores_df.collect()}
    relabelled = [
        sale | {"is_fraud": 1} if sale["transaction_id"] in holdout_ids else sale
        for sale in made_up.history()
    ]
    made_up.write_table(tmp_path, "till_transactions", relabelled)
    rescored_df = experiments.walk_forward_backtest(
        spark, tmp_path, folds=2, **FEW_TREES
    )
    assert_same_rows(rescored_df.drop("is_fraud"), scores_df.drop("is_fraud"))


def test_tuning_selects_best_depth_and_saves_model(spark, small_shop, tmp_path):
    trials = experiments.tune_boosted_classifier(spark, small_shop, tmp_path).collect()
    best, *others = sorted(
        trials, key=lambda trial: (-trial.average_precision, trial.max_depth)
    )
    assert best.is_best and best.average_precision >= 0.65
    assert all(not trial.is_best and trial.average_precision >= 0.5 for trial in others)

    outputs = Outputs(spark, tmp_path)
    assert sorted(
        run.max_depth for run in outputs.appended("run_ledger").read().collect()
    ) == [2, 4, 6]
    assert (
        outputs.snapshot("best_boosted_nodes").read().where("node_no = 0").count()
        == 100
    )


@pytest.mark.parametrize(
    "job, settings, always_set",
    [
        ("train_and_register_models", FEW_TREES | SMALL_FOREST, "held_out"),
        ("train_boosted_classifier", FEW_TREES, "fraud_prob"),
        ("train_isolation_forest", SMALL_FOREST, "anomaly_score"),
        ("export_boosted_trees", FEW_TREES, "train_rows"),
        ("boosting_learning_curve", FEW_TREES, "average_precision"),
    ],
)
def test_training_handles_edge_case_rows(spark, odd_shop, job, settings, always_set):
    spark = as_if_huge(spark)
    values = _to_pandas(JOBS[job](spark, odd_shop, **settings))[always_set]
    assert len(values) and np.isfinite(values).all()
