"""Test model promotion, rollback and release, including in directories with existing state."""

import pytest
from pyspark.sql.functions import collect_set

from tests import made_up
from tests.expected import assert_same_rows, average_precision, run_sql
from tillwatch.errors import JobError, MissingModelError, MissingSourceError
from tillwatch.models.boosting import BoostingSettings
from tillwatch.models.forest import ForestSettings
from tillwatch.models.registry import ARCHIVED, PRODUCTION, STAGING, Registry
from tillwatch.plans import features, runs, training
from tillwatch.plans.consolidation_sql import CONSOLIDATE_SALES_HISTORY
from tillwatch.plans.inputs import (
    get_history_version,
    serving_baselines,
    load_training_features,
)
from tillwatch.plans.release import retrain_and_release_models
from tillwatch.sources.catalog import read_table
from tillwatch.sources.tables import Outputs
from tillwatch.streaming.serving import stream_model_rollout

FOREST = ForestSettings(tree_count=4)
SMALL_MODELS = {
    "boosting": BoostingSettings(tree_count=4, max_depth=2),
    "forest": FOREST,
}
UNDERFIT_MODELS = {
    "boosting": BoostingSettings(tree_count=1, min_child_weight=1e9),
    "forest": FOREST,
}
INITIAL_STAGES = {run["run_id"]: run["stage"] for run in made_up.training_runs()}


def _get_run_stages(spark, registry_dir) -> dict[int, str]:
    return dict(
        Registry(spark, registry_dir).runs().select("run_id", "stage").collect()
    )


def _has_new_cashier_baseline(spark, data_dir, registry_dir) -> bool:
    """Return whether the serving baselines include a cashier who appears only in the live feed."""
    sales_df = read_table(spark, data_dir, "live_transactions").where(
        "cashier_id = 'newcomer'"
    )
    return (
        serving_baselines(spark, data_dir, registry_dir).join(sales_df, "inner").count()
        == 1
    )


def test_promotions_are_rolled_back_in_reverse_order_and_logged(
    spark, odd_shop, tmp_path
):
    promoted_stages = dict(runs.promote_run(spark, odd_shop, tmp_path).collect())
    assert promoted_stages == INITIAL_STAGES | {1: ARCHIVED, 2: PRODUCTION, 4: ARCHIVED}
    runs.promote_run(spark, odd_shop, tmp_path, run_id=1)
    assert Registry(spark, tmp_path).in_stage(PRODUCTION).run_id == 1

    for expected in (promoted_stages, INITIAL_STAGES):
        assert (
            dict(runs.roll_back_promotion(spark, odd_shop, tmp_path).collect())
            == expected
        )
    with pytest.raises(JobError, match="no promotion to roll back"):
        runs.roll_back_promotion(spark, odd_shop, tmp_path)
    changes_df = (
        Outputs(spark, tmp_path).appended("stage_changes").read().where("run_id = 2")
    )
    assert [row[3:] for row in sorted(changes_df.collect())] == [
        (STAGING, PRODUCTION),
        (PRODUCTION, ARCHIVED),
        (ARCHIVED, PRODUCTION),
        (PRODUCTION, STAGING),
    ]


def test_interrupted_promotion_is_logged_on_retry(
    spark, stopped_at, odd_shop, tmp_path
):
    with stopped_at(tmp_path / "stage_changes/batch_id=1"):
        runs.promote_run(spark, odd_shop, tmp_path)
    runs.promote_run(spark, odd_shop, tmp_path)
    changes_df = (
        Outputs(spark, tmp_path).appended("stage_changes").read().where("run_id = 2")
    )
    assert changes_df.collect() == [(1, "promotion", 2, STAGING, PRODUCTION)]


@pytest.mark.parametrize("run_id, message", [(77, "no run 77"), (5, "no forest trees")])
def test_promoting_unservable_run_has_no_side_effects(
    spark, odd_shop, tmp_path, run_id, message
):
    with pytest.raises(MissingModelError, match=message):
        runs.promote_run(spark, odd_shop, tmp_path, run_id=run_id)
    assert not list(tmp_path.iterdir())
    with pytest.raises(MissingModelError, match=message):
        Registry(spark, made_up.write_tables(tmp_path)).promote(run_id)
    assert _get_run_stages(spark, tmp_path) == INITIAL_STAGES


def test_registry_is_republished_when_runs_are_added(spark, odd_shop, tmp_path):
    first_run = {
        name: [row for row in made_up.TABLE_BUILDERS[name]() if row["run_id"] == 1]
        for name in ("training_runs", "model_trees")
    }
    runs.promote_run(
        spark, made_up.write_tables(tmp_path / "in", **first_run), tmp_path, run_id=1
    )
    runs.promote_run(spark, odd_shop, tmp_path)
    assert Registry(spark, tmp_path).in_stage(PRODUCTION) == Registry(
        spark, odd_shop
    ).models(2)


def test_best_existing_run_is_still_promoted_after_training_a_worse_one(
    spark, tmp_path
):
    made_up.write_tables(tmp_path)
    before_df = runs.promote_best_run(spark, tmp_path)
    training.train_and_register_models(spark, tmp_path, tmp_path, **UNDERFIT_MODELS)
    after_df = runs.promote_best_run(spark, tmp_path, tmp_path)
    assert_same_rows(after_df.where("run_id < 7"), before_df)
    assert after_df.where("run_id = 7").select("eligible", "new_stage").collect() == [
        (True, STAGING)
    ]


def test_stored_tables_are_invalidated_when_history_changes(spark, tmp_path):
    made_up.write_table(tmp_path, "till_transactions", [made_up.make_sale("old", "A")])
    features.build_feature_store(spark, tmp_path, tmp_path)
    assert all(
        "/features/" in path
        for path in load_training_features(spark, tmp_path).inputFiles()
    )

    made_up.write_table(tmp_path, "till_transactions", [made_up.make_sale("new", "B")])
    features_df = load_training_features(spark, tmp_path)
    assert serving_baselines(spark, tmp_path).join(features_df, "inner").count() == 2


def test_better_run_is_released_exactly_once_after_retry(
    spark, stopped_at, odd_shop, tmp_path
):
    with stopped_at(tmp_path / "run_ledger/batch_id=0"):
        retrain_and_release_models(spark, odd_shop, tmp_path, **SMALL_MODELS)
    result = retrain_and_release_models(
        spark, odd_shop, tmp_path, **SMALL_MODELS
    ).toPandas()
    merged = run_sql(odd_shop, CONSOLIDATE_SALES_HISTORY).to_pandas()
    assert sorted(result.transaction_id) == sorted(
        merged.query("is_fraud in (0, 1)").transaction_id
    )
    assert result[~result.held_out].iloc[:, 3:].isna().all(axis=None)

    holdout = result[result.held_out]
    outputs = Outputs(spark, tmp_path)
    inverted_score = holdout.anomaly_score.max() - holdout.anomaly_score
    integrity = (
        100 - 70 * holdout.fraud_prob - 30 * inverted_score / inverted_score.max()
    )
    class_means = integrity.groupby(holdout.is_fraud).mean()
    new_ap, old_ap = (
        average_precision(holdout.is_fraud, holdout[col])
        for col in ("fraud_prob", "serving_prob")
    )
    [metrics] = holdout.iloc[:, 6:].drop_duplicates().to_numpy().tolist()
    assert metrics == pytest.approx(
        [new_ap, old_ap, class_means[1], class_means[0], PRODUCTION]
    )
    assert outputs.appended("run_ledger").read().first()[-3:] == pytest.approx(
        (new_ap, class_means[1], class_means[0])
    )

    assert _get_run_stages(spark, tmp_path) == INITIAL_STAGES | {
        1: ARCHIVED,
        4: ARCHIVED,
        7: PRODUCTION,
    }
    scored_runs = (
        read_table(spark, tmp_path, "holdout_scores").agg(collect_set("run_id")).first()
    )
    assert set(scored_runs[0]) == {
        7,
        *(row["run_id"] for row in made_up.holdout_scores()),
    }
    assert _has_new_cashier_baseline(spark, odd_shop, tmp_path)


def test_released_baselines_are_served_only_while_their_run_is_in_production(
    spark, tmp_path
):
    data_dir = made_up.write_tables(tmp_path / "shop")
    other_dir = tmp_path / "elsewhere"
    features.cashier_weight_baselines(spark, data_dir, data_dir)
    retrain_and_release_models(spark, data_dir, data_dir, **SMALL_MODELS)
    assert _has_new_cashier_baseline(spark, data_dir, None)

    runs.roll_back_promotion(spark, data_dir)
    assert not _has_new_cashier_baseline(spark, data_dir, None)

    runs.promote_run(spark, data_dir, other_dir, run_id=7)
    assert _has_new_cashier_baseline(spark, data_dir, other_dir)

    features.cashier_weight_baselines(spark, data_dir, other_dir)
    assert not _has_new_cashier_baseline(spark, data_dir, other_dir)


def test_rollout_scores_each_run_with_its_own_baselines(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path)
    default_df = stream_model_rollout(spark, data_dir)
    empty_df = features.cashier_weight_baselines(spark, data_dir).limit(0)
    Registry(spark, data_dir).baselines(2).replace(
        empty_df, origin=get_history_version(spark, data_dir)
    )

    rollout_df = stream_model_rollout(spark, data_dir)
    assert_same_rows(rollout_df.where("run_id != 2"), default_df.where("run_id != 2"))
    staged_run_rows = set(rollout_df.where("run_id = 2").collect())
    assert staged_run_rows - set(default_df.collect())

    Registry(spark, data_dir).promote(2)
    assert staged_run_rows < set(
        stream_model_rollout(spark, data_dir, switch_at=None).collect()
    )


def test_worse_run_stays_in_staging_and_serving_is_unchanged(spark, tmp_path):
    root = {
        "feature": "weight_variance",
        "threshold": 400.0,
        "left_node": 1,
        "right_node": 2,
    }
    nodes = [root, {"leaf_value": -20.0}, {"leaf_value": 20.0}]
    accurate_tree = {
        "tree_id": 500,
        "run_id": 4,
        "model_kind": "boosted",
        "nodes": nodes,
    }
    made_up.write_tables(tmp_path, model_trees=[*made_up.model_trees(), accurate_tree])
    result_df = retrain_and_release_models(spark, tmp_path, tmp_path, **UNDERFIT_MODELS)
    assert result_df.where("held_out").first().new_stage == STAGING
    assert _get_run_stages(spark, tmp_path) == INITIAL_STAGES | {7: STAGING}
    assert not any(
        (tmp_path / name).exists()
        for name in ("cashier_baselines", "till_transactions")
    )
    assert not _has_new_cashier_baseline(spark, tmp_path, tmp_path)


@pytest.mark.parametrize(
    "tables, error",
    [
        ({"live_files": None}, MissingSourceError),
        ({"training_runs": []}, MissingModelError),
    ],
)
def test_release_fails_on_missing_inputs(spark, tmp_path, tables, error):
    with pytest.raises(error):
        retrain_and_release_models(spark, made_up.write_tables(tmp_path, **tables))
