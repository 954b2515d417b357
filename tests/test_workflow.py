"""End-to-end tests from raw history to decisions, as a single job and as separate CLI commands."""

import logging
import os
import subprocess
import sys
from pathlib import Path

import pytest

from tests import made_up
from tests.expected import assert_same_rows, average_precision, run_sql
from tillwatch import cli
from tillwatch.errors import MissingSourceError
from tillwatch.jobs import JOBS
from tillwatch.models.boosting import BoostingSettings
from tillwatch.models.forest import ForestSettings
from tillwatch.plans.datasets_sql import SPLIT_HISTORY_AND_LIVE
from tillwatch.plans.retraining import retrain_and_score_live
from tillwatch.sources.tables import Outputs

SMALL_MODELS = {
    "boosting": BoostingSettings(tree_count=4, max_depth=2),
    "forest": ForestSettings(tree_count=4),
}


def _get_live_ids(data_dir) -> list[str]:
    sales = run_sql(data_dir, SPLIT_HISTORY_AND_LIVE).to_pylist()
    return sorted(
        sale["transaction_id"] for sale in sales if sale["destination"] == "live"
    )


def test_models_trained_on_history_rank_live_fraud_highest(spark, small_shop):
    scores_pdf = retrain_and_score_live(spark, small_shop).toArrow().to_pandas()
    assert sorted(scores_pdf.transaction_id) == _get_live_ids(small_shop)
    labelled_pdf = scores_pdf[scores_pdf.is_fraud.isin([0, 1])]
    assert average_precision(labelled_pdf.is_fraud, labelled_pdf.risk_score) >= 0.65


def test_pipeline_resumes_from_first_incomplete_stage(
    spark, stopped_at, odd_shop, tmp_path
):
    with stopped_at(tmp_path / "model_trees/version=0"):
        retrain_and_score_live(spark, odd_shop, tmp_path, **SMALL_MODELS)
    scores_df = retrain_and_score_live(spark, odd_shop, tmp_path, **SMALL_MODELS)
    assert sorted(row.transaction_id for row in scores_df.collect()) == _get_live_ids(
        odd_shop
    )

    assert_same_rows(
        retrain_and_score_live(spark, odd_shop, tmp_path, **SMALL_MODELS), scores_df
    )
    assert not list(tmp_path.glob("*/version=1"))


def test_live_labels_affect_metrics_but_not_scores(spark, odd_shop, tmp_path):
    live_ids = set(_get_live_ids(odd_shop))
    flipped_sales = [
        (
            sale | {"is_fraud": int(sale["is_fraud"] != 1)}
            if sale["transaction_id"] in live_ids
            else sale
        )
        for sale in made_up.history()
    ]
    flipped_dir = made_up.write_table(
        tmp_path / "in", "till_transactions", flipped_sales
    )
    scores_df = retrain_and_score_live(spark, flipped_dir, tmp_path, **SMALL_MODELS)
    expected_df = retrain_and_score_live(spark, odd_shop, **SMALL_MODELS)
    assert_same_rows(scores_df.drop("is_fraud"), expected_df.drop("is_fraud"))

    precision = average_precision(
        *zip(*scores_df.select("is_fraud", "fraud_prob").collect())
    )
    [record] = Outputs(spark, tmp_path).appended("run_ledger").read().collect()
    assert record.average_precision == pytest.approx(precision) and None not in record
    assert JOBS["promote_best_run"](spark, tmp_path).first().eligible


@pytest.mark.parametrize(
    "stage, missing",
    [("features", "history"), ("train", "features"), ("score", "live_features")],
)
def test_stage_reports_missing_upstream_output(
    spark, odd_shop, tmp_path, stage, missing
):
    with pytest.raises(MissingSourceError, match=f"{tmp_path}/{missing}"):
        retrain_and_score_live(spark, odd_shop, tmp_path, stage=stage)


def _run(spark, command: str) -> None:
    cli.run(spark, cli.parse_arguments(command.split()))


def test_each_command_reads_previous_command_output(spark, tiny_shop, tmp_path):
    dir_args = f"{tmp_path} {tmp_path}"
    _run(spark, f"split_history_and_live {tiny_shop} {tmp_path}")
    _run(spark, f"build_feature_store {dir_args}")
    _run(
        spark,
        f"train_and_register_models {dir_args} --boosting-tree-count 20 --forest-tree-count 9",
    )
    _run(spark, f"promote_best_run {dir_args}")
    _run(spark, f"replay_live_files {dir_args}")

    outputs = Outputs(spark, tmp_path)
    totals = outputs.snapshot("reports/replay_totals").read().first()
    assert (
        totals.requests
        == totals.successes + totals.errors
        == len(_get_live_ids(tiny_shop))
    )
    assert totals.successes > 0.9 * totals.requests
    assert outputs.appended("run_ledger").read().first().tree_count == 20


def test_commands_build_dashboard_from_raw_deliveries(spark, tmp_path):
    omitted_tables = dict.fromkeys(
        ("training_runs", "model_trees", "holdout_scores", "metric_samples")
    )
    dir_args = f"{made_up.write_tables(tmp_path, **omitted_tables)} {tmp_path}"
    _run(spark, f"consolidate_sales_history {dir_args}")
    latest = made_up.make_sale("latest") | {
        "arrival_id": 10**6,
        "arrived_at": made_up.LIVE_START,
    }
    made_up.write_table(tmp_path, "live_transactions", [latest])
    _run(spark, f"upsert_live_into_history {dir_args}")
    _run(spark, f"build_feature_store {dir_args}")
    _run(
        spark,
        f"train_and_register_models {dir_args} --boosting-tree-count 3 --forest-tree-count 3",
    )
    _run(spark, f"promote_run {dir_args} --run-id 1")
    _run(spark, f"feed_dashboard_from_scoring {dir_args}")
    _run(spark, f"refresh_dashboard {dir_args}")

    outputs = Outputs(spark, tmp_path)
    train_ids = {
        sale.transaction_id for sale in outputs.snapshot("features").read().collect()
    }
    assert {"T499", "latest"} < train_ids and any(
        sale_id.startswith("E") for sale_id in train_ids
    )
    panel_df = (
        outputs.snapshot("dashboard")
        .read()
        .where("panel = 'risk_levels' and panel_value > 0")
    )
    expected_df = (
        outputs.appended("charted/responses").read().groupBy("risk_level").count()
    )
    assert dict(panel_df.select("series_label", "panel_value").collect()) == dict(
        expected_df.collect()
    )


def test_report_is_saved_and_shown_with_options_applied(
    spark, odd_shop, tmp_path, capsys
):
    _run(
        spark,
        f"disjoint_audit_samples {odd_shop} {tmp_path} --shares 1/2 0.25 --show 3",
    )
    saved_df = (
        Outputs(spark, tmp_path).snapshot("results/disjoint_audit_samples").read()
    )
    assert sorted(saved_df.groupBy("sample_no").count().collect()) == [
        (1, 252),
        (2, 126),
    ]
    assert "sample_no" in capsys.readouterr().out


def test_missing_input_exits_with_one_line_error(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "tillwatch")
    with pytest.raises(
        SystemExit, match="load_till_exports: Source table till_export_lines is"
    ):
        cli.main(["load_till_exports", str(tmp_path), str(tmp_path)])


def test_command_runs_with_default_spark_config(odd_shop, tmp_path):
    result = subprocess.run(
        [sys.executable, "-m", "tillwatch", "integrity_scores", odd_shop, tmp_path],
        cwd=Path(cli.__file__).parents[1],
        env=os.environ | {"SPARK_CONF_DIR": str(tmp_path), "TMPDIR": str(tmp_path)},
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr
    assert list(tmp_path.glob("results/integrity_scores/version=0/*.parquet"))
    assert list(tmp_path.glob("tillwatch-*")) and not list(tmp_path.rglob("step-*"))


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
