"""Stateful batch jobs recover from interruptions, are idempotent and support incremental loads."""

from collections import Counter

import pytest

from tests import made_up
from tests.expected import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    get_reference_sql,
)
from tillwatch.jobs import JOBS
from tillwatch.models.registry import PRODUCTION, Registry
from tillwatch.operators.trailing_hour import ROLLING_COUNTS
from tillwatch.plans import evaluation, refresh, runs, shared_sql
from tillwatch.sources.tables import Outputs


@pytest.mark.parametrize(
    "job, table",
    [
        ("quarantine_export_lines", "till_export_lines"),
        ("load_live_files", "live_files"),
        ("append_run_ledger", "training_runs"),
    ],
)
def test_rerun_on_appended_input_adds_no_duplicates(
    spark, odd_shop, tmp_path, job, table
):
    rows = made_up.TABLE_BUILDERS[table]()
    first_half_dir = made_up.write_tables(
        tmp_path / "in", **{table: rows[: len(rows) // 2]}
    )
    JOBS[job](spark, first_half_dir, tmp_path)
    assert_matches_sql(job, JOBS[job](spark, odd_shop, tmp_path), odd_shop)


@pytest.fixture(scope="module")
def feed_parts(tmp_path_factory):
    """The live feed split into out-of-order batches, one of which is delivered twice."""
    feed = made_up.arrivals()
    odd_dir, even_dir = (
        made_up.write_tables(
            tmp_path_factory.mktemp("part"), live_transactions=feed[start::2]
        )
        for start in (1, 0)
    )
    return [odd_dir, even_dir, odd_dir]


@pytest.mark.parametrize(
    "job, stop",
    [
        ("upsert_live_into_history", "merged_history/manifest=0"),
        ("refresh_cashier_baselines", "baseline_state/moments/manifest=0"),
        ("consolidate_sales_history", "features/version=0"),
    ],
)
def test_batches_match_full_load(
    spark, stopped_at, odd_shop, feed_parts, tmp_path, job, stop
):
    with stopped_at(tmp_path / stop):
        JOBS[job](spark, feed_parts[0], tmp_path)
    for batch_dir in feed_parts:
        result_df = JOBS[job](spark, batch_dir, tmp_path)
    assert_matches_sql(job, result_df, odd_shop)


def test_rolling_refresh_matches_full_rebuild(
    spark, stopped_at, odd_shop, feed_parts, tmp_path
):
    with stopped_at(tmp_path / "rolling_features/manifest=1"):
        refresh.refresh_rolling_features(spark, feed_parts[0], tmp_path)
    for batch_dir in feed_parts:
        changes_df = refresh.refresh_rolling_features(spark, batch_dir, tmp_path)
    assert changes_df.isEmpty()

    columns = ["transaction_id", *ROLLING_COUNTS]
    rebuild_sql = f"""WITH {shared_sql.CURRENT_SALES}
                  SELECT {", ".join(columns)} FROM {shared_sql.with_rolling_features("current_sales")}"""
    stored_df = Outputs(spark, tmp_path).partitioned("rolling_features").read()
    assert_same_rows(stored_df.select(*columns), run_sql(odd_shop, rebuild_sql))


@pytest.mark.parametrize(
    "job, table",
    [
        ("upsert_live_into_history", "merged_history"),
        ("refresh_rolling_features", "rolling_features"),
        ("refresh_cashier_baselines", "baseline_state/moments"),
    ],
)
def test_correction_rewrites_only_the_affected_partition(spark, tmp_path, job, table):
    history = [
        made_up.make_sale(f"T{day}", minute=600 + 1440 * day) for day in range(4)
    ]
    data_dir = made_up.write_table(tmp_path / "in", "till_transactions", history)
    correction = history[2] | {
        "arrival_id": 1,
        "arrived_at": made_up.LIVE_START,
        "void_count": 9,
    }
    file_sets = []
    for feed in ([], [correction]):
        result_df = JOBS[job](
            spark, made_up.write_table(data_dir, "live_transactions", feed), tmp_path
        )
        file_sets.append(
            set(Outputs(spark, tmp_path).partitioned(table).read().inputFiles())
        )
    assert_matches_sql(job, result_df, data_dir)
    assert (len(file_sets[1]), len(file_sets[0] & file_sets[1])) == (4, 3)


@pytest.mark.parametrize(
    "job", ["upsert_live_into_history", "refresh_cashier_baselines"]
)
def test_in_place_rerun_picks_up_appended_history(spark, odd_shop, tmp_path, job):
    history = made_up.history()
    JOBS[job](
        spark, made_up.write_tables(tmp_path, till_transactions=history[:300]), tmp_path
    )
    made_up.write_table(tmp_path, "till_transactions", history[300:])
    assert_matches_sql(job, JOBS[job](spark, tmp_path, tmp_path), odd_shop)


def test_invalid_input_is_quarantined_once(spark, odd_shop, tmp_path):
    for _ in range(2):
        JOBS["consolidate_sales_history"](spark, odd_shop, tmp_path)
    rows = Outputs(spark, tmp_path).appended("delivery_quarantine").read().collect()
    live_records = run_sql(odd_shop, get_reference_sql("load_live_files"))
    assert Counter(
        "line" if row.source_name == "exports" else row.reasons[0] for row in rows
    ) == {
        "line": run_sql(
            odd_shop, get_reference_sql("quarantine_export_lines")
        ).num_rows,
        "transaction_id": live_records["transaction_id"].null_count,
        "file": 4,
    }


def test_promotion_publishes_best_run_and_is_idempotent(spark, tmp_path):
    made_up.write_tables(tmp_path)
    first_result = runs.promote_best_run(spark, tmp_path, tmp_path).collect()
    [best_run_id] = [run.run_id for run in first_result if run.new_stage == PRODUCTION]
    assert Registry(spark, tmp_path).in_stage(PRODUCTION).run_id == best_run_id

    files_before = set(tmp_path.rglob("*"))
    second_result = runs.promote_best_run(spark, tmp_path, tmp_path).collect()
    assert all(run.old_stage == run.new_stage for run in second_result)
    assert set(tmp_path.rglob("*")) == files_before


def test_anomaly_counts_include_runs_with_no_anomalies(spark, odd_shop, tmp_path):
    anomalies = evaluation.unlabelled_anomalies(spark, odd_shop, tmp_path).collect()
    expected_counts = {row["run_id"]: 0 for row in made_up.holdout_scores()}
    expected_counts |= {row.run_id: row.anomaly_count for row in anomalies}
    report_df = Outputs(spark, tmp_path).snapshot("reports/anomaly_counts").read()
    assert (
        dict(report_df.collect()) == expected_counts and 0 in expected_counts.values()
    )
