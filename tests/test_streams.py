"""Tests that streaming results across micro-batches and restarts match a single-batch run."""

import json
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.expected import assert_matches_sql, assert_same_rows
from tillwatch.errors import MissingModelError, MissingSourceError
from tillwatch.jobs import JOBS
from tillwatch.sources.folders import Folder
from tillwatch.sources.tables import Outputs
from tillwatch.streaming import gauges, live, serving
from tillwatch.streaming.admission import ArrivalRouter
from tillwatch.streaming.runner import TriggerConfig, stream_table

FEED, LOG = "live_transactions", "service_calls"
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def _write_tables_in_chunks(data_dir, table: str, files: int = 3):
    """Write all synthetic tables, splitting `table` into consecutive files."""
    rows = made_up.TABLE_BUILDERS[table]()
    for index in range(files):
        chunk = rows[index * len(rows) // files : (index + 1) * len(rows) // files]
        made_up.write_table(data_dir, table, chunk)
    return made_up.write_tables(data_dir, **{table: None})


@pytest.mark.parametrize(
    "job, table, stop, committed",
    [
        ("replay_live_files", "live_files", "replay/errors/batch_id=1", False),
        ("stream_dedupe_transactions", FEED, "dedupe/accepted/batch_id=1", True),
        ("stream_rolling_features", FEED, "rolling/features/batch_id=2", False),
        (
            "stream_cashier_feature_store",
            FEED,
            "feature_store/cashiers/manifest=1",
            True,
        ),
        ("serve_from_feature_store", FEED, "feature_store/changes/manifest=2", True),
        (
            "feed_dashboard_from_scoring",
            "score_requests",
            "metric_samples/manifest=1",
            False,
        ),
        (
            "stream_model_rollout",
            "score_requests",
            "rollout/responses/batch_id=0",
            False,
        ),
        (
            "stream_model_rollout",
            "score_requests",
            "rollout/responses/batch_id=3",
            True,
        ),
        ("stream_score_transactions", FEED, "scoring/decisions/batch_id=1", True),
        ("stream_route_alerts", LOG, "routed/alerts/batch_id=1", False),
        ("stream_risk_level_counts", LOG, "risk_level_counts/version=1", True),
        ("stream_throughput", LOG, "throughput/steps/manifest=2", True),
        ("stream_latency_p95", LOG, "latency/seen_calls/manifest=2", False),
        ("stream_score_heatmap", LOG, "heatmap/windows/manifest=3", False),
    ],
)
def test_resumes_after_interruption(
    spark, stopped_at, tmp_path, job, table, stop, committed
):
    data_dir = _write_tables_in_chunks(tmp_path / "in", table, files=4)
    with stopped_at(tmp_path / stop, committed):
        JOBS[job](spark, data_dir, tmp_path, pace=ONE_FILE_PER_BATCH)
    assert_matches_sql(
        job, JOBS[job](spark, data_dir, tmp_path, pace=ONE_FILE_PER_BATCH), data_dir
    )


@pytest.mark.parametrize(
    "job, table",
    [
        ("stream_enrich_transactions", "live_transactions"),
        ("stream_model_rollout", "score_requests"),
    ],
)
def test_second_run_processes_only_new_files(spark, tmp_path, job, table):
    rows = made_up.TABLE_BUILDERS[table]()
    data_dir = made_up.write_tables(tmp_path / "in", **{table: rows[::2]})
    JOBS[job](spark, data_dir, tmp_path)
    made_up.write_table(data_dir, table, rows[1::2])
    assert_matches_sql(job, JOBS[job](spark, data_dir, tmp_path), data_dir)


@pytest.mark.parametrize(
    "job, table, stop",
    [
        ("stream_route_alerts", LOG, "routed/seen_calls/manifest=1"),
        ("stream_risk_level_counts", LOG, "risk_levels/seen_calls/manifest=1"),
        ("stream_throughput", LOG, "throughput/windows/manifest=1"),
        ("stream_latency_p95", LOG, "latency/steps/manifest=2"),
        ("stream_score_heatmap", LOG, "heatmap/seen_calls/manifest=2"),
        ("feed_dashboard_from_scoring", "score_requests", "panels/manifest=1"),
        (
            "serve_from_feature_store",
            "score_requests",
            "store_serving/quarantine/batch_id=1",
        ),
    ],
)
def test_overlapping_out_of_order_files_lose_no_data(
    spark, stopped_at, tmp_path, job, table, stop
):
    rows = made_up.TABLE_BUILDERS[table]()
    older_rows = rows[: len(rows) // 2]
    newer_rows = rows[len(rows) // 2 :]
    duplicates = rows[::7] if table == LOG else []
    data_dir = made_up.write_tables(tmp_path / "in", **{table: newer_rows[::2]})
    for chunk in (older_rows[::2], newer_rows[1::2] + older_rows[1::2] + duplicates):
        made_up.write_table(data_dir, table, chunk)
    with stopped_at(tmp_path / stop):
        JOBS[job](spark, data_dir, tmp_path, pace=ONE_FILE_PER_BATCH)
    assert_matches_sql(
        job, JOBS[job](spark, data_dir, tmp_path, pace=ONE_FILE_PER_BATCH), data_dir
    )


def test_rollout_resumes_with_new_model_and_preserves_prior_responses(
    spark, odd_shop, tmp_path
):
    requests = made_up.requests()
    non_staging_runs = [
        run for run in made_up.training_runs() if run["stage"] != "Staging"
    ]
    tables = {"score_requests": requests[:100], "training_runs": non_staging_runs}
    data_dir = made_up.write_tables(tmp_path / "in", **tables)
    prior_rows = serving.stream_model_rollout(
        spark, data_dir, tmp_path, switch_at=None
    ).collect()
    made_up.write_table(data_dir, "score_requests", requests[100:])
    responses_df = serving.stream_model_rollout(
        spark, data_dir, tmp_path, registry_dir=odd_shop
    )
    assert_matches_sql("stream_model_rollout", responses_df, odd_shop)
    assert prior_rows and set(prior_rows) < set(responses_df.collect())


def test_service_counts_responses_exactly_once_across_restart(
    spark, stopped_at, tmp_path
):
    data_dir = _write_tables_in_chunks(tmp_path / "in", "score_requests")
    outputs = Outputs(spark, tmp_path)
    with stopped_at(tmp_path / "serving/responses/batch_id=1"):
        serving.serve_score_requests(spark, data_dir, tmp_path, pace=ONE_FILE_PER_BATCH)
    responses_df = serving.serve_score_requests(
        spark, data_dir, tmp_path, pace=ONE_FILE_PER_BATCH
    )
    assert_matches_sql("serve_score_requests", responses_df, data_dir)

    accepted_df = responses_df.filter("accepted")
    counts_df = accepted_df.groupBy("risk_level", "action").agg(
        F.count("*").alias("predictions")
    )
    assert_same_rows(outputs.snapshot("serving/prediction_counts").read(), counts_df)
    scores = [response.risk_score for response in accepted_df.collect()]
    for bound, count, _ in outputs.snapshot("serving/score_histogram").read().collect():
        assert count == sum(score <= float(bound) for score in scores)

    bodies = {
        request["request_id"]: request["request_body"] for request in made_up.requests()
    }
    quarantined = outputs.appended("serving/quarantine").read().collect()
    assert len(quarantined) == len(bodies) - len(scores)
    assert all(
        row.reasons and row.request_body == bodies[row.request_id]
        for row in quarantined
    )


def test_file_too_large_for_one_task_is_fully_replayed(spark, tmp_path):
    record = made_up.to_file_record(made_up.make_sale("T")) | {"note": "x" * 10_000}
    large_file = {"file_name": "large", "file_text": json.dumps([record] * 500)}
    made_up.write_tables(tmp_path, live_files=[large_file, *made_up.live_files()])
    assert_matches_sql(
        "replay_live_files", serving.replay_live_files(spark, tmp_path), tmp_path
    )


def test_running_stream_picks_up_new_files(spark, tmp_path):
    session = spark.newSession()
    feed = made_up.arrivals()
    data_dir = made_up.write_table(tmp_path / "in", FEED, feed[:200])
    trigger = TriggerConfig(interval="1 second")
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            live.stream_dedupe_transactions, session, data_dir, tmp_path, pace=trigger
        )
        while not (session.streams.active or job.done()):
            time.sleep(0.1)
        [query] = session.streams.active
        query.processAllAvailable()
        made_up.write_table(data_dir, FEED, feed[200:])
        query.processAllAvailable()
        query.stop()
    assert_matches_sql("stream_dedupe_transactions", job.result(), data_dir)


def test_running_stream_writes_latest_window_after_one_batch(spark, tmp_path):
    session = spark.newSession()
    on_time = [
        c
        for c in made_up.service_calls()
        if c["logged_at"] - c["called_at"] == made_up.TICK
    ]
    data_dir = made_up.write_table(tmp_path / "in", LOG, on_time)
    trigger = TriggerConfig(interval="1 second")
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            gauges.stream_throughput, session, data_dir, tmp_path, pace=trigger
        )
        while not (session.streams.active or job.done()):
            time.sleep(0.1)
        [query] = session.streams.active
        query.processAllAvailable()
        windows_df = Outputs(spark, tmp_path).partitioned("throughput/windows").read()
        query.stop()
    assert_matches_sql("stream_throughput", windows_df, data_dir)


def test_files_read_and_listed_per_batch_do_not_grow_with_history(
    spark, tmp_path, monkeypatch
):
    read_counts = []
    listing_sizes = []
    original_numbered = Folder.numbered

    def spy_numbered(folder: Folder, prefix: str) -> list[int]:
        listing_sizes.append(len(children := original_numbered(folder, prefix)))
        return children

    def check_batch(activity_df, batch_id: int) -> None:
        # Sales are 20 minutes apart, so each one-hour lookback includes the previous two.
        assert activity_df.count() == min(batch_id + 1, 3)
        read_counts.append(sum("/job/" in path for path in activity_df.inputFiles()))

    monkeypatch.setattr(Folder, "numbered", spy_numbered)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    for arrival_ids in (range(18), range(18, 21)):
        for arrival_id in arrival_ids:
            sale = made_up.make_sale(f"T{arrival_id}", minute=20 * arrival_id)
            arrival = sale | {"arrival_id": arrival_id, "arrived_at": sale["txn_ts"]}
            made_up.write_table(tmp_path, FEED, [arrival])
        feed = stream_table(session, tmp_path, FEED, ONE_FILE_PER_BATCH)
        ArrivalRouter(Outputs(session, tmp_path), "job").run(
            feed, ONE_FILE_PER_BATCH, check_batch
        )
    # After the first two hours, the read counts repeat hourly, even across the restart.
    assert read_counts[6:] == 5 * read_counts[6:9]
    assert max(listing_sizes) <= 1


def test_late_calls_are_counted(spark, odd_shop, tmp_path):
    gauges.stream_throughput(spark, odd_shop, tmp_path)
    calls = made_up.service_calls()
    late_call_ids = {
        c["call_id"] for c in calls if c["logged_at"] - c["called_at"] > made_up.HOUR
    }
    report_df = (
        Outputs(spark, tmp_path).snapshot("reports/throughput_late_calls").read()
    )
    assert report_df.first().late_calls == len(late_call_ids)


@pytest.mark.parametrize(
    "tables, error, message",
    [
        ({"score_requests": None}, MissingSourceError, "score_requests"),
        ({"till_transactions": None}, MissingSourceError, "till_transactions"),
        ({"training_runs": []}, MissingModelError, "no run in stage Production"),
        ({"model_trees": []}, MissingModelError, "no boosted trees"),
    ],
)
def test_service_raises_on_missing_inputs(spark, tmp_path, tables, error, message):
    with pytest.raises(error, match=message):
        serving.serve_score_requests(spark, made_up.write_tables(tmp_path, **tables))
