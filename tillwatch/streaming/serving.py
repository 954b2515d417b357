"""Streaming jobs that serve scoring requests using registered models."""

from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, when

from tillwatch.functions.buckets import RISK_BOUNDS, bucket_counts, explode_buckets
from tillwatch.functions.risk import HIGH, LOW, MEDIUM
from tillwatch.models.registry import PRODUCTION, STAGING
from tillwatch.operators.features import enrich
from tillwatch.plans.inputs import load_baselines_and_models, load_models_with_baselines
from tillwatch.schemas import ROLLING_INPUTS
from tillwatch.session import concurrently
from tillwatch.sources.live_files import parse_live_files
from tillwatch.sources.score_requests import (
    accepted_requests,
    parse_requests,
    rejected_requests,
    with_validation_result,
)
from tillwatch.sources.tables import Outputs
from tillwatch.streaming.feature_store import FeatureStore
from tillwatch.streaming.panels import DashboardPanels
from tillwatch.streaming.runner import (
    TriggerConfig,
    for_each_batch,
    stream_replay_files,
    stream_table,
    stream_texts,
)

__all__ = [
    "serve_score_requests",
    "serve_from_feature_store",
    "feed_dashboard_from_scoring",
    "replay_live_files",
    "stream_model_rollout",
]

_REQUEST_KEY = ("request_id", "received_at")
_VERDICT = (
    "transaction_id",
    "accepted",
    "reasons",
    "risk_score",
    "risk_level",
    "action",
)


def _format_responses(scored_df: DataFrame, *key: str) -> DataFrame:
    """Select the response columns for accepted requests.

    The score is rounded only here, after the risk level has been assigned.
    """
    rounded_score = F.round("risk_score", 2).alias("risk_score")
    return scored_df.filter("accepted").select(
        *key, "transaction_id", rounded_score, "risk_level", "action"
    )


def _build_scorer(
    spark: SparkSession, data_dir: str, registry_dir: str | None
) -> Callable:
    """Return a function that enriches parsed requests and scores them with the production run."""
    baselines, models = load_baselines_and_models(
        spark, data_dir, registry_dir, PRODUCTION
    )
    return lambda requests_df: models.decide(enrich(requests_df, baselines))


def _score_raw_requests(decide: Callable, raw: DataFrame) -> DataFrame:
    return decide(parse_requests(raw)).select(*_REQUEST_KEY, "request_body", *_VERDICT)


def serve_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Assign each raw request a risk score, level and action, or reject it if invalid.

    Under ``serving``, appends to ``responses`` and ``quarantine`` and maintains running totals in
    ``prediction_counts`` and ``score_histogram``. Returns one row per request.
    """
    requests_df = stream_texts(spark, data_dir, "score_requests", pace)
    score_batch = partial(
        _score_raw_requests, _build_scorer(spark, data_dir, registry_dir)
    )
    outputs = Outputs(spark, out_dir)
    responses_table = outputs.appended("serving/responses")
    quarantine_table = outputs.appended("serving/quarantine")
    prediction_counts_table = outputs.snapshot("serving/prediction_counts")
    histogram_table = outputs.snapshot("serving/score_histogram")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted_df = batch_df.filter("accepted")
        group_cols = ["risk_level", "action"]
        prediction_counts_df = accepted_df.groupBy(*group_cols).agg(
            count("*").alias("predictions")
        )
        bucket_counts_df = accepted_df.agg(
            *bucket_counts(col("risk_score"), RISK_BOUNDS)
        )
        histogram_df = bucket_counts_df.select(explode_buckets(RISK_BOUNDS))
        concurrently(
            spark,
            lambda: responses_table.append(
                _format_responses(batch_df, *_REQUEST_KEY), batch_id
            ),
            lambda: quarantine_table.append(rejected_requests(batch_df), batch_id),
            lambda: prediction_counts_table.add_counts(
                prediction_counts_df, group_cols, batch_id
            ),
            lambda: histogram_table.add_counts(histogram_df, ["upper_bound"], batch_id),
        )

    for_each_batch(requests_df, write_batch, outputs, "serving", pace, score_batch)
    responses_df = (
        responses_table.read().drop("received_at").withColumn("accepted", lit(True))
    )
    rejected_df = quarantine_table.read().select(
        "request_id", lit(False).alias("accepted")
    )
    return rejected_df.unionByName(responses_df, allowMissingColumns=True)


def serve_from_feature_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score requests using point-in-time rolling features, as of when each was received.

    Before each request micro-batch, ``feature_store`` ingests all available live transactions.
    Appends to ``responses`` and ``quarantine`` under ``store_serving``.
    """
    available_now_trigger = TriggerConfig(pace.files_per_batch)
    transactions_df = stream_table(
        spark, data_dir, "live_transactions", available_now_trigger
    )
    requests_df = stream_texts(spark, data_dir, "score_requests", pace)
    scorer = _build_scorer(spark, data_dir, registry_dir)
    outputs = Outputs(spark, out_dir)
    responses_table = outputs.appended("store_serving/responses")
    feature_store = FeatureStore(outputs)
    quarantine_table = outputs.appended("store_serving/quarantine")
    output_cols = [
        "request_id",
        "as_of_ts",
        "from_store",
        *ROLLING_INPUTS,
        "risk_score",
        "risk_level",
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        feature_store.follow(transactions_df, available_now_trigger)
        scored_df = scorer(feature_store.fill_in(accepted_requests(batch_df)))
        responses_table.append(
            scored_df.select(*output_cols, "transaction_id", "received_at", "action"),
            batch_id,
        )
        quarantine_table.append(rejected_requests(batch_df), batch_id)

    feature_store.follow(transactions_df, available_now_trigger)
    for_each_batch(
        requests_df, process_batch, outputs, "store_serving", pace, parse_requests
    )
    return responses_table.read().select(*output_cols)


def feed_dashboard_from_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score requests and update the throughput, risk level and heat map ``panels``.

    Appends to ``responses`` and ``quarantine`` under ``charted``. Counters are published as
    ``metric_samples``, so the output directory can be used as input to any monitoring job.
    """
    requests_df = stream_texts(spark, data_dir, "score_requests", pace)
    score_batch = partial(
        _score_raw_requests, _build_scorer(spark, data_dir, registry_dir)
    )
    outputs = Outputs(spark, out_dir)
    responses_table = outputs.appended("charted/responses")
    quarantine_table = outputs.appended("charted/quarantine")
    panels = DashboardPanels(outputs)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        concurrently(
            spark,
            lambda: responses_table.append(
                _format_responses(batch_df, *_REQUEST_KEY), batch_id
            ),
            lambda: quarantine_table.append(rejected_requests(batch_df), batch_id),
            lambda: panels.count(batch_df, batch_id),
        )

    for_each_batch(requests_df, write_batch, outputs, "charted", pace, score_batch)
    return panels.read()


def replay_live_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score every element of the replay files, simulating a client without a feature store.

    Appends to ``responses``, ``errors`` and ``files`` under ``replay``. Reports the totals and
    returns the per-file outcome counts from ``files``.
    """
    files_df, load_file_contents = stream_replay_files(spark, data_dir, pace)
    scorer = _build_scorer(spark, data_dir, registry_dir)
    outputs = Outputs(spark, out_dir)
    responses_table = outputs.appended("replay/responses")
    errors_table = outputs.appended("replay/errors")
    files_table = outputs.appended("replay/files")

    is_accepted = col("accepted")
    is_readable = col("readable")
    is_rejected = col("element_no").isNotNull() & ~is_accepted
    reasons = (
        when(is_readable, col("reasons")).otherwise(array(lit("file"))).alias("reasons")
    )
    outcome_aggs = [
        count("element_no").alias("requests"),
        count_if(is_accepted).alias("successes"),
        count_if(is_rejected).alias("errors"),
        *(
            count_if(is_accepted & (col("risk_level") == tier.level)).alias(name)
            for name, tier in (
                ("low_risk", LOW),
                ("medium_risk", MEDIUM),
                ("high_risk", HIGH),
            )
        ),
    ]

    def score_batch(batch_df: DataFrame) -> DataFrame:
        elements_df = parse_live_files(load_file_contents(batch_df))
        requests_df = elements_df.withColumns(
            {name: lit(0.0) for name in ROLLING_INPUTS}
        )
        scored_df = scorer(with_validation_result(requests_df, col("is_object")))
        return scored_df.select("file_name", "readable", "element_no", *_VERDICT)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        errors_df = batch_df.filter(is_rejected | ~is_readable).select(
            "file_name", "element_no", reasons
        )
        concurrently(
            spark,
            lambda: responses_table.append(
                _format_responses(batch_df, "file_name", "element_no"), batch_id
            ),
            lambda: errors_table.append(errors_df, batch_id),
            lambda: files_table.append(
                batch_df.groupBy("file_name", is_readable).agg(*outcome_aggs), batch_id
            ),
        )

    for_each_batch(files_df, write_batch, outputs, "replay", pace, score_batch)
    total_aggs = [
        F.sum(name).alias(name) for name in ("requests", "successes", "errors")
    ]
    outputs.report("replay_totals", files_table.read().agg(*total_aggs))
    return files_table.read()


def stream_model_rollout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    switch_at: datetime | None = datetime(2025, 4, 5),
    registry_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Cut a scoring stream over from the production models to the staging models at ``switch_at``.

    If ``switch_at`` is None, only the production run is required. To roll out a staging run,
    restart the stream with a cutover time: it resumes from its checkpoint and routes requests by
    ``received_at``, including late arrivals. Each run uses its own baselines if it has any.
    Each valid request is written to ``rollout/responses`` exactly once.
    """
    requests_df = stream_texts(spark, data_dir, "score_requests", pace)
    stages = (PRODUCTION, STAGING) if switch_at else (PRODUCTION,)
    runs = load_models_with_baselines(spark, data_dir, registry_dir, *stages)
    outputs = Outputs(spark, out_dir)
    responses_table = outputs.appended("rollout/responses")
    is_before_cutover = lit(True)
    if switch_at:
        is_before_cutover = col("received_at") < lit(switch_at.isoformat()).cast(
            "timestamp_ntz"
        )

    def parse_valid_requests(raw: DataFrame) -> DataFrame:
        return accepted_requests(parse_requests(raw))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_dfs = [
            run.decide(enrich(batch_df.filter(routing_filter), baselines))
            for (run, baselines), routing_filter in zip(
                runs, (is_before_cutover, ~is_before_cutover)
            )
        ]
        output_cols = ["request_id", "run_id", "risk_score", "risk_level"]
        responses_table.append(
            reduce(DataFrame.union, scored_dfs).select(*output_cols), batch_id
        )

    for_each_batch(
        requests_df, process_batch, outputs, "rollout", pace, parse_valid_requests
    )
    return responses_table.read()
