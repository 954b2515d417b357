"""Streaming alerts and live metrics from the scoring service's access log, ``service_calls``.

Log files may overlap in time and arrive out of order without affecting the results.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from tillwatch.functions import buckets, calls, risk
from tillwatch.functions.times import per_second
from tillwatch.operators.counters import (
    CHART_STEP,
    HISTOGRAM_WINDOW,
    THROUGHPUT_WINDOW,
    with_level_share,
)
from tillwatch.session import concurrently
from tillwatch.sources.tables import Outputs
from tillwatch.streaming.call_windows import (
    CallWindowAggregator,
    for_each_deduplicated_batch,
)
from tillwatch.streaming.runner import TriggerConfig, stream_table

__all__ = [
    "stream_route_alerts",
    "stream_risk_level_counts",
    "stream_throughput",
    "stream_latency_p95",
    "stream_score_heatmap",
]


def _stream_service_calls(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> DataFrame:
    return stream_table(spark, data_dir, "service_calls", pace)


def _with_risk_decisions(new_calls: DataFrame) -> DataFrame:
    scored = new_calls.filter(calls.was_scored())
    return scored.withColumn("risk_score", calls.logged_risk_score()).withColumns(
        risk.decision_columns()
    )


def stream_route_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append each scored call to ``routed/alerts``, ``routed/dashboard`` or ``routed/log``."""
    out = Outputs(spark, out_dir)
    tables = {tier: out.appended(f"routed/{tier.destination}") for tier in risk.TIERS}
    score = F.round("risk_score", 2).alias("risk_score")
    columns = ["call_id", "transaction_id", "cashier_id", score, "risk_level", "action"]

    def route_batch(new_calls: DataFrame, batch_id: int) -> None:
        decisions = _with_risk_decisions(new_calls).select(*columns)
        writes = [
            partial(
                table.append,
                decisions.filter(col("risk_level") == tier.level),
                batch_id,
            )
            for tier, table in tables.items()
        ]
        concurrently(spark, *writes)

    for_each_deduplicated_batch(
        _stream_service_calls(spark, data_dir, pace), route_batch, out, "routed", pace
    )
    routed_dfs = [
        table.read().withColumn("destination", lit(tier.destination))
        for tier, table in tables.items()
    ]
    return reduce(DataFrame.union, routed_dfs)


def stream_risk_level_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain running prediction counts in ``risk_level_counts`` and return them with shares."""
    out = Outputs(spark, out_dir)
    table = out.snapshot("risk_level_counts")
    group_keys = ["risk_level", "action"]

    def update_counts(new_calls: DataFrame, batch_id: int) -> None:
        counts = (
            _with_risk_decisions(new_calls)
            .groupBy(*group_keys)
            .agg(count("*").alias("predictions"))
        )
        table.add_counts(counts, group_keys, batch_id)

    for_each_deduplicated_batch(
        _stream_service_calls(spark, data_dir, pace),
        update_counts,
        out,
        "risk_levels",
        pace,
    )
    return with_level_share(table.read())


def stream_throughput(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track calls, errors and requests per second in one-minute windows sliding by five seconds."""

    def with_request_rate(totals: DataFrame) -> DataFrame:
        return totals.withColumn(
            "requests_per_second", per_second("calls", THROUGHPUT_WINDOW)
        )

    access_log = _stream_service_calls(spark, data_dir, pace)
    out = Outputs(spark, out_dir)
    errors = count_if(~col("http_status").eqNullSafe(calls.HTTP_OK)).alias("errors")
    aggregator = CallWindowAggregator(
        out, "throughput", [errors], with_request_rate, THROUGHPUT_WINDOW, CHART_STEP
    )
    return aggregator.track(access_log, pace)


def stream_latency_p95(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    bounds_ms: Sequence[int] = buckets.LATENCY_BOUNDS_MS,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track p95 latency per five-minute window, estimated from histogram buckets."""

    def compute_p95(totals: DataFrame) -> DataFrame:
        sample_count = col("observed")
        p95 = buckets.bucket_quantile(
            buckets.build_bucket_array(bounds_ms), sample_count, 0.95
        )
        return totals.filter(sample_count > 0).select(
            "window_start", sample_count.alias("calls"), p95.alias("p95_ms")
        )

    access_log = _stream_service_calls(spark, data_dir, pace)
    out = Outputs(spark, out_dir)
    counters = buckets.bucket_counts(
        when(calls.has_latency(), col("latency_ms")), bounds_ms
    )
    return CallWindowAggregator(
        out, "latency", counters, compute_p95, HISTOGRAM_WINDOW
    ).track(access_log, pace)


def stream_score_heatmap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track the risk score distribution per five-minute window for the model health heatmap."""

    def build_heatmap(totals: DataFrame) -> DataFrame:
        return (
            totals.filter(col("observed") > 0)
            .select("window_start", buckets.explode_buckets(buckets.RISK_BOUNDS))
            .withColumn("per_second", per_second("cumulative_count", HISTOGRAM_WINDOW))
            .drop("band_count")
        )

    access_log = _stream_service_calls(spark, data_dir, pace)
    out = Outputs(spark, out_dir)
    counters = buckets.bucket_counts(calls.logged_risk_score(), buckets.RISK_BOUNDS)
    return CallWindowAggregator(
        out, "heatmap", counters, build_heatmap, HISTOGRAM_WINDOW
    ).track(access_log, pace)
