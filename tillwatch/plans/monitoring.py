"""Jobs that monitor the scoring service using its scraped counters and access log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    max_by,
    when,
)

from tillwatch.functions import buckets, calls, risk
from tillwatch.functions.numbers import zero_if_null
from tillwatch.functions.times import (
    HOUR,
    MINUTE,
    floor_to,
    from_micros,
    per_second,
    to_micros,
)
from tillwatch.operators import counters
from tillwatch.operators.counters import (
    DASHBOARD_WINDOW,
    HISTOGRAM_WINDOW,
    THROUGHPUT_WINDOW,
)
from tillwatch.operators.lookups import Lookup
from tillwatch.operators.quantiles import approximate_quantiles, exact_quantiles
from tillwatch.operators.slices import with_row_number
from tillwatch.scratch import materialize
from tillwatch.sources.catalog import read_table
from tillwatch.sources.tables import Outputs

__all__ = [
    "refresh_dashboard",
    "scraped_request_rate",
    "scraped_latency_p95",
    "scraped_risk_level_totals",
    "scraped_score_heatmap",
    "scoring_outcome_totals",
    "risk_score_histogram",
    "approx_latency_percentiles",
    "latency_breach_periods",
]

# Latency SLO: at most 1 in 20 calls takes 100 ms or longer.
LATENCY_TARGET_MS = 100
CALLS_PER_SLOW_CALL = 20


def _read_metric_samples(spark: SparkSession, data_dir: str, metric: str) -> DataFrame:
    return counters.readings(read_table(spark, data_dir, "metric_samples"), [metric])


def _load_bucket_increases(
    spark: SparkSession, data_dir: str, metric: str
) -> DataFrame:
    samples = _read_metric_samples(spark, data_dir, metric).filter(
        counters.bucket_upper_bound().isNotNull()
    )
    return counters.sliding_increases(samples, HISTOGRAM_WINDOW)


def refresh_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the four monitoring panels as of the latest scrape and overwrite ``dashboard``."""
    samples = read_table(spark, data_dir, "metric_samples")
    latest_scrape = (
        samples.agg(F.max("scraped_at").alias("latest"))
        .select(to_micros("latest"))
        .first()[0]
    )
    as_of = lit(latest_scrape).cast("long")
    metric = col("metric_name")
    sample_time = col("at")

    rate_metrics = [
        counters.REQUESTS_METRIC,
        counters.SCORE_BUCKETS_METRIC,
        counters.LATENCY_BUCKETS_METRIC,
    ]
    lookback = when(metric == counters.REQUESTS_METRIC, THROUGHPUT_WINDOW).otherwise(
        HISTOGRAM_WINDOW
    )
    is_recent = col("scraped_at") > from_micros(as_of - DASHBOARD_WINDOW)
    recent = materialize(
        counters.readings(
            samples.filter(is_recent), [*rate_metrics, counters.PREDICTIONS_METRIC]
        )
    )
    older = counters.readings(samples.filter(~is_recent), rate_metrics)
    increases = counters.increases_since(
        recent.filter(metric.isin(rate_metrics)), older, as_of - lookback
    )
    increases = materialize(increases)

    rates = increases.filter(metric != counters.LATENCY_BUCKETS_METRIC).select(
        when(metric == counters.REQUESTS_METRIC, "throughput")
        .otherwise("score_heatmap")
        .alias("panel"),
        "series_label",
        per_second("increase", lookback).alias("panel_value"),
    )
    latency = counters.histogram_quantiles(
        increases.filter(metric == counters.LATENCY_BUCKETS_METRIC), [], 0.95
    ).select(lit("latency_p95"), lit("all"), "quantile")
    risk_levels = (
        recent.filter(metric == counters.PREDICTIONS_METRIC)
        .groupBy("instance_id", "series_label")
        .agg(max_by("counter_value", sample_time).alias("last_value"))
        .groupBy(lit("risk_levels"), "series_label")
        .agg(F.sum("last_value"))
    )
    panels = (
        rates.union(latency).union(risk_levels).withColumn("as_of", from_micros(as_of))
    )
    return Outputs(spark, out_dir).snapshot("dashboard").replace(panels).drop("as_of")


def scraped_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per second by status class over a 1-minute window with a 5-second slide."""
    samples = _read_metric_samples(spark, data_dir, counters.REQUESTS_METRIC)
    return counters.sliding_increases(samples, THROUGHPUT_WINDOW).select(
        "window_end",
        "series_label",
        per_second("increase", THROUGHPUT_WINDOW).alias("requests_per_second"),
        "instances",
    )


def scraped_latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p95 latency from histogram buckets over a 5-minute sliding window."""
    increases = _load_bucket_increases(spark, data_dir, counters.LATENCY_BUCKETS_METRIC)
    return counters.histogram_quantiles(
        increases, ["window_end"], 0.95
    ).withColumnsRenamed({"observed": "requests", "quantile": "p95_seconds"})


def scraped_risk_level_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum predictions per risk level, adjusting for counter resets caused by restarts."""
    value_before_reset = when(col("restarted"), col("previous_value"))
    totals = (
        counters.with_increases(
            _read_metric_samples(spark, data_dir, counters.PREDICTIONS_METRIC)
        )
        .groupBy(*counters.SERIES_KEYS)
        .agg(
            max_by("counter_value", "at").alias("last_value"),
            count_if("restarted").alias("restarts"),
            zero_if_null(F.sum(value_before_reset)).alias("lost"),
        )
        .groupBy(col("series_label").alias("risk_level"))
        .agg(
            F.sum("last_value").alias("current_value"),
            F.sum("restarts").alias("restarts"),
            F.sum(col("last_value") + col("lost")).alias("predictions"),
        )
    )
    return counters.with_level_share(materialize(totals))


def scraped_score_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative and per-band risk score rates over a 5-minute sliding window."""
    rate = per_second("increase", HISTOGRAM_WINDOW)
    bucket_window = Window.partitionBy("window_end").orderBy(
        counters.bucket_upper_bound(), "series_label"
    )
    return _load_bucket_increases(
        spark, data_dir, counters.SCORE_BUCKETS_METRIC
    ).select(
        "window_end",
        "series_label",
        rate.alias("cumulative_rate"),
        (rate - lag(rate, default=0.0).over(bucket_window)).alias("band_rate"),
    )


def scoring_outcome_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scoring calls per day: successes by risk level and action, errors by HTTP status."""
    succeeded = col("http_status").eqNullSafe(calls.HTTP_OK)
    group_keys = ["call_day", "succeeded", "http_status", "risk_level", "action"]
    return (
        read_table(spark, data_dir, "service_calls")
        .filter(col("route") == calls.SCORING_ROUTE)
        .withColumn("risk_score", calls.logged_risk_score())
        .withColumns(
            {"call_day": col("called_at").cast("date"), "succeeded": succeeded}
        )
        .withColumns(risk.decision_columns())
        .groupBy(*group_keys)
        .agg(count_distinct("call_id").alias("calls"))
    )


def risk_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged risk scores in the monitoring buckets, cumulatively and per band."""
    return (
        read_table(spark, data_dir, "service_calls")
        .filter(calls.was_scored())
        .select("call_id", calls.logged_risk_score().alias("score"))
        .distinct()
        .agg(*buckets.bucket_counts(col("score"), buckets.RISK_BOUNDS))
        .select(buckets.explode_buckets(buckets.RISK_BOUNDS))
    )


def _load_scoring_latencies(
    spark: SparkSession, data_dir: str, step: int, *columns: str
) -> DataFrame:
    """Return deduplicated scoring calls that have a recorded latency.

    ``start`` is the start of the call's tumbling window of ``step`` microseconds.
    """
    window_start = floor_to(to_micros("called_at"), step)
    return (
        read_table(spark, data_dir, "service_calls")
        .filter((col("route") == calls.SCORING_ROUTE) & calls.has_latency())
        .select("call_id", window_start.alias("start"), "latency_ms", *columns)
        .distinct()
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 scoring latency per instance and hour."""
    estimates = approximate_quantiles(
        _load_scoring_latencies(spark, data_dir, HOUR, "instance_id"),
        ["instance_id", "start"],
        "latency_ms",
        {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99},
        rank_error=0.0002,
    )
    return estimates.withColumn("start", from_micros(col("start"))).withColumnsRenamed(
        {"start": "hour_start", "row_count": "calls"}
    )


def latency_breach_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive 5-minute windows in which scoring breached its latency SLO."""
    step = 5 * MINUTE
    latencies = materialize(_load_scoring_latencies(spark, data_dir, step))
    breached_windows = materialize(
        latencies.groupBy("start")
        .agg(
            count("*").alias("calls"),
            count_if(col("latency_ms") >= LATENCY_TARGET_MS).alias("slow_calls"),
        )
        .filter(col("slow_calls") * CALLS_PER_SLOW_CALL > col("calls"))
    )
    # Gaps and islands: consecutive windows share start - position * step, which keys the period.
    windows = with_row_number(breached_windows, ["start"]).withColumn(
        "period", col("start") - col("position") * step
    )
    periods = windows.groupBy("period").agg(
        from_micros(F.min("start")).alias("period_start"),
        from_micros(F.max("start") + step).alias("period_end"),
        F.sum("calls").alias("calls"),
        F.sum("slow_calls").alias("slow_calls"),
    )
    period_latencies = Lookup(windows.select("start", "period"), "start").join(
        latencies, "inner"
    )
    percentiles = exact_quantiles(
        period_latencies, ["period"], "latency_ms", {"p95_ms": 0.95}
    )
    return periods.join(percentiles, "period").drop("period")
