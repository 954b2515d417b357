"""Rates and totals from scraped counters, which reset to 0 whenever an instance restarts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    max_by,
    sequence,
    sort_array,
    try_divide,
    when,
)

from tillwatch.functions.buckets import INF_BUCKET_LABEL, bucket, bucket_quantile
from tillwatch.functions.numbers import is_finite, zero_if_null
from tillwatch.functions.text_values import parse_decimal
from tillwatch.functions.times import MINUTE, SECOND, ceil_to, from_micros, to_micros
from tillwatch.operators.slices import Slices

# The metrics that the scoring service exposes.
REQUESTS_METRIC = "http_requests_total"
PREDICTIONS_METRIC = "fraud_predictions_total"
LATENCY_BUCKETS_METRIC = "http_request_duration_seconds_bucket"
SCORE_BUCKETS_METRIC = "risk_score_distribution_bucket"

SERIES_KEYS = ("instance_id", "metric_name", "series_label")

# Dashboard refresh interval and the lookback windows of its panels.
CHART_STEP = 5 * SECOND
THROUGHPUT_WINDOW = MINUTE
HISTOGRAM_WINDOW = 5 * MINUTE
DASHBOARD_WINDOW = 15 * MINUTE

# Below this many instances, an IN filter is pushed down to the scan; otherwise only a join is used.
_MAX_NAMED_INSTANCES = 1_000


def readings(samples: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Select the finite samples of ``metrics``, with the scrape time in microseconds as ``at``."""
    predicate = col("metric_name").isin(*metrics) & is_finite("counter_value")
    scrape_micros = to_micros("scraped_at").alias("at")
    return samples.filter(predicate).select(
        *SERIES_KEYS, scrape_micros, "counter_value"
    )


def with_increases(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Deduplicate readings and add the series' previous reading and the ``increase`` since it.

    A decrease is a counter reset: ``restarted`` is set and the full value counts as the increase.
    The first reading of a series has no increase, because its count accrued over an unknown period.
    """
    value = col("counter_value")
    prev_value = col("previous_value")
    is_reset = coalesce(value < prev_value, lit(False))
    increase = when(is_reset, value).otherwise(zero_if_null(value - prev_value))
    return (
        Slices(df if like is None else like, SERIES_KEYS, ["at"])
        .scan(
            df,
            previous={"previous_value": value, "previous_at": col("at")},
            repeats=True,
        )
        .withColumns({"restarted": is_reset, "increase": increase})
    )


def sliding_increases(df: DataFrame, window_size: int) -> DataFrame:
    """Compute ``increase`` and ``instances`` per label and ``window_end`` over sliding windows.

    Readings are pre-aggregated per step, then exploded into the windows that contain them. Each
    instance is counted at its first reading in a window, which avoids shuffling sets of instances.
    """
    step = ceil_to(col("at"), CHART_STEP)
    count_from = greatest(step, ceil_to(col("previous_at"), CHART_STEP) + window_size)
    window_ends = sequence(
        "step", col("step") + (window_size - CHART_STEP), lit(CHART_STEP)
    )
    is_first_in_window = col("end") >= col("first_from")
    return (
        with_increases(df)
        .groupBy("series_label", step.alias("step"), count_from.alias("first_from"))
        .agg(F.sum("increase").alias("increase"), F.count("*").alias("readings"))
        .withColumn("end", explode(window_ends))
        .groupBy(from_micros(col("end")).alias("window_end"), "series_label")
        .agg(
            F.sum("increase").alias("increase"),
            F.sum(when(is_first_in_window, col("readings"))).alias("instances"),
        )
    )


def bucket_upper_bound() -> Column:
    """Parse a histogram bucket's upper bound from ``series_label``; null if it is not a bound."""
    label = col("series_label")
    return when(label == INF_BUCKET_LABEL, float("inf")).otherwise(parse_decimal(label))


def histogram_quantiles(
    increases: DataFrame, keys: Sequence[str], quantile: float
) -> DataFrame:
    """Compute the ``observed`` count and ``quantile`` per group from histogram bucket increases."""
    bound, count = col("bound"), col("increase")
    return (
        increases.groupBy(*keys, bucket_upper_bound().alias("bound"))
        .agg(F.sum("increase").alias("increase"))
        .groupBy(*keys)
        .agg(
            # One element per bucket bound, regardless of the number of instances and samples.
            sort_array(
                collect_list(when(is_finite(bound), bucket(bound, count)))
            ).alias("b"),
            zero_if_null(F.sum(when(~is_finite(bound), count))).alias("observed"),
        )
        .withColumn("quantile", bucket_quantile(col("b"), col("observed"), quantile))
        .drop("b")
    )


def increases_since(
    recent_df: DataFrame, older_df: DataFrame, start: Column
) -> DataFrame:
    """Sum the ``increase`` in ``recent_df`` after ``start`` (microseconds) per metric and label.

    ``older_df`` is searched, with unbounded lookback, only for series that have no recent reading
    at or before ``start``. If there are no such series, it is not scanned at all.
    """
    first_seen_df = recent_df.groupBy(*SERIES_KEYS).agg(F.min("at").alias("first_at"))
    lookback_keys = first_seen_df.filter(col("first_at") > start).select(*SERIES_KEYS)
    instances = (
        lookback_keys.select("instance_id")
        .distinct()
        .limit(_MAX_NAMED_INSTANCES)
        .collect()
    )
    if len(instances) < _MAX_NAMED_INSTANCES:
        older_df = older_df.filter(
            col("instance_id").isin([row.instance_id for row in instances])
        )
    prior_readings = (
        older_df.groupBy(*SERIES_KEYS)
        .agg(
            F.max("at").alias("at"),
            max_by("counter_value", "at").alias("counter_value"),
        )
        .join(lookback_keys, list(SERIES_KEYS), "left_semi")
    )
    return (
        with_increases(recent_df.unionByName(prior_readings), like=recent_df)
        .filter(col("at") > start)
        .groupBy("metric_name", "series_label")
        .agg(F.sum("increase").alias("increase"))
    )


def with_level_share(totals: DataFrame) -> DataFrame:
    """Add each risk level's share of all ``predictions``. ``totals`` is read twice."""
    grand_total = totals.agg(F.sum("predictions")).scalar()
    return totals.withColumn("level_share", try_divide("predictions", grand_total))
