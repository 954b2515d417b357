"""Prometheus-style cumulative histograms."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    get,
    inline,
    lit,
    struct,
    transform,
    try_divide,
    when,
)

# The label of the bucket that counts every observation.
INF_BUCKET_LABEL = "+Inf"

# Inclusive bucket upper bounds for risk scores and for latencies in milliseconds.
RISK_BOUNDS = (0, 10, 20, 30, 40, 50, 60, 70, 80, 90, 100)
LATENCY_BOUNDS_MS = (25, 50, 100, 250, 500, 1000)


def bucket_counts(value: Column, bounds: Sequence[int]) -> list[Column]:
    """Build aggregates for cumulative counts (``up_to_<bound>``) and non-nulls (``observed``)."""
    counts = [count_if(value <= bound).alias(f"up_to_{bound}") for bound in bounds]
    return [*counts, F.count(value).alias("observed")]


def explode_buckets(bounds: Sequence[int]) -> Column:
    """Explode :func:`bucket_counts` into one row per bucket with cumulative and per-band counts."""
    labels = [*map(str, bounds), INF_BUCKET_LABEL]
    counts = [*(col(f"up_to_{bound}") for bound in bounds), col("observed")]
    buckets = [
        struct(
            lit(label).alias("upper_bound"),
            count.alias("cumulative_count"),
            (count - previous_count).alias("band_count"),
        )
        for label, count, previous_count in zip(labels, counts, [lit(0), *counts])
    ]
    return inline(array(*buckets))


def bucket(bound: Column, count: Column) -> Column:
    """Build one bucket struct for the array passed to :func:`bucket_quantile`."""
    return struct(
        bound.cast("double").alias("bound"), count.cast("double").alias("count")
    )


def build_bucket_array(bounds: Sequence[int]) -> Column:
    """Build the array for :func:`bucket_quantile` from the :func:`bucket_counts` columns."""
    return array(*(bucket(lit(bound), col(f"up_to_{bound}")) for bound in bounds))


def bucket_quantile(buckets: Column, total_count: Column, quantile: float) -> Column:
    """Estimate a quantile from ascending finite buckets using linear interpolation.

    The estimate is capped at the last bound, and is null if there are no observations.
    """
    rank = quantile * total_count
    position = array_position(
        transform(buckets, lambda b: b["count"] >= rank), True
    ).cast("int")
    upper = get(buckets, position - 1)
    lower = coalesce(get(buckets, position - 2), bucket(lit(0), lit(0)))
    fraction = try_divide(rank - lower["count"], upper["count"] - lower["count"])
    interpolated = lower["bound"] + (upper["bound"] - lower["bound"]) * fraction
    estimate = when(position > 0, interpolated).otherwise(array_max(buckets["bound"]))
    return when(total_count != 0, estimate)
