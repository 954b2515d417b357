"""Data drift between scoring requests and the training history."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    floor,
    greatest,
    lag,
    lead,
    lit,
    nanvl,
    try_divide,
    unix_date,
    when,
)

from tillwatch.functions.numbers import round_float, zero_if_null
from tillwatch.models.registry import PRODUCTION, RunModels
from tillwatch.operators.features import enrich, model_inputs
from tillwatch.operators.slices import Slices
from tillwatch.plans.inputs import (
    load_features_and_models,
    serving_baselines,
    load_valid_requests,
)
from tillwatch.schemas import MODEL_INPUTS
from tillwatch.scratch import materialize
from tillwatch.session import concurrently

__all__ = ["request_drift_report"]

_POINT = ["signal_name", "value"]

# At nine decimals, a band of width 0.001 has at most a million values, which one task can sort.
_BANDS_PER_UNIT = 1000


def _value_counts(features: DataFrame, models: RunModels, *keys: str) -> DataFrame:
    """Compute count ``n`` and sum ``total`` by ``keys``, signal and value (to nine decimals)."""
    score = models.risk_score(model_inputs()).alias("risk_score")
    signals = features.select(*keys, *model_inputs(), score)
    signals = signals.unpivot(
        list(keys), [*MODEL_INPUTS, "risk_score"], "signal_name", "exact"
    )
    exact = col("exact")
    rounded = when(F.abs(exact) < 1e6, round_float(exact, 9)).otherwise(
        F.round(exact, 9)
    )
    grouped = signals.groupBy(*keys, "signal_name", rounded.alias("value"))
    return materialize(grouped.agg(count("*").alias("n"), F.sum(exact).alias("total")))


def _rebin_counts(counts: DataFrame, asked: DataFrame) -> DataFrame:
    """Merge each count into the next request value in ``asked``, or the last value of its band.

    Returns one row per request value and at most one more per band, preserving cumulative sums.
    ``ties`` is the portion of ``n`` that matches the request value exactly.
    """
    value = col("value")
    n = col("n")
    running_count = col("so_far")
    request_points = asked.select(*_POINT).distinct()
    points = counts.select(*_POINT, "n").unionByName(
        request_points, allowMissingColumns=True
    )
    band = floor(nanvl(value, lit(math.inf)) * _BANDS_PER_UNIT)
    # A request point has a null count, so it sorts right after the count row with the same value.
    window = Window.partitionBy("signal_name", "band").orderBy(
        value, n.asc_nulls_last()
    )
    cumulative = points.withColumn("band", band).withColumns(
        {
            "asked": n.isNull(),
            "ends_band": lead("signal_name").over(window).isNull(),
            "ties": zero_if_null(
                when(lag(value).over(window) == value, lag(n).over(window))
            ),
            "so_far": zero_if_null(F.sum(n).over(window)),
        }
    )
    bin_count = (running_count - lag(running_count, default=0).over(window)).alias("n")
    return cumulative.filter("asked OR ends_band").select(
        *_POINT, bin_count, "ties", "asked"
    )


def _cumulative_shares(counts: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Add each group's empirical CDF as ``<prefix>_below`` (<) and ``<prefix>_through`` (<=)."""
    n = col("n")
    cumulative = Slices(counts, keys, ["value"]).scan(
        counts, running={"so_far": n}, totals={"size": n}
    )
    return cumulative.withColumns(
        {
            f"{prefix}_below": try_divide(col("so_far") - col("ties"), "size"),
            f"{prefix}_through": try_divide("so_far", "size"),
        }
    ).drop("so_far", "size", "ties")


def request_drift_report(
    spark: SparkSession, data_dir: str, *, registry_dir: str | None = None
) -> DataFrame:
    """Measure the daily drift of each model input and the risk score against the history.

    ``drift`` is the exact Kolmogorov-Smirnov statistic. The largest CDF difference occurs at or
    just below a request value, so the history's CDF is computed once and not replicated per day.
    """
    (history, models), baselines = concurrently(
        spark,
        lambda: load_features_and_models(spark, data_dir, registry_dir, PRODUCTION),
        lambda: serving_baselines(spark, data_dir, registry_dir),
    )
    requests = enrich(load_valid_requests(spark, data_dir), baselines)
    requests = requests.withColumn("day", unix_date(col("received_at").cast("date")))
    history_counts, request_counts = concurrently(
        spark,
        lambda: _value_counts(history, models),
        lambda: _value_counts(requests, models, "day"),
    )

    points = materialize(_rebin_counts(history_counts, request_counts))
    history_cdf = (
        _cumulative_shares(points, ["signal_name"], "history").filter("asked").drop("n")
    )

    mean = F.sum("total") / F.sum("n")
    cdf_diffs = (
        F.abs(col(f"request_{bound}") - col(f"history_{bound}"))
        for bound in ("below", "through")
    )
    return (
        _cumulative_shares(
            request_counts.withColumn("ties", col("n")),
            ["signal_name", "day"],
            "request",
        )
        .join(history_cdf, _POINT)
        .groupBy(date_from_unix_date("day").alias("request_day"), "signal_name")
        .agg(
            F.sum("n").alias("requests"),
            mean.alias("request_mean"),
            F.max(greatest(*cdf_diffs)).alias("drift"),
        )
        .join(
            history_counts.groupBy("signal_name").agg(mean.alias("history_mean")),
            "signal_name",
            "left",
        )
        .select(
            "request_day",
            "signal_name",
            "requests",
            "history_mean",
            "request_mean",
            "drift",
        )
    )
