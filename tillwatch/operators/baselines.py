"""Per-cashier weight variance baselines and the z-scores of sales against them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    first,
    min_by,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from tillwatch.functions.numbers import finite_or_null, is_finite, zero_if_null
from tillwatch.functions.times import to_epoch_day, to_micros
from tillwatch.operators.lookups import Lookup
from tillwatch.operators.timelines import Event, compute_running_totals
from tillwatch.operators.trailing_hour import has_window_keys

MEAN = "cashier_mean_weight_var"
DEVIATION = "cashier_std_weight_var"

# The only columns needed to compute a baseline.
BASELINE_INPUTS = ("transaction_id", "cashier_id", "weight_variance")


def weight_aggregates() -> dict[str, Column]:
    """Return the per-cashier aggregate expressions required by :func:`finalize_baselines`."""
    weight = finite_or_null("weight_variance")
    return {
        "weight_count": F.count(weight),
        MEAN: avg(weight),
        DEVIATION: stddev_samp(weight),
        "_lightest": F.min(weight),
        "_heaviest": F.max(weight),
    }


def finalize_baselines(aggregated_df: DataFrame) -> DataFrame:
    """Set the exact mean and a standard deviation of 0 for constant weights (a stuck scale).

    This prevents floating-point error from being treated as real variation.
    """
    is_constant = (col("_lightest") == col("_heaviest")) & (col("weight_count") > 1)
    return aggregated_df.withColumns(
        {
            MEAN: when(is_constant, col("_lightest")).otherwise(col(MEAN)),
            DEVIATION: when(is_constant, 0.0).otherwise(col(DEVIATION)),
        }
    ).drop("_lightest", "_heaviest")


def cashier_baselines(sales: DataFrame) -> DataFrame:
    """Compute the count, mean and sample standard deviation of finite weights per cashier.

    ``sales`` must already be deduplicated.
    """
    agg_exprs = [expr.alias(name) for name, expr in weight_aggregates().items()]
    valid_df = sales.filter(col("cashier_id").isNotNull())
    return finalize_baselines(valid_df.groupBy("cashier_id").agg(*agg_exprs))


def compute_history_baselines(history: DataFrame) -> DataFrame:
    """Compute cashier baselines from a history that may contain duplicate rows."""
    return cashier_baselines(history.select(*BASELINE_INPUTS).distinct())


def compute_daily_moments(sales: DataFrame) -> DataFrame:
    """Compute partial baseline aggregates per cashier and ``day`` from deduplicated ``sales``."""
    agg_exprs = [expr.alias(name) for name, expr in weight_aggregates().items()]
    valid_df = sales.filter(col("cashier_id").isNotNull())
    return valid_df.groupBy("cashier_id", to_epoch_day("txn_ts").alias("day")).agg(
        *agg_exprs
    )


def baselines_from_moments(moments: DataFrame) -> DataFrame:
    """Merge :func:`compute_daily_moments` output, combining within-day and between-day variance."""
    count = col("weight_count")
    window = Window.partitionBy("cashier_id")
    mean = try_divide(F.sum(count * col(MEAN)).over(window), F.sum(count).over(window))
    sum_squares = (
        zero_if_null((count - 1) * col(DEVIATION) ** 2) + count * col("_shift") ** 2
    )
    merged_df = (
        moments.withColumns({"_mean": mean, "_shift": col(MEAN) - mean})
        .groupBy("cashier_id")
        .agg(
            F.sum(count).alias("weight_count"),
            first("_mean").alias(MEAN),
            sqrt(try_divide(F.sum(sum_squares), F.sum(count) - 1)).alias(DEVIATION),
            F.min("_lightest").alias("_lightest"),
            F.max("_heaviest").alias("_heaviest"),
        )
    )
    return finalize_baselines(merged_df)


def zscore(residual: Column, stddev: Column) -> Column:
    """Divide ``residual`` by ``stddev``, treating a stddev of 0 as 1. Missing inputs return 0."""
    return zero_if_null(
        finite_or_null(residual / when(stddev == 0, 1.0).otherwise(stddev))
    )


def weight_zscore() -> Column:
    """Return a sale's weight variance z-score. Requires the cashier's baseline columns."""
    residual = when(col("cashier_id").isNotNull(), col("weight_variance") - col(MEAN))
    return zscore(residual, col(DEVIATION))


def compute_point_in_time_zscores(history: DataFrame) -> DataFrame:
    """Compute each sale's z-score against its cashier's strictly earlier sales.

    Sales without a cashier or timestamp are excluded. Mean and variance come from running sums of
    the weights and their squares. Weights are shifted by the cashier's first weight, which avoids
    catastrophic cancellation and makes the variance of constant weights exactly 0.
    """
    valid_df = history.filter(has_window_keys()).select(*BASELINE_INPUTS, "txn_ts")
    first_weights = (
        valid_df.filter(is_finite("weight_variance"))
        .groupBy("cashier_id")
        .agg(min_by("weight_variance", "txn_ts").alias("first_weight"))
    )
    shifted_df = (
        Lookup(first_weights, "cashier_id")
        .join(valid_df)
        .withColumn("weight", finite_or_null("weight_variance") - col("first_weight"))
        .drop("weight_variance", "first_weight")
    )
    weight = col("weight")
    txn_micros = to_micros("txn_ts")
    totals = compute_running_totals(
        shifted_df,
        "transaction_id",
        [Event(txn_micros, reads=True), Event(txn_micros, sign=1)],
        {
            "prior_count": weight.isNotNull().cast("int"),
            "sum": weight,
            "squares": weight * weight,
        },
        like=valid_df,
        repeats=True,
    )
    count = col("prior_count")
    mean = try_divide("sum", count)
    variance = try_divide(col("squares") - col("sum") * mean, count - 1)
    return totals.select(
        "transaction_id",
        "prior_count",
        zscore(weight - mean, sqrt(variance)).alias("weight_variance_zscore"),
    )
