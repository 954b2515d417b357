"""Point-in-time trailing-hour features per cashier, over the sales visible to live scoring.

All functions expect arrivals deduplicated by transaction and read them more than once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest

from tillwatch.functions.numbers import zero_if_null
from tillwatch.functions.times import HOUR, to_micros
from tillwatch.operators.slices import Slices
from tillwatch.operators.timelines import (
    AT,
    READS,
    TURN,
    Event,
    compute_running_totals,
    explode_events,
)
from tillwatch.operators.trailing_hour import (
    ROLLING_COLUMNS,
    as_rolling_columns,
    has_window_keys,
    rolling_amounts,
)
from tillwatch.operators.two_orders import compute_dominance_sums
from tillwatch.scratch import materialize


def _aggregate_trailing_hour(
    arrivals: DataFrame, window_end: Column | None = None
) -> DataFrame:
    """Compute rolling features over each arrival and all earlier arrivals.

    The window ends at ``window_end``, which defaults to the row's own transaction time.
    """
    amounts = rolling_amounts()
    txn_micros = to_micros("txn_ts")
    events = [
        Event(txn_micros + HOUR, sign=-1),
        Event(txn_micros, sign=1, reads=window_end is None),
    ]
    if window_end is not None:
        events.append(Event(window_end, reads=True))
    totals = compute_dominance_sums(
        explode_events(
            arrivals, events, amounts, ["cashier_id", "_arrived", "arrival_id"]
        ),
        "cashier_id",
        first=[AT, TURN, "_arrived", "arrival_id"],
        second=["_arrived", "arrival_id", TURN],
        amounts=list(amounts),
    )
    return as_rolling_columns(totals.filter(READS).drop(AT, TURN, READS, "_arrived"))


def _filter_timed_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.filter(has_window_keys()).withColumn(
        "_arrived", to_micros("arrived_at")
    )


def with_online_rolling_features(arrivals: DataFrame) -> DataFrame:
    """Add rolling features to each arrival, computed over that arrival and earlier ones."""
    rolling_df = _aggregate_trailing_hour(_filter_timed_arrivals(arrivals))
    return rolling_df.unionByName(
        arrivals.filter(~has_window_keys()), allowMissingColumns=True
    )


def get_rolling_features_at_request(
    requests: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Return each request's rolling features over its cashier's sales known at ``received_at``."""
    txn_micros = to_micros("txn_ts")
    sale_intervals = arrivals.filter(has_window_keys()).select(
        "cashier_id",
        "void_count",
        "no_sale_count",
        col("arrival_id").alias("row_id"),
        greatest(txn_micros, to_micros("arrived_at")).alias("known_from"),
        (txn_micros + HOUR).alias("expires"),
    )
    request_times = requests.select(
        "cashier_id",
        col("request_id").alias("row_id"),
        to_micros("received_at").alias("asked"),
    )
    has_valid_interval = col("known_from") < col("expires")
    events = [
        Event(col("expires"), sign=-1, where=has_valid_interval),
        Event(col("known_from"), sign=1, where=has_valid_interval),
        Event(col("asked"), reads=True, where=col("asked").isNotNull()),
    ]
    combined_df = sale_intervals.unionByName(request_times, allowMissingColumns=True)
    totals = compute_running_totals(combined_df, "row_id", events, rolling_amounts())
    return as_rolling_columns(totals).select(
        col("row_id").alias("request_id"), *ROLLING_COLUMNS
    )


def with_latest_rolling_features(arrivals: DataFrame) -> DataFrame:
    """Add the cashier's rolling features as of each arrival, dropping rows without window keys.

    The one-hour window ends at ``as_of_ts``, the cashier's latest transaction time seen so far.
    """
    valid_df = _filter_timed_arrivals(arrivals)
    slices = Slices(valid_df, ["cashier_id"], ["_arrived", "arrival_id"])
    as_of_df = materialize(slices.scan(valid_df, highest={"as_of_ts": col("txn_ts")}))
    rolling_df = _aggregate_trailing_hour(as_of_df, to_micros("as_of_ts"))
    return rolling_df.withColumns(
        {name: zero_if_null(name) for name in ROLLING_COLUMNS}
    )
