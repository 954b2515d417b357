"""Jobs that incrementally refresh stored features from the live feed.

Each job bootstraps its state from the history on its first run in an output directory, and again
whenever the history is replaced. Tables are partitioned by day, and only changed partitions are
rewritten. Applied arrivals are tracked, so the feed can be batched or replayed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, bool_or, col, explode, expr, lit, struct, when

from tillwatch.functions.times import HOUR, to_epoch_day, floor_to, to_micros
from tillwatch.operators.arrivals import (
    ARRIVAL_ORDER,
    upsert_arrivals,
    with_null_arrival_columns,
    get_pending_arrivals,
    without_copies,
)
from tillwatch.operators.baselines import (
    BASELINE_INPUTS,
    baselines_from_moments,
    compute_daily_moments,
)
from tillwatch.operators.lookups import KeySet, Lookup
from tillwatch.operators.trailing_hour import (
    ROLLING_SOURCE_COLUMNS,
    ROLLING_COUNTS,
    with_trailing_hour,
)
from tillwatch.plans.inputs import get_history_version
from tillwatch.scratch import materialize
from tillwatch.sources.catalog import read_table
from tillwatch.sources.partitioned import PartitionedTable
from tillwatch.sources.tables import Outputs

__all__ = ["refresh_cashier_baselines", "refresh_rolling_features"]


def _load_pending_arrivals(
    table: PartitionedTable,
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    derive: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the arrivals not yet applied to ``table``.

    A missing or stale table is first rebuilt by running ``derive`` on the history, merged with
    any previously applied arrivals.
    """
    history_version = get_history_version(spark, data_dir)
    history = with_null_arrival_columns(
        read_table(spark, data_dir, "till_transactions").select(*columns)
    )
    feed = read_table(spark, data_dir, "live_transactions").select(*history.columns)
    if table.origin() != history_version:
        if table.exists():
            applied_arrivals = (
                table.read()
                .filter(col("arrival_id").isNotNull())
                .select(*history.columns)
            )
            history = materialize(upsert_arrivals(history, applied_arrivals))
        table.replace(derive(history), origin=history_version)
    return materialize(get_pending_arrivals(feed, table.read()))


def refresh_cashier_baselines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update ``cashier_baselines`` for cashiers whose transactions changed in the live feed.

    Baselines are aggregated from moments per cashier and day. Moments for a changed day are
    recomputed from its transactions, because subtracting a retracted value loses precision.
    Cashiers with no remaining transactions are removed.
    """
    outputs = Outputs(spark, out_dir)
    history_version = get_history_version(spark, data_dir)
    transactions = outputs.partitioned("baseline_state/sales", to_epoch_day("txn_ts"))
    moments = outputs.partitioned("baseline_state/moments", col("day"))
    known_cashiers = outputs.snapshot("baseline_state/known")
    baselines = outputs.snapshot("cashier_baselines")

    pending = _load_pending_arrivals(
        transactions, spark, data_dir, [*BASELINE_INPUTS, "txn_ts"], without_copies
    )
    transactions.upsert(pending, "transaction_id")
    if moments.origin() != str(transactions.version):
        changed_days = transactions.parts_changed_since(moments.origin())
        moments.replace(
            compute_daily_moments(transactions.read(changed_days)),
            changed_days,
            origin=str(transactions.version),
        )
    if known_cashiers.origin() != history_version:
        cashiers = (
            read_table(spark, data_dir, "till_transactions")
            .select("cashier_id")
            .distinct()
        )
        known_cashiers.replace(
            cashiers.withColumn("is_new", lit(False)), origin=history_version
        )
    refreshed = baselines.replace(
        baselines_from_moments(moments.read()), origin=history_version
    )
    return refreshed.join(known_cashiers.read(), "cashier_id", "left").fillna(
        {"is_new": True}
    )


def with_hour_key(transactions: DataFrame, hour_offset: Column | int = 0) -> DataFrame:
    """Add ``hour_key``, a join key of the hourly bucket (shifted by ``hour_offset``) and cashier."""
    hour = floor_to(to_micros("txn_ts"), HOUR) + hour_offset * lit(HOUR)
    return transactions.withColumn("hour_key", struct(hour.alias("hour"), "cashier_id"))


def get_affected_hours(changed_rows: DataFrame) -> Lookup:
    """Return the hourly buckets needed to recompute rolling features affected by ``changed_rows``.

    A transaction affects its own hour and the next, which are marked ``stale``. The preceding
    hour is also included, as lookback for recomputing the first stale hour.
    """
    exploded = changed_rows.withColumn("later", explode(lit([-1, 0, 1])))
    hour_groups = with_hour_key(exploded, col("later")).groupBy("hour_key")
    return Lookup(
        hour_groups.agg(bool_or(col("later") >= 0).alias("stale")), "hour_key"
    )


def refresh_rolling_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the ``rolling_features`` rows affected by new, late and corrected transactions.

    Returns new transactions and those whose counts changed, even if they were not in the feed.
    """
    table = Outputs(spark, out_dir).partitioned(
        "rolling_features", to_epoch_day("txn_ts")
    )
    arrivals = _load_pending_arrivals(
        table, spark, data_dir, ROLLING_SOURCE_COLUMNS, with_trailing_hour
    )
    stored = table.read()
    superseded = (
        KeySet(arrivals, "transaction_id").matching(stored).select(*arrivals.columns)
    )
    changed_rows = materialize(superseded.union(arrivals))
    affected_hours = get_affected_hours(changed_rows)
    # Affected hours lie within two hours of a changed row, so prune all other day partitions.
    time_bounds = explode(
        array(*(expr(f"txn_ts + INTERVAL {n} HOURS") for n in (-2, 2)))
    )
    candidate_rows = table.read(
        table.parts_of(changed_rows.select(time_bounds.alias("txn_ts")))
    )

    affected_rows = affected_hours.join(with_hour_key(candidate_rows), "left_semi")
    existing = materialize(affected_rows.select(*arrivals.columns, *ROLLING_COUNTS))
    merged = materialize(upsert_arrivals(existing.select(*arrivals.columns), arrivals))
    recomputed = affected_hours.join(
        with_hour_key(with_trailing_hour(merged)), "inner"
    ).filter("stale")

    counts = struct(*ROLLING_COUNTS)
    arrival_key = struct(*ARRIVAL_ORDER)
    old_values = existing.select(
        "transaction_id", counts.alias("old_counts"), arrival_key.alias("old_arrival")
    )
    old_counts = col("old_counts")
    change_kind = when(old_counts.isNull(), "new").when(old_counts != counts, "changed")
    is_new_or_changed = col("change_kind").isNotNull()
    updates = materialize(
        recomputed.join(old_values, "transaction_id", "left")
        .withColumn("change_kind", change_kind)
        .filter(is_new_or_changed | (col("old_arrival") != arrival_key))
        .select(*stored.columns, "change_kind")
    )
    table.upsert(updates.drop("change_kind"), "transaction_id")
    return updates.filter(is_new_or_changed).select(
        "transaction_id", "change_kind", *ROLLING_COUNTS
    )
