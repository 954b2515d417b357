"""Batch reconciliation of live decisions against late-arriving data and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillwatch.functions.risk import HIGH_RISK_THRESHOLD, decision_columns
from tillwatch.functions.times import is_late
from tillwatch.models.registry import PRODUCTION
from tillwatch.operators.arrivals import upsert_arrivals, first_arrivals
from tillwatch.operators.features import enrich, model_inputs
from tillwatch.operators.live_hour import with_online_rolling_features
from tillwatch.operators.trailing_hour import ROLLING_SOURCE_COLUMNS, with_trailing_hour
from tillwatch.plans.inputs import load_baselines_and_models
from tillwatch.plans.refresh import get_affected_hours, with_hour_key
from tillwatch.scratch import materialize
from tillwatch.session import concurrently
from tillwatch.sources.catalog import read_table
from tillwatch.sources.tables import Outputs

__all__ = ["reconcile_live_alerts"]


def _compute_online_features(feed: DataFrame) -> DataFrame:
    on_time = feed.filter(~is_late("txn_ts", "arrived_at"))
    return with_online_rolling_features(materialize(first_arrivals(on_time)))


def _compute_offline_features(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Compute rolling features for live transactions after upserting the feed into the history.

    The history is filtered first, so only the hours around live transactions are shuffled.
    """
    affected_history = get_affected_hours(feed).join(
        with_hour_key(history.select(*ROLLING_SOURCE_COLUMNS)), "left_semi"
    )
    merged = materialize(upsert_arrivals(affected_history.drop("hour_key"), feed))
    return with_trailing_hour(merged).filter(col("arrival_id").isNotNull())


def reconcile_live_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    registry_dir: str | None = None,
) -> DataFrame:
    """Rescore live transactions on the latest data; raise missed alerts and withdraw outdated ones.

    Overwrites ``reconciled/decisions`` and appends new alert changes to ``reconciled/alerts``.
    Decisions written by the streaming job are not modified.
    """
    feed = read_table(spark, data_dir, "live_transactions")
    history = read_table(spark, data_dir, "till_transactions")
    (baselines, models), online_features, offline_features = concurrently(
        spark,
        lambda: load_baselines_and_models(spark, data_dir, registry_dir, PRODUCTION),
        lambda: _compute_online_features(feed),
        lambda: _compute_offline_features(feed, history),
    )

    def score_transactions(transactions: DataFrame, score_column: str) -> DataFrame:
        score = models.risk_score(model_inputs()).alias(score_column)
        return enrich(transactions, baselines).select("transaction_id", score)

    is_online_alert, is_final_alert = (
        col(name) > HIGH_RISK_THRESHOLD for name in ("online_score", "final_score")
    )
    status = (
        when(is_online_alert & is_final_alert, "confirmed")
        .when(is_final_alert, "raised")
        .when(is_online_alert, "withdrawn")
    )
    reconciled = (
        score_transactions(offline_features, "final_score")
        .join(
            score_transactions(online_features, "online_score"),
            "transaction_id",
            "left",
        )
        .withColumns(
            {
                "alert_status": status.otherwise("none"),
                **decision_columns("final_score"),
            }
        )
    )

    outputs = Outputs(spark, out_dir)
    decisions = outputs.snapshot("reconciled/decisions").replace(reconciled)
    alert_changes = decisions.filter(col("alert_status").isin("raised", "withdrawn"))
    outputs.appended("reconciled/alerts").append_new(
        alert_changes, ["transaction_id", "alert_status"]
    )
    return decisions.select(
        "transaction_id", "online_score", "final_score", "alert_status"
    )
