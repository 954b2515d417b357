"""Streaming jobs over the typed live feed, ``live_transactions``.

Their results do not depend on micro-batch boundaries.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwatch.models.registry import PRODUCTION
from tillwatch.operators.baselines import DEVIATION, MEAN
from tillwatch.operators.features import enrich
from tillwatch.operators.live_hour import with_online_rolling_features
from tillwatch.operators.trailing_hour import ROLLING_COLUMNS
from tillwatch.plans.inputs import load_baselines_and_models, serving_baselines
from tillwatch.sources.tables import Outputs
from tillwatch.streaming.admission import ArrivalRouter
from tillwatch.streaming.feature_store import FeatureStore
from tillwatch.streaming.runner import TriggerConfig, for_each_batch, stream_table

__all__ = [
    "stream_dedupe_transactions",
    "stream_enrich_transactions",
    "stream_rolling_features",
    "stream_cashier_feature_store",
    "stream_score_transactions",
]


def stream_dedupe_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Deduplicate live transactions and reject arrivals that are late or have no event time.

    Appends to ``dedupe/accepted`` and ``dedupe/set_aside``; returns every arrival's outcome.
    """
    router = ArrivalRouter(Outputs(spark, out_dir), "dedupe")
    router.run(stream_table(spark, data_dir, "live_transactions", pace), pace)
    accepted = router.accepted.read().withColumn("outcome", lit("accepted"))
    return accepted.unionByName(router.set_aside.read()).select(
        "arrival_id", "transaction_id", "outcome"
    )


def stream_enrich_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Add the cashier's baseline, z-score and void ratio to every arrival.

    Appends the full rows to ``enriched_transactions``; returns the ids and added columns.
    """
    arrivals = stream_table(spark, data_dir, "live_transactions", pace)
    enrich_batch = partial(enrich, baselines=serving_baselines(spark, data_dir))
    out = Outputs(spark, out_dir)
    table = out.appended("enriched_transactions")
    for_each_batch(
        arrivals, table.append, out, "enriched_transactions", pace, enrich_batch
    )
    return table.read().select(
        "arrival_id",
        "transaction_id",
        MEAN,
        DEVIATION,
        "weight_variance_zscore",
        "void_item_ratio",
    )


def stream_rolling_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Compute the cashier's rolling one-hour features as of each accepted arrival.

    Appends to ``rolling/features``; rows use only data received so far and are never updated.
    """
    out = Outputs(spark, out_dir)
    router = ArrivalRouter(out, "rolling")
    table = out.appended("rolling/features")

    def write_features(activity: DataFrame, batch_id: int) -> None:
        features = with_online_rolling_features(activity).filter("is_new")
        table.append(
            features.select("arrival_id", "transaction_id", *ROLLING_COLUMNS), batch_id
        )

    router.run(
        stream_table(spark, data_dir, "live_transactions", pace), pace, write_features
    )
    return table.read()


def stream_cashier_feature_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain and return each cashier's latest rolling one-hour features in ``feature_store``."""
    store = FeatureStore(Outputs(spark, out_dir))
    store.follow(stream_table(spark, data_dir, "live_transactions", pace), pace)
    return store.current()


def stream_score_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    registry_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score accepted arrivals using live rolling features and append to ``scoring/decisions``."""
    arrivals = stream_table(spark, data_dir, "live_transactions", pace)
    baselines, models = load_baselines_and_models(
        spark, data_dir, registry_dir, PRODUCTION
    )
    out = Outputs(spark, out_dir)
    router = ArrivalRouter(out, "scoring")
    table = out.appended("scoring/decisions")
    columns = ["arrival_id", "transaction_id", "risk_score", "risk_level", "action"]

    def score_batch(activity: DataFrame, batch_id: int) -> None:
        features = enrich(
            with_online_rolling_features(activity).filter("is_new"), baselines
        )
        table.append(models.decide(features).select(*columns), batch_id)

    router.run(arrivals, pace, score_batch)
    return table.read()
