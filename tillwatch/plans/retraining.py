"""A resumable four-stage pipeline that retrains on the sales history and scores live sales."""

import logging
from dataclasses import dataclass
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwatch.errors import JobError
from tillwatch.functions.times import HOUR, to_micros
from tillwatch.models.boosting import BoostingSettings
from tillwatch.models.forest import ForestSettings
from tillwatch.models.ledger import record_runs
from tillwatch.models.registry import PRODUCTION, STAGING, Registry
from tillwatch.operators import splits
from tillwatch.operators.baselines import cashier_baselines
from tillwatch.operators.features import enrich, select_feature_columns, is_labelled
from tillwatch.operators.integrity import compute_run_metrics
from tillwatch.operators.lookups import Lookup
from tillwatch.operators.trailing_hour import with_trailing_hour
from tillwatch.plans.training import fit_and_register, store_holdout_scores
from tillwatch.schemas import FEATURE_SCHEMA, TRANSACTION_SCHEMA
from tillwatch.session import concurrently
from tillwatch.sources.catalog import Source, read_table
from tillwatch.sources.folders import Folder
from tillwatch.sources.tables import Outputs
from tillwatch.streaming.runner import TriggerConfig, append_to_table, stream_source

__all__ = ["retrain_and_score_live"]

log = logging.getLogger(__name__)

# Stages in execution order, mapped to the output tables that mark them as complete. Scoring has
# none: it always runs and resumes from its streaming checkpoint.
STAGE_TABLES = {
    "split": ("history", "live"),
    "features": ("cashier_baselines", "features", "live_features"),
    "train": ("training_runs", "run_ledger"),
    "score": (),
}


@dataclass(frozen=True)
class _RetrainingPipeline:
    """Pipeline with one method per stage. Each reads upstream tables and returns its main output."""

    spark: SparkSession
    data_dir: str
    out: Outputs
    boosting: BoostingSettings
    forest: ForestSettings

    def split(self) -> DataFrame:
        sales = read_table(self.spark, self.data_dir, "till_transactions")
        is_live = splits.is_live(sales, repeats=True)
        return concurrently(
            self.spark,
            lambda: self.out.snapshot("history").replace(
                sales.filter(~is_live).distinct()
            ),
            lambda: self.out.snapshot("live").replace(sales.filter(is_live).distinct()),
        )[0]

    def features(self) -> DataFrame:
        history, live = (
            self.out.snapshot(name).read(TRANSACTION_SCHEMA)
            for name in ("history", "live")
        )

        def write_baselines() -> Lookup:
            stored_baselines = self.out.snapshot("cashier_baselines").replace(
                cashier_baselines(history)
            )
            return Lookup(stored_baselines, "cashier_id")

        def compute_live_rolling_features() -> DataFrame:
            # Live sales follow all historical sales, so their windows only need the last hour of history.
            txn_micros = to_micros("txn_ts")
            last_hour = history.filter(
                txn_micros > lit(live.agg(F.min(txn_micros) - HOUR).first()[0])
            )
            sales = live.withColumn("is_live", lit(True)).unionByName(last_hour, True)
            return with_trailing_hour(sales).filter("is_live")

        def write_features(name: str, rolling_features: DataFrame) -> DataFrame:
            return self.out.snapshot(name).replace(
                select_feature_columns(enrich(rolling_features, baselines))
            )

        baselines, history_rolling, live_rolling = concurrently(
            self.spark,
            write_baselines,
            lambda: with_trailing_hour(history),
            compute_live_rolling_features,
        )
        return concurrently(
            self.spark,
            lambda: write_features("features", history_rolling),
            lambda: write_features("live_features", live_rolling),
        )[0]

    def train(self) -> DataFrame:
        """Fit the models on the history and evaluate them on the held-out labelled live sales."""
        training, held_out = (
            self.out.snapshot(name).read(FEATURE_SCHEMA).filter(is_labelled())
            for name in ("features", "live_features")
        )
        registry = Registry(self.spark, self.out.root)
        models = fit_and_register(registry, training, self.boosting, self.forest)
        metrics = compute_run_metrics(store_holdout_scores(self.out, models, held_out))
        run = registry.runs().filter(col("run_id") == models.run_id)
        return record_runs(self.out, run, metrics)

    def score(self) -> DataFrame:
        live_table = self.out.snapshot("live_features")
        live_stream = stream_source(
            self.spark, Source(live_table.location(), FEATURE_SCHEMA), TriggerConfig()
        )
        models = Registry(self.spark, self.out.root).in_stage(STAGING, PRODUCTION)
        decisions = models.decide(live_stream).select(
            "transaction_id",
            "is_fraud",
            "fraud_prob",
            "anomaly_score",
            "risk_score",
            "risk_level",
        )
        table_name = f"live_scores/run_{models.run_id}_features_{live_table.version()}"
        return append_to_table(decisions, self.out, table_name, TriggerConfig())


def retrain_and_score_live(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    stage: str | None = None,
    boosting: BoostingSettings = BoostingSettings(),
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Split by time, build features, train both models on the history, then score the live sales.

    Resumes from the first incomplete stage in the output folder, or runs only the given
    ``stage``: split, features, train or score. Returns the main table of the last stage run. To
    retrain on newer data, use a new output folder.
    """
    if stage is not None and stage not in STAGE_TABLES:
        raise JobError(
            f"Unknown stage {stage!r}; the stages are {', '.join(STAGE_TABLES)}"
        )
    out = Outputs(spark, out_dir)

    def is_stage_complete(stage_name: str) -> bool:
        tables = STAGE_TABLES[stage_name]
        return bool(tables) and all(
            Folder(spark, out.path(table)).has_data() for table in tables
        )

    pipeline = _RetrainingPipeline(spark, data_dir, out, boosting, forest)
    for stage_name in (
        [stage] if stage else list(dropwhile(is_stage_complete, STAGE_TABLES))
    ):
        log.info("Running stage %s", stage_name)
        result = getattr(pipeline, stage_name)()
    return result
