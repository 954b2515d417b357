"""Release pipeline: merge raw data, train, compare with the serving run, and promote."""

import hashlib
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwatch.models.boosting import BoostingSettings
from tillwatch.models.forest import ForestSettings
from tillwatch.models.ledger import record_runs
from tillwatch.models.registry import PRODUCTION, STAGING, Registry, utc_now
from tillwatch.operators.evaluation import compute_average_precision
from tillwatch.operators.features import model_inputs
from tillwatch.operators.integrity import compute_run_metrics
from tillwatch.plans.consolidation import SOURCES, consolidate_sales_history
from tillwatch.plans.inputs import get_history_version, load_train_holdout_split
from tillwatch.plans.training import fit_and_register, store_holdout_scores
from tillwatch.scratch import materialize
from tillwatch.session import concurrently
from tillwatch.sources.catalog import find_table, require_table, get_table_version
from tillwatch.sources.tables import Outputs

__all__ = ["retrain_and_release_models"]


def _get_workspace(
    spark: SparkSession, data_dir: str, out: Outputs, *settings: object
) -> Outputs:
    """Return a workspace keyed by the source table versions and the settings.

    A rerun resumes in the same workspace, while new data gets a new one.
    """
    for name in SOURCES.values():
        require_table(spark, data_dir, name)
    state = [
        get_table_version(spark, data_dir, name) for name in SOURCES.values()
    ], settings
    digest = hashlib.sha256(repr(state).encode()).hexdigest()
    return Outputs(spark, out.path(f"releases/{digest[:16]}"))


def _get_release_plan(workspace: Outputs, registry: Registry) -> Row:
    """Load or create the release plan.

    ``started_at`` identifies the release's training run on a rerun, and ``serving_run_id`` is the
    run to compare it with.
    """
    table = workspace.snapshot("plan")
    if not table.exists():
        started_at = (
            lit(utc_now().isoformat()).cast("timestamp_ntz").alias("started_at")
        )
        serving_run_id = lit(registry.in_stage(PRODUCTION).run_id).alias(
            "serving_run_id"
        )
        table.replace(
            workspace.spark.range(1, numPartitions=1).select(started_at, serving_run_id)
        )
    return table.read().first()


def _find_run_by_start_time(registry: Registry, started_at: datetime) -> DataFrame:
    start_ts = lit(started_at.isoformat()).cast("timestamp_ntz")
    return registry.runs().filter(col("started_at") == start_ts)


def _preserve_previous_scores(spark: SparkSession, data_dir: str, out: Outputs) -> None:
    if (input_table := find_table(spark, data_dir, "holdout_scores")) is None:
        return
    scores = input_table.read(spark.read)
    if output_table := find_table(spark, out.root, "holdout_scores"):
        scored_runs = output_table.read(spark.read).select("run_id").distinct()
        scores = scores.join(scored_runs, "run_id", "left_anti")
    if (last_run_id := scores.agg(F.max("run_id")).first()[0]) is not None:
        out.appended("holdout_scores").append(scores, last_run_id)


def retrain_and_release_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    boosting: BoostingSettings = BoostingSettings(),
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Retrain on all merged source data, and promote the new run unless the serving one is better.

    The output folder becomes a registry with all earlier runs, the new one, its holdout scores and
    its ledger entry. The merged history is stored under ``releases``, and its baselines are used
    only while the new run is serving. A rerun on the same source data resumes without registering
    a duplicate run.

    Returns every labelled sale. Holdout rows include both runs' scores and the metrics.
    """
    out = Outputs(spark, out_dir)
    workspace = _get_workspace(spark, data_dir, out, boosting, forest)
    registry = Registry(spark, out.root).adopt(Registry(spark, data_dir))
    plan = _get_release_plan(workspace, registry)
    baselines = workspace.snapshot("cashier_baselines")
    _preserve_previous_scores(spark, data_dir, out)
    if not baselines.exists():
        consolidate_sales_history(spark, data_dir, workspace.root)

    training, held_out = load_train_holdout_split(spark, workspace.root)
    if existing_run := _find_run_by_start_time(registry, plan.started_at).first():
        models = registry.models(existing_run.run_id)
    else:
        models = fit_and_register(registry, training, boosting, forest, plan.started_at)
    if not (run_baselines := registry.baselines(models.run_id)).exists():
        run_baselines.replace(
            baselines.read(), origin=get_history_version(spark, out.root)
        )

    def evaluate_candidate() -> tuple[DataFrame, Row | None]:
        scores = store_holdout_scores(out, models, held_out)
        metrics = materialize(compute_run_metrics(scores))
        record_runs(out, _find_run_by_start_time(registry, plan.started_at), metrics)
        return scores, metrics.first()

    (scores, candidate_metrics), (serving_scores, serving_ap) = concurrently(
        spark,
        evaluate_candidate,
        partial(_evaluate_serving_run, registry, plan.serving_run_id, held_out),
    )
    candidate_ap = candidate_metrics and candidate_metrics.average_precision
    should_promote = None not in (candidate_ap, serving_ap) and round(
        candidate_ap, 9
    ) >= round(serving_ap, 9)
    if (
        should_promote
        and not (release_marker := workspace.snapshot("released")).exists()
    ):
        registry.promote(models.run_id)
        release_marker.replace(_find_run_by_start_time(registry, plan.started_at))

    release_metrics = {
        "average_precision": candidate_ap,
        "serving_average_precision": serving_ap,
        "mean_integrity_fraud": candidate_metrics
        and candidate_metrics.mean_integrity_fraud,
        "mean_integrity_legit": candidate_metrics
        and candidate_metrics.mean_integrity_legit,
    }
    holdout_results = scores.join(serving_scores, "transaction_id").select(
        *("transaction_id", "is_fraud", lit(True).alias("held_out")),
        *("fraud_prob", "anomaly_score", "serving_prob"),
        *(
            lit(value).cast("double").alias(name)
            for name, value in release_metrics.items()
        ),
        lit(PRODUCTION if should_promote else STAGING).alias("new_stage"),
    )
    return training.select("transaction_id", "is_fraud", "held_out").unionByName(
        holdout_results, True
    )


def _evaluate_serving_run(
    registry: Registry, run_id: int, held_out: DataFrame
) -> tuple[DataFrame, float | None]:
    """Return the serving run's ``serving_prob`` per holdout sale and its average precision."""
    probability = (
        registry.classifier(run_id).fraud_prob(model_inputs()).alias("fraud_prob")
    )
    scores = materialize(
        held_out.select("transaction_id", "is_fraud", "held_out", probability)
    )
    metrics = compute_average_precision(scores, ["held_out"]).first()
    serving_scores = scores.select(
        "transaction_id", col("fraud_prob").alias("serving_prob")
    )
    return serving_scores, metrics and metrics.average_precision
