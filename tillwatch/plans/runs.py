"""Jobs that record training runs and manage model promotion and rollback."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    struct,
)

from tillwatch.functions.risk import HIGH
from tillwatch.models.ledger import record_runs
from tillwatch.models.registry import (
    BOOSTED,
    FOREST,
    PRODUCTION,
    STAGING,
    Registry,
    stage_after_promotion,
)
from tillwatch.operators.evaluation import compute_average_precision
from tillwatch.operators.features import enrich
from tillwatch.operators.integrity import compute_run_metrics
from tillwatch.plans.inputs import load_baselines_and_models, load_valid_requests
from tillwatch.scratch import materialize
from tillwatch.sources.catalog import read_table
from tillwatch.sources.tables import Outputs

__all__ = [
    "append_run_ledger",
    "promote_best_run",
    "promote_run",
    "roll_back_promotion",
    "promote_and_roll_back_run",
]


def _init_output_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Registry:
    """Initialize a registry in the output folder with all runs from the input registry."""
    return Registry(spark, Outputs(spark, out_dir).root).adopt(
        Registry(spark, data_dir)
    )


def append_run_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Idempotently append each run's hyperparameters and holdout metrics to ``run_ledger``."""
    runs = Registry(spark, data_dir).runs()
    metrics = compute_run_metrics(read_table(spark, data_dir, "holdout_scores"))
    return record_runs(Outputs(spark, out_dir), runs, metrics).drop("started_at")


def promote_best_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Promote the stored run with the best holdout average precision to Production.

    Other runs in Production are archived. The output folder becomes a registry that scoring jobs
    can read: the model trees are published first, then all stages are updated atomically.
    """
    registry = Registry(spark, data_dir)
    model_kind = col("model_kind")
    has_both_models = bool_or(model_kind == BOOSTED) & bool_or(model_kind == FOREST)
    stored_models = (
        registry.trees().groupBy("run_id").agg(has_both_models.alias("complete"))
    )
    average_precisions = compute_average_precision(
        read_table(spark, data_dir, "holdout_scores"), ["run_id"]
    )
    is_eligible = col("average_precision").isNotNull() & coalesce(
        "complete", lit(False)
    )
    evaluated_runs = materialize(
        registry.runs()
        .join(average_precisions, "run_id", "left")
        .join(stored_models, "run_id", "left")
        .withColumn("eligible", is_eligible)
    )

    # Round to nine decimals so that floating-point summation order does not break ties.
    ranking_key = struct(F.round("average_precision", 9), "run_id")
    best_run_id = (
        evaluated_runs.filter("eligible").agg(max_by("run_id", ranking_key)).first()[0]
    )
    output_registry = _init_output_registry(spark, data_dir, out_dir)
    if best_run_id is not None:
        output_registry.promote(best_run_id)
    return evaluated_runs.select(
        "run_id",
        "average_precision",
        "eligible",
        col("stage").alias("old_stage"),
        stage_after_promotion(best_run_id).alias("new_stage"),
    )


def promote_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_id: int | None = None
) -> DataFrame:
    """Promote a run to Production regardless of its metrics, by default the latest one in Staging.

    Updates the registry in the output folder and records the change in ``stage_changes``.
    """
    input_registry = Registry(spark, data_dir)
    candidate = (
        input_registry.in_stage(STAGING)
        if run_id is None
        else input_registry.models(run_id)
    )
    output_registry = _init_output_registry(spark, data_dir, out_dir)
    output_registry.promote(candidate.run_id)
    return output_registry.runs().select("run_id", "stage")


def roll_back_promotion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore every run in the output registry to its stage before the last promotion."""
    registry = Registry(spark, out_dir or data_dir)
    registry.roll_back()
    return registry.runs().select("run_id", "stage")


def promote_and_roll_back_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test a release: promote the candidate, roll back, then promote the oldest Production run.

    After each step, all requests are scored with the output registry's current serving run.
    Returns every run's stage per step, with the serving run's alert count and mean risk score.
    """
    baselines, candidate, _ = load_baselines_and_models(
        spark, data_dir, None, STAGING, PRODUCTION
    )
    requests = materialize(enrich(load_valid_requests(spark, data_dir), baselines))
    production_runs = (
        Registry(spark, data_dir).runs().filter(col("stage") == PRODUCTION)
    )
    oldest_run_id = production_runs.agg(F.min("run_id")).first()[0]
    registry = _init_output_registry(spark, data_dir, out_dir)

    def run_step(step_no: int, apply_transition: Callable[[], None]) -> DataFrame:
        apply_transition()
        serving = registry.in_stage(PRODUCTION)
        serving_metrics = serving.decide(requests).agg(
            lit(serving.run_id).alias("run_id"),
            count_if(col("risk_level") == HIGH.level).alias("alerts"),
            avg("risk_score").alias("mean_risk_score"),
        )
        is_serving = (col("run_id") == serving.run_id).alias("is_serving")
        step = lit(step_no).alias("step_no")
        runs = registry.runs().join(serving_metrics, "run_id", "left")
        return runs.select(
            step, "run_id", "stage", is_serving, "alerts", "mean_risk_score"
        )

    return (
        run_step(1, lambda: registry.promote(candidate.run_id))
        .union(run_step(2, registry.roll_back))
        .union(run_step(3, lambda: registry.promote(oldest_run_id)))
    )
