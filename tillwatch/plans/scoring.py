"""Jobs that score the full sales history with registered models.

They read the registry from ``registry_dir``, which defaults to the input data folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, try_divide

from tillwatch.functions.numbers import finite_or_null, zero_if_null
from tillwatch.functions.risk import HIGH, MEDIUM
from tillwatch.models.forest import ForestSettings
from tillwatch.models.registry import PRODUCTION, STAGING
from tillwatch.operators.evaluation import crosstab_risk_levels
from tillwatch.operators.features import model_inputs
from tillwatch.operators.quantiles import exact_quantiles
from tillwatch.operators.slices import with_row_number
from tillwatch.plans.inputs import load_features_and_models
from tillwatch.schemas import ROLLING_INPUTS
from tillwatch.scratch import materialize
from tillwatch.sources.tables import Outputs

__all__ = [
    "rescore_history",
    "least_trusted_cashiers",
    "risk_tier_outcomes",
    "compare_candidate_with_serving",
    "zeroed_rolling_input_impact",
    "recalibrate_forest_offset",
]


def rescore_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score every sale with the production models and overwrite ``history_scores/run_<id>``."""
    features, models = load_features_and_models(
        spark, data_dir, registry_dir, PRODUCTION
    )
    decisions = models.decide(features).select(
        "transaction_id",
        "run_id",
        "fraud_prob",
        "anomaly_score",
        "risk_score",
        "risk_level",
        "action",
    )
    table = Outputs(spark, out_dir).snapshot(f"history_scores/run_{models.run_id}")
    return table.replace(decisions)


def least_trusted_cashiers(
    spark: SparkSession, data_dir: str, *, registry_dir: str | None = None
) -> DataFrame:
    """Rank all cashiers by the mean integrity score of their sales, lowest first."""
    features, models = load_features_and_models(
        spark, data_dir, registry_dir, PRODUCTION
    )
    integrity = 100 - col("risk_score")
    cashier_stats = materialize(
        models.decide(features.filter(col("cashier_id").isNotNull()))
        .groupBy("cashier_id")
        .agg(
            count("*").alias("transactions"),
            count_if(col("risk_level") == MEDIUM.level).alias("medium_risk"),
            count_if(col("risk_level") == HIGH.level).alias("high_risk"),
            avg(integrity).alias("mean_integrity"),
            F.min(integrity).alias("min_integrity"),
        )
    )
    # Round to six decimals so that floating-point summation order does not break ties.
    with_sort_key = cashier_stats.withColumn("compared", F.round("mean_integrity", 6))
    ranked = with_row_number(with_sort_key, ["compared", "cashier_id"])
    return ranked.select(
        *cashier_stats.columns, col("position").alias("integrity_rank")
    )


def risk_tier_outcomes(
    spark: SparkSession, data_dir: str, *, registry_dir: str | None = None
) -> DataFrame:
    """Aggregate transaction counts, amounts and confirmed frauds by day and risk level."""
    features, models = load_features_and_models(
        spark, data_dir, registry_dir, PRODUCTION
    )
    return (
        models.decide(features.filter(col("txn_ts").isNotNull()))
        .groupBy(col("txn_ts").cast("date").alias("sale_day"), "risk_level")
        .agg(
            count("*").alias("transactions"),
            count_if(col("is_fraud") == 1).alias("frauds"),
            count_if(col("is_fraud") == 0).alias("legitimate"),
            zero_if_null(F.sum(finite_or_null("total_amount"))).alias("amount_sum"),
        )
        .withColumn(
            "fraud_share", try_divide("frauds", col("frauds") + col("legitimate"))
        )
    )


def compare_candidate_with_serving(
    spark: SparkSession, data_dir: str, *, registry_dir: str | None = None
) -> DataFrame:
    """Cross-tabulate sales by their risk levels under the serving and staged models."""
    features, serving, candidate = load_features_and_models(
        spark, data_dir, registry_dir, PRODUCTION, STAGING
    )
    inputs = model_inputs()
    return crosstab_risk_levels(
        features,
        serving_level=serving.risk_score(inputs),
        candidate_level=candidate.risk_score(inputs),
    )


def zeroed_rolling_input_impact(
    spark: SparkSession, data_dir: str, *, registry_dir: str | None = None
) -> DataFrame:
    """Report how risk levels change when clients send 0 for the rolling inputs."""
    features, models = load_features_and_models(
        spark, data_dir, registry_dir, PRODUCTION
    )
    return crosstab_risk_levels(
        features,
        true_level=models.risk_score(model_inputs()),
        zeroed_level=models.risk_score(model_inputs(zeroed=ROLLING_INPUTS)),
    )


def recalibrate_forest_offset(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    contamination: float = ForestSettings.contamination,
) -> DataFrame:
    """Recompute the production isolation forest's offset on the current history.

    The new offset flags a ``contamination`` fraction of sales (1.5% by default) as anomalous.
    """
    features, models = load_features_and_models(
        spark, data_dir, registry_dir, PRODUCTION
    )
    forest = models.forest
    scores = materialize(
        features.select(forest.path_score(model_inputs()).alias("path_score"))
    )
    quantile = exact_quantiles(scores, [], "path_score", {"new_offset": contamination})
    return scores.agg(
        lit(models.run_id).cast("long").alias("run_id"),
        count("*").alias("transactions"),
        lit(forest.offset).alias("stored_offset"),
        count_if(col("path_score") < forest.offset).alias("anomalies_now"),
    ).withColumn("new_offset", quantile.scalar())
