"""Jobs that evaluate models from earlier training runs using their holdout scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from tillwatch.functions import risk
from tillwatch.functions.numbers import round_float, is_finite, zero_if_null
from tillwatch.models.forest import ForestSettings
from tillwatch.operators import evaluation, integrity
from tillwatch.operators.lookups import Lookup
from tillwatch.operators.quantiles import approximate_quantiles
from tillwatch.sources.catalog import read_table
from tillwatch.sources.tables import Outputs

__all__ = [
    "classification_report",
    "average_precision",
    "precision_recall_curve",
    "blend_weight_sweep",
    "integrity_scores",
    "integrity_summary_by_class",
    "approx_integrity_quartiles",
    "integrity_histogram",
    "lowest_integrity_cases",
    "unlabelled_anomalies",
    "anomaly_scaling_gap",
    "approx_contamination_cutoff",
]


def _read_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def _load_integrity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.with_integrity(_read_holdout_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support of each run's classifier at threshold 0.5."""
    return evaluation.build_classification_report(
        _read_holdout_scores(spark, data_dir), ["run_id"]
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact average precision, with the fraud rate as the random baseline."""
    return evaluation.compute_average_precision(
        _read_holdout_scores(spark, data_dir), ["run_id"]
    ).select(
        "run_id",
        "scored_rows",
        "frauds",
        (col("frauds") / col("scored_rows")).alias("fraud_share"),
        "average_precision",
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision and recall at every distinct fraud probability."""
    curve = evaluation.precision_recall(
        _read_holdout_scores(spark, data_dir), ["run_id"]
    )
    return curve.drop("step_rows", "step_frauds")


def blend_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the 70/30 blend with classifier weights from 0% to 100% in steps of 10%."""
    weight = col("classifier_percent") / 100
    anomaly_risk = risk.serving_anomaly_risk(col("anomaly_score"))
    blended_score = round_float(
        weight * col("fraud_prob") + (1 - weight) * anomaly_risk, 12
    )
    scores = (
        _read_holdout_scores(spark, data_dir)
        .filter(is_finite("fraud_prob") & is_finite("anomaly_score"))
        .withColumn("classifier_percent", explode(lit(list(range(0, 101, 10)))))
        .withColumn("blend", blended_score)
    )
    keys = ["run_id", "classifier_percent"]
    is_alert = col("threshold") > risk.HIGH_RISK_THRESHOLD / 100
    return (
        evaluation.precision_recall(scores, keys, "blend")
        .groupBy(*keys)
        .agg(
            evaluation.average_precision_agg(),
            zero_if_null(F.sum(when(is_alert, col("step_rows")))).alias("alerts"),
            zero_if_null(F.sum(when(is_alert, col("step_frauds")))).alias(
                "frauds_alerted"
            ),
        )
    )


def integrity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend both models' holdout scores into an integrity score, scaling anomaly scores per run."""
    return _load_integrity_scores(spark, data_dir).select(
        "run_id", "transaction_id", "is_fraud", "anomaly_risk", "integrity_score"
    )


def integrity_summary_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize integrity scores by run and class, with exact quartiles."""
    return integrity.summarize_by_class(_load_integrity_scores(spark, data_dir))


def approx_integrity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate integrity score quartiles by run and class to 0.02% rank error, without sorting."""
    scores = integrity.filter_labelled_scores(_load_integrity_scores(spark, data_dir))
    return approximate_quantiles(
        scores,
        integrity.RUN_CLASS_KEYS,
        "integrity_score",
        integrity.QUARTILES,
        rank_error=0.0002,
    )


def integrity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of integrity scores by run and class."""
    return integrity.histogram_by_class(_load_integrity_scores(spark, data_dir))


def lowest_integrity_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's five lowest-scoring holdout sales with an integrity score below 50."""
    return integrity.get_lowest_integrity_cases(_load_integrity_scores(spark, data_dir))


def unlabelled_anomalies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return sales labelled legitimate by audit that have a high anomaly risk.

    Reports the count for every run, including 0 for runs with none.
    """
    holdout = _read_holdout_scores(spark, data_dir)
    anomalies = integrity.unexplained_anomalies(integrity.with_integrity(holdout))
    counts = (
        holdout.select("run_id")
        .unionByName(
            anomalies.select("run_id", "transaction_id"), allowMissingColumns=True
        )
        .groupBy("run_id")
        .agg(count("transaction_id").alias("anomaly_count"))
    )
    stored_counts = Outputs(spark, out_dir).report("anomaly_counts", counts)
    return Lookup(stored_counts, "run_id").join(anomalies)


def anomaly_scaling_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare risk levels under per-run (training) and fixed (serving) anomaly score scaling."""
    scores = _load_integrity_scores(spark, data_dir).filter(
        col("anomaly_risk").isNotNull()
    )
    crosstab = evaluation.crosstab_risk_levels(
        scores,
        ["run_id"],
        batch_level=risk.risk_score(col("fraud_prob"), col("anomaly_risk")),
        serving_level=risk.serving_risk_score(col("fraud_prob"), col("anomaly_score")),
    )
    return crosstab.withColumnRenamed("transactions", "row_count")


def approx_contamination_cutoff(
    spark: SparkSession,
    data_dir: str,
    *,
    contamination: float = ForestSettings.contamination
) -> DataFrame:
    """Estimate each run's anomaly score cutoff at the ``contamination`` quantile (default 1.5%)."""
    scores = _read_holdout_scores(spark, data_dir).filter(is_finite("anomaly_score"))
    score_col = "anomaly_score"
    cutoffs = approximate_quantiles(
        scores, ["run_id"], score_col, {"cutoff": contamination}, rank_error=0.00004
    )
    return (
        Lookup(cutoffs, "run_id")
        .join(scores.select("run_id", "transaction_id", score_col), "inner")
        .groupBy("run_id", "row_count", "cutoff")
        .agg(
            count_if(col(score_col) < col("cutoff")).alias("anomalies"),
            count_if(col(score_col) < 0).alias("negative_scores"),
        )
    )
