"""Integrity scores and reports for the holdout set of each training run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    row_number,
    stddev_samp,
    struct,
    when,
)

from tillwatch.functions.numbers import round_float, is_finite
from tillwatch.functions.risk import batch_anomaly_risk, integrity_score
from tillwatch.operators.evaluation import compute_average_precision
from tillwatch.operators.features import is_labelled
from tillwatch.operators.lookups import Lookup
from tillwatch.operators.quantiles import exact_quantiles

LOW_INTEGRITY_THRESHOLD = 50
HIGH_ANOMALY_THRESHOLD = 0.8
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
RUN_CLASS_KEYS = ["run_id", "is_fraud"]

_BIN_WIDTH = 10


def with_integrity(holdout_df: DataFrame) -> DataFrame:
    """Keep rows where both model outputs are finite; add ``anomaly_risk`` and ``integrity_score``.

    Anomaly scores are min-max scaled per run; both columns are null if a run's scores are constant.
    """
    valid_df = holdout_df.filter(is_finite("fraud_prob") & is_finite("anomaly_score"))
    score_ranges = valid_df.groupBy("run_id").agg(
        F.min("anomaly_score").alias("_lowest"),
        F.max("anomaly_score").alias("_highest"),
    )
    risk = batch_anomaly_risk(col("anomaly_score"), col("_lowest"), col("_highest"))
    return (
        Lookup(score_ranges, "run_id")
        .join(valid_df, "inner")
        .withColumn("anomaly_risk", risk)
        .withColumn(
            "integrity_score", integrity_score(col("fraud_prob"), col("anomaly_risk"))
        )
        .drop("_lowest", "_highest")
    )


def filter_labelled_scores(scored_df: DataFrame) -> DataFrame:
    """Keep rows that have both a label and an integrity score."""
    return scored_df.filter(is_labelled() & col("integrity_score").isNotNull())


def summarize_by_class(scored_df: DataFrame) -> DataFrame:
    """Summarize integrity per run and class: count, mean, stddev, min, max and exact quartiles."""
    labelled_df = filter_labelled_scores(scored_df)
    score = "integrity_score"
    stats = labelled_df.groupBy(*RUN_CLASS_KEYS).agg(
        count("*").alias("row_count"),
        avg(score).alias("mean_score"),
        stddev_samp(score).alias("std_score"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
    )
    quartiles = exact_quantiles(labelled_df, RUN_CLASS_KEYS, score, QUARTILES)
    return stats.join(quartiles, RUN_CLASS_KEYS).select(
        *RUN_CLASS_KEYS,
        "row_count",
        "mean_score",
        "std_score",
        "min_score",
        *QUARTILES,
        "max_score"
    )


def histogram_by_class(scored_df: DataFrame) -> DataFrame:
    """Build a ten-bin histogram of integrity scores per run and class.

    Empty bins are included, and a score of 100 falls in the last bin.
    """
    bin_starts = range(0, 100, _BIN_WIDTH)
    bin_start = floor(round_float(col("integrity_score"), 9) / _BIN_WIDTH) * _BIN_WIDTH
    bins = [
        struct(
            lit(start).alias("bin_start"),
            count_if(col("bin") == start).alias("row_count"),
        )
        for start in bin_starts
    ]
    return (
        filter_labelled_scores(scored_df)
        .withColumn("bin", least(bin_start, lit(bin_starts[-1])))
        .groupBy(*RUN_CLASS_KEYS)
        .agg(array(*bins).alias("bins"), count("*").alias("class_rows"))
        .select(*RUN_CLASS_KEYS, inline("bins"), "class_rows")
        .withColumn("class_share", col("row_count") / col("class_rows"))
        .drop("class_rows")
    )


def get_lowest_integrity_cases(scored_df: DataFrame, max_cases: int = 5) -> DataFrame:
    """Return each run's lowest-scoring sales below the threshold, with the total count below it."""
    low_integrity_df = scored_df.filter(
        col("integrity_score") < LOW_INTEGRITY_THRESHOLD
    )
    # Spark applies the rank limit within each task before shuffling by run.
    rank = row_number().over(
        Window.partitionBy("run_id").orderBy("integrity_score", "transaction_id")
    )
    cases = low_integrity_df.withColumn("case_rank", rank).filter(
        col("case_rank") <= max_cases
    )
    counts = low_integrity_df.groupBy("run_id").agg(count("*").alias("low_count"))
    return cases.join(counts, "run_id").select(
        "run_id",
        "case_rank",
        "transaction_id",
        "is_fraud",
        "fraud_prob",
        "anomaly_risk",
        "integrity_score",
        "low_count",
    )


def is_unexplained_anomaly() -> Column:
    """Return true for sales labelled legitimate whose anomaly risk exceeds the threshold."""
    return (col("is_fraud") == 0) & (col("anomaly_risk") > HIGH_ANOMALY_THRESHOLD)


def unexplained_anomalies(scored_df: DataFrame) -> DataFrame:
    """Return sales matching :func:`is_unexplained_anomaly`, with the columns auditors review."""
    return scored_df.filter(is_unexplained_anomaly()).select(
        "run_id",
        "transaction_id",
        "item_count",
        "total_amount",
        "fraud_prob",
        "anomaly_risk",
        "integrity_score",
    )


def compute_run_metrics(holdout_df: DataFrame) -> DataFrame:
    """Compute the three ledger metrics per run: average precision and mean integrity by class."""

    def mean_integrity(label: int) -> Column:
        return avg(when(col("is_fraud") == label, col("integrity_score")))

    means = (
        with_integrity(holdout_df)
        .groupBy("run_id")
        .agg(
            mean_integrity(1).alias("mean_integrity_fraud"),
            mean_integrity(0).alias("mean_integrity_legit"),
        )
    )
    precision_df = compute_average_precision(holdout_df, ["run_id"]).select(
        "run_id", "average_precision"
    )
    return precision_df.join(means, "run_id", "left")
