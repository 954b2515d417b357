"""Binary classification metrics for fraud scores.

Metrics are computed independently for each group of ``keys``, over the rows that have a label and
a finite score.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    negative,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.numbers import is_finite, zero_if_null
from tillwatch.functions.risk import risk_level
from tillwatch.operators.features import is_labelled
from tillwatch.operators.slices import Slices

DECISION_THRESHOLD = 0.5


def predicted_class(fraud_prob: Column) -> Column:
    """Return 1 if the probability is strictly above the decision threshold, else 0."""
    return (fraud_prob > DECISION_THRESHOLD).cast("int")


def precision_recall(
    scored_df: DataFrame,
    keys: Sequence[str],
    score: str = "fraud_prob",
    weight: Column | int = 1,
) -> DataFrame:
    """Compute the precision-recall curve, with each distinct score as an inclusive ``threshold``.

    ``step_rows`` and ``step_frauds`` count the rows with exactly that score. ``weight`` is each
    row's frequency weight. ``scored_df`` is read more than once, so it should be cheap to read.
    """
    valid_df = scored_df.filter(is_labelled() & is_finite(score)).select(
        *keys,
        "is_fraud",
        negative(score).alias("descending"),
        lit(weight).alias("_copies"),
    )
    score_counts = valid_df.groupBy(*keys, "descending").agg(
        F.sum("_copies").alias("step_rows"),
        F.sum(col("_copies") * col("is_fraud")).alias("step_frauds"),
    )
    curve_df = Slices(valid_df, keys, ["descending"]).scan(
        score_counts,
        running={"flagged": col("step_rows"), "frauds_caught": col("step_frauds")},
        totals={"frauds": col("step_frauds")},
    )
    return curve_df.select(
        *keys,
        (0.0 - col("descending")).alias("threshold"),
        "step_rows",
        "step_frauds",
        "flagged",
        "frauds_caught",
        (col("frauds_caught") / col("flagged")).alias("precision_score"),
        try_divide("frauds_caught", "frauds").alias("recall_score"),
    )


def average_precision_agg() -> Column:
    """Aggregate a :func:`precision_recall` curve to its average precision; null without frauds."""
    weighted_sum = F.sum(col("step_frauds") * col("precision_score"))
    return try_divide(weighted_sum, F.sum("step_frauds")).alias("average_precision")


def compute_average_precision(
    scored_df: DataFrame,
    keys: Sequence[str],
    score: str = "fraud_prob",
    weight: Column | int = 1,
) -> DataFrame:
    """Compute ``scored_rows``, ``frauds`` and exact, uninterpolated average precision per group."""
    return (
        precision_recall(scored_df, keys, score, weight)
        .groupBy(*keys)
        .agg(
            F.sum("step_rows").alias("scored_rows"),
            F.sum("step_frauds").alias("frauds"),
            average_precision_agg(),
        )
    )


def build_classification_report(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report per-class precision, recall, F1 and support, macro/weighted averages and accuracy."""
    label = col("is_fraud")
    prediction = predicted_class(col("fraud_prob"))
    metrics = ("precision_score", "recall_score", "f1_score")

    def build_class_row(class_id: int) -> Column:
        tp = count_if((label == class_id) & (prediction == class_id))
        support = count_if(label == class_id)
        num_predicted = count_if(prediction == class_id)
        ratios = [(tp, num_predicted), (tp, support), (2 * tp, num_predicted + support)]
        row = struct(
            lit(str(class_id)).alias("report_row"),
            *(
                zero_if_null(try_divide(*ratio)).alias(name)
                for name, ratio in zip(metrics, ratios)
            ),
            support.alias("support"),
        )
        return when(support + num_predicted > 0, row)

    def sum_classes(value_fn) -> Column:
        return aggregate("classes", lit(0.0), lambda acc, row: acc + value_fn(row))

    def build_average_row(title: str, weight_fn) -> Column:
        def weighted_mean(name: str) -> Column:
            return (
                sum_classes(lambda row: row[name] * weight_fn(row))
                / sum_classes(weight_fn)
            ).alias(name)

        return struct(
            lit(title).alias("report_row"), *map(weighted_mean, metrics), "support"
        )

    metrics_df = (
        scored_df.filter(is_labelled() & is_finite("fraud_prob"))
        .groupBy(*keys)
        .agg(
            array(build_class_row(0), build_class_row(1)).alias("classes"),
            count("*").alias("support"),
            avg((label == prediction).cast("int")).alias("accuracy"),
        )
        .filter(col("support") > 0)
        .withColumn("classes", array_compact("classes"))
    )
    averages = array(
        build_average_row("macro avg", lambda row: 1),
        build_average_row("weighted avg", lambda row: row["support"]),
    )
    return metrics_df.select(*keys, inline(concat("classes", averages)), "accuracy")


def crosstab_risk_levels(
    df: DataFrame, keys: Sequence[str] = (), **scores: Column
) -> DataFrame:
    """Cross-tabulate the risk levels of two scores. Each keyword names an output level column."""
    score_a, score_b = map(col, scores)
    return (
        df.withColumns(scores)
        .select(
            *keys,
            "is_fraud",
            F.abs(score_a - score_b).alias("gap"),
            *(risk_level(col(name)).alias(name) for name in scores),
        )
        .groupBy(*keys, *scores)
        .agg(
            count("*").alias("transactions"),
            count_if(col("is_fraud") == 1).alias("frauds"),
            avg("gap").alias("mean_score_gap"),
        )
    )
