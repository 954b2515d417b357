"""Classifier training experiments: learning curves, backtesting and hyperparameter tuning."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc_nulls_last,
    exp,
    greatest,
    inline,
    lit,
    log1p,
    struct,
    when,
)

from tillwatch.errors import JobError
from tillwatch.functions.numbers import zero_if_null
from tillwatch.models.boosting import BoostingSettings, TrainingSet, fit_classifier
from tillwatch.models.ledger import record_runs
from tillwatch.models.node_tables import classifier_nodes
from tillwatch.models.registry import Registry, TrainedRun, utc_now
from tillwatch.models.trees import cumulative_leaf_sums
from tillwatch.operators import evaluation, splits
from tillwatch.operators.baselines import cashier_baselines
from tillwatch.operators.features import enrich, model_inputs
from tillwatch.operators.lookups import Lookup
from tillwatch.operators.trailing_hour import with_trailing_hour
from tillwatch.plans.inputs import load_train_holdout_split
from tillwatch.scratch import materialize
from tillwatch.session import concurrently
from tillwatch.sources.catalog import read_table
from tillwatch.sources.tables import Outputs

__all__ = [
    "boosting_learning_curve",
    "walk_forward_backtest",
    "tune_boosted_classifier",
]


def _log_loss(margin: Column) -> Column:
    """Compute a labelled row's log loss from its log-odds, in a form that avoids overflow."""
    signed_margin = when(col("is_fraud") == 1, -margin).otherwise(margin)
    return greatest(signed_margin, lit(0.0)) + log1p(exp(-F.abs(margin)))


def boosting_learning_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Compute training loss and holdout average precision per round, to choose the tree count."""
    training, holdout = load_train_holdout_split(spark, data_dir)
    classifier, imbalance_ratio = fit_classifier(training, boosting)

    def compute_round_margins(df: DataFrame) -> DataFrame:
        margins = cumulative_leaf_sums(classifier.trees, df, model_inputs())
        return margins.withColumn("round_no", col("tree_no") + 1)

    weight = col("copies") * when(col("is_fraud") == 1, imbalance_ratio).otherwise(1.0)
    losses = (
        compute_round_margins(training)
        .groupBy("round_no")
        .agg(
            (F.sum(weight * _log_loss(col("margin"))) / F.sum(weight)).alias(
                "train_loss"
            )
        )
    )
    holdout_margins = materialize(compute_round_margins(holdout))
    return (
        evaluation.compute_average_precision(
            holdout_margins, ["round_no"], "margin", col("copies")
        )
        .join(losses, "round_no")
        .select(
            "round_no",
            col("scored_rows").alias("held_out_rows"),
            col("frauds").alias("held_out_frauds"),
            "train_loss",
            "average_precision",
        )
    )


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folds: int = 5,
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Score each time-based fold with a classifier and baselines fitted on earlier folds only.

    Overwrites ``backtest_scores`` and reports the average precision of each fold.
    """
    if folds < 2:
        raise JobError("A backtest needs at least two folds")
    timestamped = read_table(spark, data_dir, "till_transactions").filter(
        col("txn_ts").isNotNull()
    )
    rolling_df = materialize(with_trailing_hour(timestamped))
    sales = rolling_df.withColumn("fold_no", splits.fold_number(rolling_df, folds))
    fold = col("fold_no")

    def score_fold(fold_no: int) -> DataFrame:
        training = sales.filter(fold < fold_no)
        baselines = Lookup(cashier_baselines(training), "cashier_id")
        classifier, _ = fit_classifier(enrich(training, baselines), boosting)
        fraud_prob = classifier.fraud_prob(model_inputs()).alias("fraud_prob")
        holdout = enrich(sales.filter(fold == fold_no), baselines)
        return holdout.select("transaction_id", "fold_no", "is_fraud", fraud_prob)

    fold_scores = concurrently(
        spark, *(partial(score_fold, fold_no) for fold_no in range(1, folds))
    )
    outputs = Outputs(spark, out_dir)
    scores = outputs.snapshot("backtest_scores").replace(
        reduce(DataFrame.union, fold_scores)
    )
    outputs.report(
        "backtest_precision", evaluation.compute_average_precision(scores, ["fold_no"])
    )
    return scores


def tune_boosted_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    depths: Sequence[int] = (2, 4, 6),
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train at several tree depths on one split and select the best by holdout average precision.

    Each depth is registered as a run and recorded in ``run_ledger``. The best model is also
    published as ``best_boosted_nodes``, and ``reports/tuning`` identifies its run.
    """
    started_at = utc_now()
    training, holdout = load_train_holdout_split(spark, data_dir)
    candidates = [replace(boosting, max_depth=depth) for depth in depths]
    with TrainingSet(training, boosting) as training_set:
        trials = [
            TrainedRun(
                started_at,
                settings.for_record(training_set.imbalance_ratio),
                classifier,
            )
            for settings, classifier in zip(
                candidates, training_set.fit_each(candidates)
            )
        ]

    outputs = Outputs(spark, out_dir)
    registry = Registry(spark, outputs.root)
    inputs = model_inputs()
    classifiers = dict(
        zip(registry.register(*trials), (trial.classifier for trial in trials))
    )
    predictions = [
        struct(
            lit(run_id).alias("run_id"),
            classifier.fraud_prob(inputs).alias("fraud_prob"),
        )
        for run_id, classifier in classifiers.items()
    ]
    scores = materialize(holdout.select("is_fraud", inline(array(*predictions))))
    metrics = materialize(evaluation.compute_average_precision(scores, ["run_id"]))
    runs = registry.runs().filter(col("run_id").isin(*classifiers))
    record_runs(outputs, runs, metrics)

    results = runs.join(metrics, "run_id", "left")
    best = results.orderBy(desc_nulls_last("average_precision"), "max_depth").first()
    outputs.snapshot("best_boosted_nodes").replace(
        classifier_nodes(spark, classifiers[best.run_id])
    )
    summary = results.select(
        "run_id",
        "max_depth",
        lit(training_set.rows).cast("long").alias("train_rows"),
        zero_if_null("scored_rows").alias("held_out_rows"),
        "imbalance_ratio",
        "average_precision",
        (col("run_id") == best.run_id).alias("is_best"),
    )
    return outputs.report("tuning", summary).drop("run_id")
