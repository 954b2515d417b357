"""Jobs that train the classifier and the anomaly detector on historical transactions.

Models are saved as runs in the output directory's model registry, where scoring jobs load them.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwatch.errors import JobError
from tillwatch.models.boosting import (
    BoostingSettings,
    TrainingSet,
    fit_classifier,
    count_rows_per_node,
)
from tillwatch.models.forest import ForestSettings, fit_forest, build_forest_nodes
from tillwatch.models.ledger import record_runs
from tillwatch.models.node_tables import classifier_from_nodes, classifier_nodes
from tillwatch.models.registry import Registry, RunModels, TrainedRun, utc_now
from tillwatch.operators import evaluation, integrity
from tillwatch.operators.features import is_labelled, model_inputs
from tillwatch.plans.inputs import load_train_holdout_split, load_training_features
from tillwatch.schemas import TABLE_SCHEMAS
from tillwatch.scratch import materialize
from tillwatch.session import concurrently
from tillwatch.sources.tables import Outputs

__all__ = [
    "train_and_register_models",
    "train_boosted_classifier",
    "train_isolation_forest",
    "grow_forest_node_table",
    "export_boosted_trees",
]


def fit_and_register(
    registry: Registry,
    features: DataFrame,
    boosting: BoostingSettings,
    forest: ForestSettings,
    started_at: datetime | None = None,
) -> RunModels:
    """Fit both models, register the run in Staging, and return them reloaded from the registry."""
    started_at = started_at or utc_now()
    with TrainingSet(features, boosting) as training_set:
        classifier, detector = concurrently(
            features.sparkSession,
            partial(training_set.fit, boosting),
            partial(fit_forest, features, forest),
        )
    settings = boosting.for_record(training_set.imbalance_ratio)
    settings["contamination"] = forest.contamination
    [run_id] = registry.register(TrainedRun(started_at, settings, classifier, detector))
    return registry.models(run_id)


def store_holdout_scores(
    out: Outputs, models: RunModels, holdout_df: DataFrame
) -> DataFrame:
    """Idempotently append a run's holdout scores to ``holdout_scores`` and return them."""
    scores_table = out.appended("holdout_scores")
    scores_table.append(
        models.predict(holdout_df).select(*TABLE_SCHEMAS["holdout_scores"].names),
        models.run_id,
    )
    return scores_table.read_batches([models.run_id])


def train_and_register_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    boosting: BoostingSettings = BoostingSettings(),
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train both models, evaluate them on the holdout set, and register the run in Staging.

    Appends to ``holdout_scores`` and ``run_ledger`` and writes the run's reports. Returns every
    labelled transaction; only holdout rows have scores.
    """
    train_df, holdout_df = load_train_holdout_split(spark, data_dir)
    out = Outputs(spark, out_dir)
    registry = Registry(spark, out.root)
    models = fit_and_register(registry, train_df, boosting, forest)

    predictions_df = store_holdout_scores(out, models, holdout_df)
    scored_df = integrity.with_integrity(predictions_df)
    report_builders = {
        "split_sizes": lambda: train_df.union(holdout_df)
        .groupBy("held_out", "is_fraud")
        .count(),
        "classification": lambda: evaluation.build_classification_report(
            predictions_df, ["run_id"]
        ),
        "precision_recall": lambda: evaluation.precision_recall(
            predictions_df, ["run_id"]
        ),
        "integrity_summary": lambda: integrity.summarize_by_class(scored_df),
        "integrity_histogram": lambda: integrity.histogram_by_class(scored_df),
        "lowest_integrity": lambda: integrity.get_lowest_integrity_cases(scored_df),
        "unexplained_anomalies": lambda: integrity.unexplained_anomalies(scored_df),
        "metrics": lambda: integrity.compute_run_metrics(predictions_df),
    }

    def write_report(name: str) -> DataFrame:
        return out.report(f"run_{models.run_id}/{name}", report_builders[name]())

    reports = dict(
        zip(
            report_builders,
            concurrently(spark, *(partial(write_report, n) for n in report_builders)),
        )
    )
    record_runs(
        out, registry.runs().filter(col("run_id") == models.run_id), reports["metrics"]
    )

    score_columns = ["fraud_prob", "anomaly_score", "anomaly_risk", "integrity_score"]
    return train_df.select("transaction_id", "is_fraud", "held_out").unionByName(
        scored_df.select(
            "transaction_id", "is_fraud", lit(True).alias("held_out"), *score_columns
        ),
        allowMissingColumns=True,
    )


def train_boosted_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train and save the classifier; return the saved model's predictions for all labelled rows."""
    started_at = utc_now()
    train_df, holdout_df = load_train_holdout_split(spark, data_dir)
    classifier, imbalance_ratio = fit_classifier(train_df, boosting)
    registry = Registry(spark, Outputs(spark, out_dir).root)
    settings = boosting.for_record(imbalance_ratio)
    [run_id] = registry.register(TrainedRun(started_at, settings, classifier))
    fraud_prob = (
        registry.classifier(run_id).fraud_prob(model_inputs()).alias("fraud_prob")
    )
    return (
        train_df.union(holdout_df)
        .select("transaction_id", "is_fraud", "held_out", fraud_prob)
        .withColumn("predicted", evaluation.predicted_class(col("fraud_prob")))
    )


def train_isolation_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train and save the anomaly detector; return the saved model's score for each transaction."""
    started_at = utc_now()
    features = load_training_features(spark, data_dir)
    registry = Registry(spark, Outputs(spark, out_dir).root)
    settings = {"tree_count": forest.tree_count, "contamination": forest.contamination}
    detector = fit_forest(features, forest)
    [run_id] = registry.register(TrainedRun(started_at, settings, forest=detector))
    saved_model = registry.forest(run_id)
    return (
        features.select(
            "transaction_id", saved_model.path_score(model_inputs()).alias("path_score")
        )
        .withColumn("anomaly_score", col("path_score") - saved_model.offset)
        .withColumn("is_anomaly", col("anomaly_score") < 0)
    )


def grow_forest_node_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Build a forest and publish it as ``forest_nodes``, showing each node's training samples."""
    nodes_df = build_forest_nodes(load_training_features(spark, data_dir), forest)
    return Outputs(spark, out_dir).snapshot("forest_nodes").replace(nodes_df)


def export_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train the classifier on all labelled transactions and publish it as ``boosted_nodes``.

    The table is published only if it reproduces the model's probability for every training row.
    """
    train_df = load_training_features(spark, data_dir).filter(is_labelled())
    classifier, _ = fit_classifier(train_df, boosting)
    node_counts_df = count_rows_per_node(classifier, train_df)
    nodes_df = materialize(
        node_counts_df.join(classifier_nodes(spark, classifier), ["tree_no", "node_no"])
    )

    inputs = model_inputs()
    prob_diff = F.abs(
        classifier.fraud_prob(inputs)
        - classifier_from_nodes(nodes_df).fraud_prob(inputs)
    )
    if train_df.agg(F.max(prob_diff)).first()[0] > 1e-12:
        raise JobError("The node table does not give the trained model's probabilities")
    return Outputs(spark, out_dir).snapshot("boosted_nodes").replace(nodes_df)
