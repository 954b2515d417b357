"""Shared job input loaders. A stored table is reused while its source history is unchanged."""

import logging
from collections.abc import Callable
from functools import cache, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.models.registry import PRODUCTION, Registry, RunModels
from tillwatch.operators.baselines import compute_history_baselines
from tillwatch.operators.features import feature_table, is_labelled
from tillwatch.operators.lookups import Lookup
from tillwatch.operators.splits import is_holdout
from tillwatch.schemas import TABLE_SCHEMAS
from tillwatch.scratch import materialize
from tillwatch.session import concurrently, repartition_small_scan
from tillwatch.sources.catalog import find_table, read_table, get_table_version
from tillwatch.sources.folders import Folder
from tillwatch.sources.score_requests import accepted_requests, parse_requests
from tillwatch.sources.tables import Outputs

log = logging.getLogger(__name__)


def get_history_version(spark: SparkSession, data_dir: str) -> str | None:
    """Return the version of the directory's history, which derived tables record as their origin."""
    return get_table_version(spark, data_dir, "till_transactions")


def _read_if_current(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame | None:
    """Read a stored table, or return None if it is missing or stale.

    A table is stale if the directory contains a history that it was not derived from.
    """
    if not (stored := find_table(spark, data_dir, table_name)):
        return None
    if get_history_version(spark, data_dir) in (
        None,
        Outputs(spark, data_dir).snapshot(table_name).origin(),
    ):
        return stored.read(spark.read)
    log.warning(
        "%s is not from the current history and is computed anew", stored.location
    )
    return None


def _load_released_baselines(
    spark: SparkSession, registry_dir: str, stage: str
) -> DataFrame | None:
    """Load the baselines saved with the run in ``stage``.

    Returns None if there are none, or if the directory's history or baselines are newer.
    """
    run_baselines = Registry(spark, registry_dir).baselines_in_stage(stage)
    if run_baselines is None or get_history_version(spark, registry_dir) not in (
        None,
        run_baselines.origin(),
    ):
        return None
    if stored := find_table(spark, registry_dir, "cashier_baselines"):
        if (
            Folder(spark, stored.location).changed_at()
            > Folder(spark, run_baselines.location()).changed_at()
        ):
            return None
    return run_baselines.read(TABLE_SCHEMAS["cashier_baselines"])


def _load_shared_baselines(
    spark: SparkSession, data_dir: str, registry_dir: str | None
) -> Lookup:
    for directory in filter(None, (registry_dir, data_dir)):
        if (
            stored := _read_if_current(spark, directory, "cashier_baselines")
        ) is not None:
            return Lookup(stored, "cashier_id")
    return Lookup(
        compute_history_baselines(read_table(spark, data_dir, "till_transactions")),
        "cashier_id",
    )


def _load_baselines_by_stage(
    spark: SparkSession, data_dir: str, registry_dir: str | None, *stages: str
) -> list[Lookup]:
    load_shared = cache(partial(_load_shared_baselines, spark, data_dir, registry_dir))
    released = (
        _load_released_baselines(spark, registry_dir or data_dir, stage)
        for stage in stages
    )
    return [
        load_shared() if baselines is None else Lookup(baselines, "cashier_id")
        for baselines in released
    ]


def serving_baselines(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> Lookup:
    """Return the production run's baselines.

    Falls back to up-to-date stored baselines, then to computing them from the history.
    """
    return _load_baselines_by_stage(spark, data_dir, registry_dir, PRODUCTION)[0]


def load_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored feature table if it is up to date, otherwise compute it from the history.

    Either way the result is materialized, so it is cheap to read again.
    """
    if (stored := _read_if_current(spark, data_dir, "features")) is not None:
        return stored
    return materialize(feature_table(read_table(spark, data_dir, "till_transactions")))


def load_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid scoring requests, parsed into typed columns."""
    return accepted_requests(
        parse_requests(
            repartition_small_scan(read_table(spark, data_dir, "score_requests"))
        )
    )


def load_train_holdout_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split the labelled feature rows into a training set and a stratified 20% holdout set."""
    features = load_training_features(spark, data_dir)
    labelled = features.filter(is_labelled()).withColumn(
        "held_out", is_holdout(features)
    )
    return labelled.filter(~col("held_out")), labelled.filter("held_out")


def load_baselines_and_models(
    spark: SparkSession, data_dir: str, registry_dir: str | None, *stages: str
) -> list[Any]:
    """Return the serving baselines, followed by the models for each stage."""
    load_baselines = partial(serving_baselines, spark, data_dir, registry_dir)
    return _load_concurrently_with_models(
        spark, load_baselines, registry_dir or data_dir, stages
    )


def load_models_with_baselines(
    spark: SparkSession, data_dir: str, registry_dir: str | None, *stages: str
) -> list[tuple[RunModels, Lookup]]:
    """Return each stage's models, paired with the baselines they would use for serving."""
    load_baselines = partial(
        _load_baselines_by_stage, spark, data_dir, registry_dir, *stages
    )
    baselines, *models = _load_concurrently_with_models(
        spark, load_baselines, registry_dir or data_dir, stages
    )
    return list(zip(models, baselines))


def load_features_and_models(
    spark: SparkSession, data_dir: str, registry_dir: str | None, *stages: str
) -> list[Any]:
    """Return the feature table for the current history, followed by the models for each stage."""
    load_features = partial(
        feature_table, read_table(spark, data_dir, "till_transactions")
    )
    return _load_concurrently_with_models(
        spark, load_features, registry_dir or data_dir, stages
    )


def _load_concurrently_with_models(
    spark: SparkSession,
    loader: Callable[[], Any],
    registry_dir: str,
    stages: tuple[str, ...],
) -> list[Any]:
    registry = Registry(spark, registry_dir)
    return concurrently(
        spark, loader, *(partial(registry.in_stage, stage) for stage in stages)
    )
