"""Jobs that compute features from the history, the live feed and the scoring requests."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, try_divide, when

from tillwatch.functions.numbers import zero_if_null
from tillwatch.operators import features, live_hour, trailing_hour
from tillwatch.operators.arrivals import ARRIVAL_ORDER, first_arrivals
from tillwatch.operators.baselines import (
    cashier_baselines,
    compute_history_baselines,
    compute_point_in_time_zscores,
)
from tillwatch.operators.trailing_hour import (
    ROLLING_SOURCE_COLUMNS,
    ROLLING_COLUMNS,
    ROLLING_COUNTS,
    has_window_keys,
)
from tillwatch.plans.inputs import (
    get_history_version,
    serving_baselines,
    load_valid_requests,
)
from tillwatch.schemas import FEATURE_SCHEMA, FILE_FIELDS, MEASURES
from tillwatch.scratch import materialize
from tillwatch.session import concurrently
from tillwatch.sources.catalog import require_table, read_table
from tillwatch.sources.formats import CSV
from tillwatch.sources.tables import Outputs

__all__ = [
    "build_feature_store",
    "feature_table_parity",
    "cashier_weight_baselines",
    "rolling_hour_all_peers",
    "past_only_weight_zscores",
    "weighted_training_matrix",
    "request_feature_vectors",
    "point_in_time_feature_lookup",
    "online_offline_feature_gap",
]


def _read_history_with_all_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    history = require_table(spark, data_dir, "till_transactions")
    missing_columns = set(MEASURES) - set(history.stored_columns(spark))
    return features.fill_missing_columns(
        history.read(spark.read).drop(*missing_columns), MEASURES
    )


def build_feature_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the training feature table and the serving baselines from the history.

    Overwrites ``features`` and ``cashier_baselines``. A measure column missing from the history
    is filled with 0, with a warning.
    """
    version = get_history_version(spark, data_dir)
    history = _read_history_with_all_measures(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    stored = outputs.snapshot("features").replace(
        features.feature_table(history), origin=version
    )
    outputs.snapshot("cashier_baselines").replace(
        cashier_baselines(stored), origin=version
    )
    return stored


def feature_table_parity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the legacy feature table that older models were trained on, for comparison.

    The void ratio has no zero guard and the z-score is always 0. Overwrites ``legacy_features_csv``.
    """
    legacy_df = features.build_legacy_feature_table(
        _read_history_with_all_measures(spark, data_dir)
    )
    snapshot = Outputs(spark, out_dir).snapshot("legacy_features_csv", CSV)
    return snapshot.replace(legacy_df.withColumnsRenamed(FILE_FIELDS)).toDF(
        *FEATURE_SCHEMA.names
    )


def cashier_weight_baselines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each cashier's weight variance mean and standard deviation to ``cashier_baselines``."""
    version = get_history_version(spark, data_dir)
    baselines = compute_history_baselines(
        read_table(spark, data_dir, "till_transactions")
    )
    return (
        Outputs(spark, out_dir)
        .snapshot("cashier_baselines")
        .replace(baselines, origin=version)
    )


def rolling_hour_all_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-hour rolling features per cashier, with equal values for tied timestamps."""
    sales = (
        read_table(spark, data_dir, "till_transactions")
        .filter(has_window_keys())
        .select(*ROLLING_SOURCE_COLUMNS)
    )
    rolling_df = trailing_hour.with_trailing_hour(sales, all_peers=True)
    return rolling_df.select("transaction_id", *ROLLING_COLUMNS)


def past_only_weight_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight variance z-scores from the cashier's earlier sales only, to avoid leakage."""
    return compute_point_in_time_zscores(
        read_table(spark, data_dir, "till_transactions")
    )


def weighted_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vector and class-balancing weight for each labelled sale."""
    history = read_table(spark, data_dir, "till_transactions")
    is_fraud = col("is_fraud") == 1
    imbalance_ratio = (
        history.filter(features.is_labelled())
        .select("transaction_id", "is_fraud")
        .distinct()
        .agg(try_divide(count_if(~is_fraud), count_if(is_fraud)))
        .scalar()
    )
    return (
        features.feature_table(history)
        .filter(features.is_labelled())
        .select(
            "transaction_id",
            "is_fraud",
            array(*features.model_inputs()).alias("model_inputs"),
            when(is_fraud, imbalance_ratio).otherwise(1.0).alias("class_weight"),
        )
    )


def request_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vector for each valid request, in model input order."""
    requests = load_valid_requests(spark, data_dir)
    return features.enrich(requests, serving_baselines(spark, data_dir)).select(
        "request_id",
        "transaction_id",
        col("weight_count").isNotNull().alias("known_cashier"),
        array(*features.model_inputs()).alias("model_inputs"),
    )


def _load_first_timed_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_table(spark, data_dir, "live_transactions").select(
        *ARRIVAL_ORDER, *ROLLING_SOURCE_COLUMNS
    )
    return materialize(first_arrivals(feed).filter(has_window_keys()))


def point_in_time_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each valid request's rolling features as of the time it was received."""
    valid_requests = load_valid_requests(spark, data_dir)
    requests, arrivals = concurrently(
        spark,
        lambda: materialize(
            valid_requests.select("request_id", "received_at", "cashier_id")
        ),
        lambda: _load_first_timed_arrivals(spark, data_dir),
    )
    feature_columns = (
        "rolling_txn_count",
        "rolling_void_count",
        "rolling_no_sale_rate",
    )
    return live_hour.get_rolling_features_at_request(requests, arrivals).select(
        "request_id", *(zero_if_null(name).alias(name) for name in feature_columns)
    )


def online_offline_feature_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find training-serving skew: live sales whose online and offline rolling counts differ."""
    arrivals = _load_first_timed_arrivals(spark, data_dir)

    def select_counts(rolling_df: DataFrame, prefix: str) -> DataFrame:
        counts = [
            zero_if_null(name).alias(name.replace("rolling", prefix))
            for name in ROLLING_COUNTS
        ]
        return rolling_df.select("transaction_id", *counts)

    online, offline = concurrently(
        spark,
        lambda: select_counts(
            live_hour.with_online_rolling_features(arrivals), "online"
        ),
        lambda: select_counts(trailing_hour.with_trailing_hour(arrivals), "offline"),
    )
    column_pairs = list(zip(online.columns[1:], offline.columns[1:]))
    return (
        online.join(offline, "transaction_id")
        .filter(reduce(or_, (col(left) != col(right) for left, right in column_pairs)))
        .select("transaction_id", *(name for pair in column_pairs for name in pair))
    )
