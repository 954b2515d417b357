"""Input table schemas and the column lists shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_TIME = TimestampNTZType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_MEASURE_FIELDS = {
    "item_count": _INT,
    "total_amount": _DOUBLE,
    "void_count": _INT,
    "no_sale_count": _INT,
    "weight_variance": _DOUBLE,
}
_SALE_FIELDS = {"transaction_id": _TEXT, "cashier_id": _TEXT, "txn_ts": _TIME}

MEASURES = tuple(_MEASURE_FIELDS)
ROLLING_INPUTS = ("rolling_void_count", "rolling_no_sale_rate")

# Feature columns for both models, in the order used for training.
MODEL_INPUTS = (*MEASURES, *ROLLING_INPUTS, "void_item_ratio", "weight_variance_zscore")

TRANSACTION_SCHEMA = _build_schema(**_SALE_FIELDS, **_MEASURE_FIELDS, is_fraud=_INT)

# CSV and JSON files store txn_ts as "timestamp"; every other column keeps its name.
FILE_FIELDS = {
    name: "timestamp" if name == "txn_ts" else name for name in TRANSACTION_SCHEMA.names
}

REQUEST_SCHEMA = _build_schema(
    transaction_id=_TEXT,
    cashier_id=_TEXT,
    **_MEASURE_FIELDS,
    rolling_void_count=_DOUBLE,
    rolling_no_sale_rate=_DOUBLE,
)

FEATURE_SCHEMA = _build_schema(
    **_SALE_FIELDS,
    is_fraud=_INT,
    **_MEASURE_FIELDS,
    rolling_void_count=_LONG,
    rolling_no_sale_count=_LONG,
    rolling_no_sale_rate=_DOUBLE,
    void_item_ratio=_DOUBLE,
    weight_variance_zscore=_DOUBLE,
)

TREE_NODE_SCHEMA = _build_schema(
    feature=_TEXT,
    threshold=_DOUBLE,
    left_node=_INT,
    right_node=_INT,
    leaf_value=_DOUBLE,
    leaf_size=_INT,
)

_RUN_SETTINGS_FIELDS = {
    "tree_count": _INT,
    "max_depth": _INT,
    "learning_rate": _DOUBLE,
    "contamination": _DOUBLE,
    "imbalance_ratio": _DOUBLE,
}

RUN_LEDGER_SCHEMA = _build_schema(
    run_id=_LONG,
    started_at=_TIME,
    **_RUN_SETTINGS_FIELDS,
    average_precision=_DOUBLE,
    mean_integrity_fraud=_DOUBLE,
    mean_integrity_legit=_DOUBLE,
)

TABLE_SCHEMAS = {
    "till_transactions": TRANSACTION_SCHEMA,
    "till_export_lines": _build_schema(file_name=_TEXT, line_no=_LONG, line_text=_TEXT),
    "live_transactions": _build_schema(
        arrival_id=_LONG,
        arrived_at=_TIME,
        **_SALE_FIELDS,
        **_MEASURE_FIELDS,
        is_fraud=_INT,
    ),
    "live_files": _build_schema(file_name=_TEXT, landed_at=_TIME, file_text=_TEXT),
    "score_requests": _build_schema(
        request_id=_LONG, received_at=_TIME, request_body=_TEXT
    ),
    "service_calls": _build_schema(
        call_id=_LONG,
        called_at=_TIME,
        logged_at=_TIME,
        instance_id=_TEXT,
        route=_TEXT,
        http_status=_INT,
        latency_ms=_DOUBLE,
        transaction_id=_TEXT,
        cashier_id=_TEXT,
        fraud_prob=_DOUBLE,
        anomaly_score=_DOUBLE,
    ),
    "metric_samples": _build_schema(
        instance_id=_TEXT,
        metric_name=_TEXT,
        series_label=_TEXT,
        scraped_at=_TIME,
        counter_value=_DOUBLE,
    ),
    "holdout_scores": _build_schema(
        run_id=_LONG,
        transaction_id=_TEXT,
        cashier_id=_TEXT,
        item_count=_INT,
        total_amount=_DOUBLE,
        is_fraud=_INT,
        fraud_prob=_DOUBLE,
        anomaly_score=_DOUBLE,
    ),
    "features": FEATURE_SCHEMA,
    "cashier_baselines": _build_schema(
        cashier_id=_TEXT,
        weight_count=_LONG,
        cashier_mean_weight_var=_DOUBLE,
        cashier_std_weight_var=_DOUBLE,
    ),
    "training_runs": _build_schema(
        run_id=_LONG,
        started_at=_TIME,
        stage=_TEXT,
        **_RUN_SETTINGS_FIELDS,
        forest_offset=_DOUBLE,
        forest_sample_size=_INT,
        # The run's stage before each promotion that has not been rolled back.
        earlier_stages=ArrayType(_TEXT),
    ),
    "model_trees": _build_schema(
        tree_id=_LONG, run_id=_LONG, model_kind=_TEXT, nodes=ArrayType(TREE_NODE_SCHEMA)
    ),
}
