"""The feature table and the nine model inputs, computed identically for training and serving."""

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, try_divide, when

from tillwatch.functions.numbers import finite_or_null, zero_if_null
from tillwatch.operators.baselines import (
    finalize_baselines,
    weight_aggregates,
    weight_zscore,
)
from tillwatch.operators.lookups import Lookup
from tillwatch.operators.trailing_hour import with_trailing_hour
from tillwatch.schemas import FEATURE_SCHEMA, MODEL_INPUTS

log = logging.getLogger(__name__)


def is_labelled() -> Column:
    """Return true for sales that an audit labelled as fraudulent or legitimate."""
    return col("is_fraud").isin(0, 1)


def with_finite_measures(sales: DataFrame) -> DataFrame:
    """Replace NaN and infinite measures with null."""
    return sales.withColumns(
        {name: finite_or_null(name) for name in ("total_amount", "weight_variance")}
    )


def fill_missing_columns(df: DataFrame, column_names: Iterable[str]) -> DataFrame:
    """Add the given feature columns as 0 where missing from ``df``, logging a warning for each."""
    missing = [name for name in column_names if name not in df.columns]
    for name in missing:
        log.warning("Column %s is absent and is filled with 0", name)
    return df.withColumns(
        {name: lit(0).cast(FEATURE_SCHEMA[name].dataType) for name in missing}
    )


def select_feature_columns(df: DataFrame) -> DataFrame:
    """Select the feature table columns in schema order, filling missing ones with 0."""
    return fill_missing_columns(df, FEATURE_SCHEMA.names).select(*FEATURE_SCHEMA.names)


def void_item_ratio() -> Column:
    """Return voids per item: 0 for an empty basket or a refund, null if either count is null."""
    voids = col("void_count")
    items = col("item_count")
    return when(items > 0, voids / items).when(
        items.isNotNull() & voids.isNotNull(), 0.0
    )


def _with_ratio_and_zscore(sales: DataFrame) -> DataFrame:
    return sales.withColumns(
        {
            "void_item_ratio": void_item_ratio(),
            "weight_variance_zscore": weight_zscore(),
        }
    )


def enrich(sales: DataFrame, baselines: Lookup) -> DataFrame:
    """Add the cashier's stored baseline, the z-score and the void ratio to a batch or stream."""
    return _with_ratio_and_zscore(baselines.join(with_finite_measures(sales)))


def feature_table(history: DataFrame) -> DataFrame:
    """Build one feature row per distinct sale, with z-scores against baselines from ``history``.

    The baselines reuse the trailing-hour shuffle, which avoids a join on cashier.
    """
    rolling_df = with_trailing_hour(
        with_finite_measures(history), per_cashier=weight_aggregates()
    )
    return select_feature_columns(
        _with_ratio_and_zscore(finalize_baselines(rolling_df))
    )


def build_legacy_feature_table(history: DataFrame) -> DataFrame:
    """Build the feature table used to train older models: unguarded void ratio and no z-score."""
    rolling_df = with_trailing_hour(with_finite_measures(history))
    ratio = try_divide("void_count", "item_count")
    return select_feature_columns(rolling_df.withColumn("void_item_ratio", ratio))


def model_inputs(zeroed: Iterable[str] = ()) -> list[Column]:
    """Return the model input columns as finite doubles; missing and ``zeroed`` inputs become 0."""
    return [
        (
            lit(0.0)
            if name in zeroed
            else zero_if_null(finite_or_null(col(name).cast("double")))
        ).alias(name)
        for name in MODEL_INPUTS
    ]
