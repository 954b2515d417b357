"""DataFrame utilities shared by the corpus operators."""

import math
import uuid
from collections.abc import Callable, Mapping
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, xxhash64

from tillwatch.operators.lookups import fits_broadcast
from tillwatch.scratch import materialize, temporary_steps

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-row overhead in a join's hash table, in addition to eight bytes per numeric column.
_HASHED_ROW_BYTES = 80


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up the upstream shuffle files.

    Spark would otherwise keep those files until garbage collection runs. If the session already
    configures shuffle cleanup, that setting is respected.
    """
    conf = rows.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        return materialize(rows)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_CONF)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete the intermediate tables it wrote."""
    outer_context = copy_context()
    with temporary_steps(spark):
        return outer_context.run(store, build_df())


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def left_join_null_safe(
    rows: DataFrame, keys: Mapping[str, Column], lookup: DataFrame
) -> DataFrame:
    """Left join ``rows`` to ``lookup``, adding the non-key columns of ``lookup``.

    ``keys`` maps each join key column in ``lookup`` to an expression over ``rows``. Null keys match
    each other, and unmatched rows get nulls. The join shares no shuffle with upstream or downstream
    operations, which leaves AQE free to split skewed keys.
    """
    struct_col = temp_column_name()
    left_keys = {temp_column_name(): key for key in keys.values()}
    conditions = [
        col(left).eqNullSafe(col(struct_col)[right])
        for left, right in zip(left_keys, keys)
    ]
    joined = rows.withColumns(left_keys).join(
        lookup.select(struct("*").alias(struct_col)), conditions, "left"
    )
    value_cols = {
        name: col(struct_col)[name] for name in lookup.columns if name not in keys
    }
    return joined.withColumns(value_cols).drop(struct_col, *left_keys)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a join hint to a materialized table of numeric columns, such as ids.

    Triggers a count to estimate its size. If it fits ``spark.tillwatch.maxBroadcastBytes``, it is
    broadcast to avoid shuffling the wide rows on the other side of the join. A larger table uses a
    sort-merge join, whose skewed partitions AQE can split.
    """
    size_bytes = df.count() * (_HASHED_ROW_BYTES + 8 * len(df.columns))
    return df.hint(
        "broadcast" if fits_broadcast(df.sparkSession, size_bytes) else "merge"
    )


def sample_rows(rows: DataFrame, key: str, limit: int, seed: int) -> DataFrame:
    """Sample at most ``limit`` random rows, independent of partitioning if ``key`` is unique."""
    key_hash = xxhash64(key, lit(seed))
    # Pre-filter so that only slightly more rows than needed reach the single top-N task.
    fraction = (limit + 6 * math.sqrt(limit) + 20) / max(rows.count(), 1)
    return (
        rows.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, key)
        .limit(limit)
    )
