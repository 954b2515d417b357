"""Deduplication and upserts for resent and corrected transactions in the live feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, lit, row_number, struct

ARRIVAL_ORDER = ("arrived_at", "arrival_id")


def _deduplicate_by_transaction(arrivals: DataFrame, order_by: list) -> DataFrame:
    # Spark keeps each task's top row per key before the shuffle, so bursts of resends stay local.
    row_num = row_number().over(Window.partitionBy("transaction_id").orderBy(*order_by))
    return (
        arrivals.withColumn("_place", row_num).filter(col("_place") == 1).drop("_place")
    )


def without_copies(sales: DataFrame) -> DataFrame:
    """Deduplicate by transaction ID. Unlike ``distinct``, a join on it can reuse the shuffle."""
    return _deduplicate_by_transaction(sales, ["transaction_id"])


def first_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return the earliest arrival of each transaction."""
    return _deduplicate_by_transaction(arrivals, list(ARRIVAL_ORDER))


def get_latest_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return the latest arrival of each transaction. Null arrival columns sort as oldest."""
    return _deduplicate_by_transaction(
        arrivals, [desc_nulls_last(name) for name in ARRIVAL_ORDER]
    )


def upsert_arrivals(target_df: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Upsert ``arrivals`` into ``target_df``, keeping the latest row per transaction.

    The result retains ``arrived_at`` and ``arrival_id``. When it is reused as ``target_df``, only
    later arrivals overwrite its rows, so applying batches is idempotent and order-independent.
    """
    return get_latest_arrivals(
        target_df.unionByName(arrivals, allowMissingColumns=True)
    )


def get_pending_arrivals(arrivals: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return each transaction's latest arrival, unless ``target_df`` has it or a later one."""
    version = struct(*ARRIVAL_ORDER)
    applied_df = target_df.filter(col("arrival_id").isNotNull())
    return (
        get_latest_arrivals(arrivals)
        .join(
            applied_df.select("transaction_id", version.alias("_applied")),
            "transaction_id",
            "left",
        )
        .filter(col("_applied").isNull() | (version > col("_applied")))
        .drop("_applied")
    )


def with_null_arrival_columns(sales: DataFrame) -> DataFrame:
    """Add null ``arrived_at`` and ``arrival_id`` so historical sales match the stored schema."""
    null_cols = (lit(None).cast(data_type) for data_type in ("timestamp_ntz", "long"))
    return sales.withColumns(dict(zip(ARRIVAL_ORDER, null_cols)))
