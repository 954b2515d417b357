"""Consolidate all sales sources into one deduplicated history for training."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    row_number,
    when,
)

from tillwatch.operators.features import model_inputs, with_finite_measures
from tillwatch.operators.lookups import Lookup
from tillwatch.plans.features import build_feature_store
from tillwatch.schemas import MEASURES, TRANSACTION_SCHEMA
from tillwatch.scratch import materialize
from tillwatch.session import concurrently, repartition_small_scan
from tillwatch.sources.catalog import require_table, read_table
from tillwatch.sources.live_files import parse_live_files
from tillwatch.sources.tables import Outputs
from tillwatch.sources.till_exports import (
    select_accepted_lines,
    parse_export_lines,
    select_rejected_lines,
)

__all__ = ["consolidate_sales_history"]

# Maps each source to its table, in ascending order of precedence.
SOURCES = {
    "history": "till_transactions",
    "exports": "till_export_lines",
    "files": "live_files",
    "feed": "live_transactions",
}

# Deduplication keeps the version of each sale that sorts highest on these columns.
_PRECEDENCE = ("source_rank", "delivered_at", "file_name", "position")


def _tag_source_versions(
    source: str, sales: DataFrame, **precedence_cols: str
) -> DataFrame:
    return sales.select(
        *TRANSACTION_SCHEMA.names,
        lit(source).alias("source_name"),
        lit(list(SOURCES).index(source)).alias("source_rank"),
        *(col(column).alias(name) for name, column in precedence_cols.items()),
    )


def _build_quarantine_records(lines_df: DataFrame, elements_df: DataFrame) -> DataFrame:
    """Combine rejected lines, unreadable files (position -1) and elements with no transaction ID."""
    bad_lines_df = select_rejected_lines(lines_df).withColumnRenamed(
        "line_no", "position"
    )
    is_missing_id = col("element_no").isNotNull() & col("transaction_id").isNull()
    bad_elements_df = elements_df.filter(is_missing_id | ~col("readable")).select(
        "file_name",
        coalesce("element_no", lit(-1)).alias("position"),
        array(when(is_missing_id, "transaction_id").otherwise("file")).alias("reasons"),
        lit("files").alias("source_name"),
    )
    return bad_lines_df.withColumn("source_name", lit("exports")).unionByName(
        bad_elements_df, True
    )


def consolidate_sales_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the history, CSV exports, replay files and live feed into one history with features.

    Sales are upserted as whole records, by source precedence and then by latest delivery. Writes
    ``till_transactions``, ``features`` and ``cashier_baselines`` to the output directory for the
    downstream split and training jobs, and appends invalid records to ``delivery_quarantine``.
    Previously merged deliveries are retained, so out-of-order and duplicate deliveries are safe.
    """
    outputs = Outputs(spark, out_dir)
    target_table = outputs.snapshot("till_transactions")
    history_table = require_table(
        spark, data_dir, SOURCES["history"], outputs.path("till_transactions")
    )
    exports_df, files_df, feed_df = (
        read_table(spark, data_dir, t) for t in list(SOURCES.values())[1:]
    )
    lines_df, elements_df, landed_at_lookup = concurrently(
        spark,
        lambda: materialize(parse_export_lines(exports_df)),
        lambda: materialize(parse_live_files(repartition_small_scan(files_df))),
        lambda: Lookup(files_df.select("file_name", "landed_at"), "file_name"),
    )
    file_sales_df = landed_at_lookup.join(
        elements_df.filter(col("transaction_id").isNotNull())
    )
    version_dfs = [
        _tag_source_versions("history", history_table.read(spark.read)),
        _tag_source_versions(
            "exports",
            select_accepted_lines(lines_df),
            file_name="file_name",
            position="line_no",
        ),
        _tag_source_versions(
            "files",
            file_sales_df,
            delivered_at="landed_at",
            file_name="file_name",
            position="element_no",
        ),
        _tag_source_versions(
            "feed", feed_df, delivered_at="arrived_at", position="arrival_id"
        ),
    ]
    if target_table.exists():
        version_dfs.append(target_table.read().filter(col("source_rank") > 0))

    combined_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), version_dfs
    )
    dedup_window = Window.partitionBy("transaction_id").orderBy(
        *map(desc_nulls_last, _PRECEDENCE)
    )
    deduped_df = combined_df.withColumn(
        "_place", row_number().over(dedup_window)
    ).filter("_place = 1")
    quarantine = outputs.appended("delivery_quarantine")
    key_cols = ["source_name", "file_name", "position"]
    snapshot_df, _ = concurrently(
        spark,
        lambda: target_table.replace(with_finite_measures(deduped_df.drop("_place"))),
        lambda: quarantine.append_new(
            _build_quarantine_records(lines_df, elements_df), key_cols
        ),
    )
    features_df = build_feature_store(spark, outputs.root, outputs.root)
    return features_df.join(
        snapshot_df.select("transaction_id", "source_name"), "transaction_id"
    ).select(
        *("transaction_id", "source_name", "cashier_id", "txn_ts", "is_fraud"),
        *MEASURES,
        *model_inputs()[len(MEASURES) :],
    )
