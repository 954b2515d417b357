"""Ingestion jobs that parse raw input into typed tables and quarantine malformed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, count_if, struct, when

from tillwatch.functions.times import to_epoch_day
from tillwatch.operators.arrivals import (
    ARRIVAL_ORDER,
    get_latest_arrivals,
    get_pending_arrivals,
    without_copies,
)
from tillwatch.schemas import TRANSACTION_SCHEMA
from tillwatch.scratch import cached, materialize
from tillwatch.session import concurrently, repartition_small_scan
from tillwatch.sources.catalog import require_table, read_table, get_table_version
from tillwatch.sources.live_files import parse_live_files
from tillwatch.sources.score_requests import (
    accepted_requests,
    parse_requests,
    rejected_requests,
)
from tillwatch.sources.tables import Outputs
from tillwatch.sources.till_exports import (
    select_accepted_lines,
    parse_export_lines,
    select_rejected_lines,
)

__all__ = [
    "load_till_exports",
    "quarantine_export_lines",
    "load_live_files",
    "validate_score_requests",
    "upsert_live_into_history",
]

_LINE_KEY = ("file_name", "line_no")


def _read_parsed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_export_lines(read_table(spark, data_dir, "till_export_lines"))


def load_till_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the tills' CSV exports into a typed table, one row per valid line.

    Overwrites ``exported_transactions`` and appends rejected lines to ``export_quarantine``.
    """
    outputs = Outputs(spark, out_dir)
    with cached(_read_parsed_exports(spark, data_dir)) as parsed:
        transactions, _ = concurrently(
            spark,
            lambda: outputs.snapshot("exported_transactions").replace(
                select_accepted_lines(parsed)
            ),
            lambda: outputs.appended("export_quarantine").append_new(
                select_rejected_lines(parsed), _LINE_KEY
            ),
        )
    return transactions


def quarantine_export_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one row per invalid export line, with all its rejection reasons.

    Only appends to ``export_quarantine``, so a batch can be validated before it is loaded.
    """
    parsed = _read_parsed_exports(spark, data_dir)
    quarantine = Outputs(spark, out_dir).appended("export_quarantine")
    quarantine.append_new(select_rejected_lines(parsed), _LINE_KEY)
    return quarantine.read()


def load_live_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the JSON replay files as typed transactions, one row per array element.

    Appends files that have not been loaded yet to ``file_transactions``. The names of files that
    are not a single JSON array are recorded in ``unreadable_files``.
    """
    outputs = Outputs(spark, out_dir)
    target = outputs.appended("file_transactions")
    quarantine = outputs.appended("unreadable_files")
    new_files = target.unseen(
        repartition_small_scan(read_table(spark, data_dir, "live_files")), ["file_name"]
    )
    with cached(parse_live_files(new_files)) as parsed:
        elements = parsed.filter(col("element_no").isNotNull())
        malformed_files = parsed.filter(~col("readable")).select("file_name")
        concurrently(
            spark,
            lambda: target.append(
                elements.select("file_name", "element_no", *TRANSACTION_SCHEMA.names)
            ),
            lambda: quarantine.append_new(malformed_files, ["file_name"]),
        )
    return target.read()


def validate_score_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each request against the request schema and list its invalid fields.

    Overwrites ``accepted_requests`` and ``rejected_requests`` and reports their row counts.
    """
    outputs = Outputs(spark, out_dir)
    with cached(
        parse_requests(
            repartition_small_scan(read_table(spark, data_dir, "score_requests"))
        )
    ) as parsed:
        totals = parsed.agg(
            count_if("accepted").alias("accepted"),
            count_if(~col("accepted")).alias("rejected"),
            count("*").alias("total"),
        )
        accepted, rejected, _ = concurrently(
            spark,
            lambda: outputs.snapshot("accepted_requests").replace(
                accepted_requests(parsed)
            ),
            lambda: outputs.snapshot("rejected_requests").replace(
                rejected_requests(parsed)
            ),
            lambda: outputs.report("request_counts", totals),
        )
    all_requests = accepted.unionByName(rejected, allowMissingColumns=True)
    return all_requests.select(
        "request_id",
        "transaction_id",
        col("reasons").isNull().alias("accepted"),
        coalesce("reasons", array()).alias("reasons"),
    )


def upsert_live_into_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the live feed into the history; a transaction's latest arrival replaces its whole row.

    ``merged_history`` is partitioned by day, and only changed partitions are rewritten. It tracks
    previously merged arrivals, so the feed can be batched or replayed. Downstream jobs read it as
    the directory's history. ``merge_result`` compares each row with the source history.
    """
    outputs = Outputs(spark, out_dir)
    source_args = spark, data_dir, "till_transactions", outputs.path("merged_history")
    history_version = get_table_version(*source_args)
    history = require_table(*source_args).read(spark.read)
    arrivals = read_table(spark, data_dir, "live_transactions")
    table = outputs.partitioned("merged_history", to_epoch_day("txn_ts"))
    if table.origin() == history_version:
        pending = materialize(get_pending_arrivals(arrivals, table.read()))
        matched_history = history.join(
            pending.select("transaction_id"), "transaction_id", "left_semi"
        )
        table.upsert(
            materialize(_merge_arrivals(matched_history, pending)), "transaction_id"
        )
    else:
        if table.exists():
            applied_arrivals = table.read().filter(col("arrival_id").isNotNull())
            arrivals = arrivals.unionByName(applied_arrivals.drop("merge_result"))
        table.replace(_merge_arrivals(history, arrivals), origin=history_version)
    return table.read().drop(*ARRIVAL_ORDER)


def _merge_arrivals(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    value_columns = [
        name for name in TRANSACTION_SCHEMA.names if name != "transaction_id"
    ]
    old, new = col("old"), col("new")
    merge_result = (
        when(old.isNull(), "inserted")
        .when(new.isNull() | (new == old), "unchanged")
        .otherwise("updated")
    )
    latest_arrivals = get_latest_arrivals(arrivals).select(
        "transaction_id", struct(*value_columns).alias("new"), *ARRIVAL_ORDER
    )
    return (
        without_copies(history)
        .select("transaction_id", struct(*value_columns).alias("old"))
        .join(latest_arrivals, "transaction_id", "full")
        .withColumns({"current": coalesce(new, old), "merge_result": merge_result})
        .select("transaction_id", "current.*", "merge_result", *ARRIVAL_ORDER)
    )
