"""Per-cashier rolling training features over each sale's trailing hour, (t - 1 hour, t].

A sliding window re-aggregates its whole frame for every row. This module instead subtracts two
running totals, all sales so far minus those at least an hour old, so the cost is independent of
the frame size. Deduplication and both totals share one shuffle.

A cashier with too many sales for one task is split into time slices. Each slice then also receives
*overlap rows*, which represent sales from other slices that fall within its windows. When slices
span more than an hour, these are replicated inline before the shuffle. Shorter slices, and peers
(sales with the same timestamp) in later slices, require a separate pass.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    inline,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.numbers import zero_if_null
from tillwatch.functions.times import HOUR, to_micros
from tillwatch.operators.slices import IS_HOME_SLICE, SLICE, Slices

ROLLING_COUNTS = ("rolling_txn_count", "rolling_void_count", "rolling_no_sale_count")
ROLLING_COLUMNS = (*ROLLING_COUNTS, "rolling_no_sale_rate")

# All input columns needed to compute the rolling columns.
ROLLING_SOURCE_COLUMNS = (
    "transaction_id",
    "cashier_id",
    "txn_ts",
    "void_count",
    "no_sale_count",
)

_SOLD, _TURN = "_sold", "_turn"
_ORDER = (_SOLD, _TURN, "transaction_id")

# At equal timestamps, window boundaries sort before sales.
_EDGE, _SALE = 0, 1


def has_window_keys() -> Column:
    """Check for a cashier and timestamp. Sales missing either have no window and count in none."""
    return col("cashier_id").isNotNull() & col("txn_ts").isNotNull()


def rolling_amounts() -> dict[str, Column]:
    """Return each sale's contribution to the rolling totals."""
    return {
        "_sales": lit(1),
        "_voids": col("void_count"),
        "_voids_known": col("void_count").isNotNull().cast("int"),
        "_no_sales": col("no_sale_count"),
        "_no_sales_known": col("no_sale_count").isNotNull().cast("int"),
    }


def as_rolling_columns(
    totals_df: DataFrame, is_valid: Column | bool = True
) -> DataFrame:
    """Convert the totals of :func:`rolling_amounts` to the rolling feature columns.

    A count that is null throughout the window stays null.
    """
    is_valid = lit(is_valid)
    no_sale_count = when(is_valid & (col("_no_sales_known") > 0), col("_no_sales"))
    return totals_df.withColumns(
        {
            "rolling_txn_count": when(is_valid, col("_sales")),
            "rolling_void_count": when(
                is_valid & (col("_voids_known") > 0), col("_voids")
            ),
            "rolling_no_sale_count": no_sale_count,
            "rolling_no_sale_rate": try_divide(no_sale_count, "_sales"),
        }
    ).drop(*rolling_amounts())


def with_trailing_hour(
    sales: DataFrame,
    *,
    all_peers: bool = False,
    per_cashier: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Deduplicate ``sales`` and add the rolling columns. Scans ``sales`` more than once.

    Among sales with the same timestamp, each sale's window includes those with a ``transaction_id``
    up to its own, or all of them with ``all_peers``. ``per_cashier`` specifies aggregates over all
    of a cashier's sales to compute in the same shuffle.
    """
    per_cashier = per_cashier or {}
    timed_df, slices = _slice_timed_sales(sales, all_peers)
    amounts, overlap_df, window_end = rolling_amounts(), None, ()
    if slices.has_cuts and (all_peers or slices.has_cuts_within(HOUR)):
        overlap_df = _build_overlap_rows(timed_df, slices, all_peers)
        amounts = {
            name: coalesce(f"_visit.{name}", amount) for name, amount in amounts.items()
        }
    elif slices.has_cuts:
        window_end = (
            when(has_window_keys(), col(_SOLD) + HOUR),
            lit(_EDGE),
            col("transaction_id"),
        )

    row_window = slices.window()
    time_window = slices.window(_SOLD)
    start = Window.unboundedPreceding
    running_window = (
        time_window.rangeBetween(start, 0)
        if all_peers
        else row_window.rowsBetween(start, 0)
    )
    # Null timestamps sort first, so those sales are in both frames and cancel out.
    expired_window = time_window.rangeBetween(start, -HOUR)
    full_window = row_window.rowsBetween(start, Window.unboundedFollowing)
    rolling_sums = {
        name: F.sum(amount).over(running_window)
        - zero_if_null(F.sum(amount).over(expired_window))
        for name, amount in amounts.items()
    }
    totals_df = slices.divide(
        timed_df, repeats=True, visitors=overlap_df, reach=window_end
    ).withColumns(
        rolling_sums
        | {name: aggregate.over(full_window) for name, aggregate in per_cashier.items()}
    )
    if slices.has_cuts:
        totals_df = totals_df.filter(
            col(IS_HOME_SLICE) if window_end else col("_visit").isNull()
        )
    if slices.has_cuts and per_cashier:
        totals_df = _merge_cross_slice_aggregates(
            totals_df, slices.cut_rows(timed_df, repeats=True), per_cashier
        )
    features_df = as_rolling_columns(totals_df, has_window_keys())
    return features_df.select(*sales.columns, *ROLLING_COLUMNS, *per_cashier)


def _slice_timed_sales(sales: DataFrame, all_peers: bool) -> tuple[DataFrame, Slices]:
    """Add the sort columns and build slices from both sales and window boundaries.

    Boundaries count towards the load because a spike in sales causes a spike in overlap rows in
    the following hour.
    """
    timed_df = sales.withColumns({_SOLD: to_micros("txn_ts"), _TURN: lit(_SALE)})
    events = [(0, _SALE), (HOUR, _EDGE), *([(0, _EDGE)] if all_peers else [])]
    event_structs = [
        struct(lit(offset).alias("gap"), lit(kind).alias(_TURN))
        for offset, kind in events
    ]
    events_df = timed_df.select(
        "cashier_id", "transaction_id", _SOLD, inline(array(*event_structs))
    )
    events_df = events_df.withColumn(_SOLD, col(_SOLD) + col("gap"))
    return timed_df, Slices(events_df, ["cashier_id"], _ORDER)


def _build_overlap_rows(
    timed_df: DataFrame, slices: Slices, all_peers: bool
) -> DataFrame:
    """Build overlap rows for sales that contribute to windows outside their ``home`` slice.

    A sale is replicated only to the ``first`` and ``last`` slice it affects. In intermediate slices
    it contributes to every row, so one subtotal replaces all sales with the same slice span.
    """
    sale_micros = col(_SOLD)
    tiebreakers = (lit(_EDGE), col("transaction_id"))
    sales = slices.cut_rows(timed_df.filter(has_window_keys())).withColumnRenamed(
        SLICE, "home"
    )
    sales = slices.with_number(sales, "last", sale_micros + HOUR, *tiebreakers)
    if all_peers:
        sales = slices.with_number(sales, "first", sale_micros, *tiebreakers)
    else:
        sales = sales.withColumn("first", col("home"))

    span_cols = ["first", "home", "last"]
    amounts = rolling_amounts()
    cross_slice_df = (
        sales.filter(col("first") < col("last"))
        .withColumns(amounts)
        .select("cashier_id", *_ORDER, *span_cols, *amounts)
        .distinct()
    )
    endpoints_df = cross_slice_df.withColumn(SLICE, explode(array("first", "last")))
    subtotals_df = (
        cross_slice_df.groupBy("cashier_id", *span_cols)
        .agg(F.min(_SOLD).alias(_SOLD), *(F.sum(name).alias(name) for name in amounts))
        # Each subtotal needs a unique sort key, or it would be dropped as a duplicate.
        .withColumns({_TURN: lit(_EDGE), "transaction_id": concat_ws("-", *span_cols)})
        .withColumn(SLICE, explode(sequence("first", "last")))
        .filter(~col(SLICE).isin(col("first"), col("last")))
    )
    return (
        endpoints_df.unionByName(subtotals_df)
        .filter(col(SLICE) != col("home"))
        .select("cashier_id", SLICE, *_ORDER, struct(*amounts).alias("_visit"))
    )


def _merge_cross_slice_aggregates(
    df: DataFrame, split_df: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Replace per-slice aggregates with full aggregates for cashiers that were split.

    The broadcast is small because there are fewer split cashiers than slices.
    """
    agg_struct = struct(*(value.alias(name) for name, value in aggregates.items()))
    cashier_aggs_df = split_df.groupBy("cashier_id").agg(agg_struct.alias("_complete"))
    is_unsplit = col("_complete").isNull()
    return df.join(broadcast(cashier_aggs_df), "cashier_id", "left").withColumns(
        {
            n: when(is_unsplit, col(n)).otherwise(col(f"_complete.{n}"))
            for n in aggregates
        }
    )
