"""Running totals over a cashier's timeline, for frames that a window clause cannot express.

A sale's amounts are added when it enters a frame and subtracted when it leaves, so any frame sum
is a running total read at the right time. This costs one sort and lets :class:`Slices` split a
high-volume cashier at any point.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tillwatch.functions.numbers import zero_if_null
from tillwatch.operators.slices import Slices

AT, TURN, READS = "_at", "_turn", "_reads"


@dataclass(frozen=True)
class Event:
    """A timeline event generated for each row that matches ``where``.

    At microsecond ``at``, it adds the row's amounts multiplied by ``sign``, then emits the running
    totals if ``reads`` is set. Events with equal timestamps are applied in the order listed.
    """

    at: Column
    sign: int = 0
    reads: bool = False
    where: Column | bool = True


def explode_events(
    df: DataFrame,
    events: Sequence[Event],
    amounts: Mapping[str, Column],
    shared_cols: Sequence[str],
) -> DataFrame:
    """Explode each input row into one row per event, with signed amounts.

    Columns outside ``shared_cols`` are populated only on read events, to reduce shuffle size.
    """
    event_structs = [
        struct(
            event.at.alias(AT),
            lit(event_index).alias(TURN),
            lit(event.reads).alias(READS),
            lit(event.sign).alias("_sign"),
            lit(event.where).alias("_happens"),
        )
        for event_index, event in enumerate(events)
    ]
    payload_cols = [
        name for name in df.columns if name not in shared_cols and name not in amounts
    ]
    return (
        df.select("*", inline(array(*event_structs)))
        .filter("_happens")
        .select(
            *shared_cols,
            AT,
            TURN,
            READS,
            *(when(col(READS), col(name)).alias(name) for name in payload_cols),
            *(
                (col("_sign").cast("long") * zero_if_null(value)).alias(name)
                for name, value in amounts.items()
            ),
        )
    )


def compute_running_totals(
    df: DataFrame,
    id_col: str,
    events: Sequence[Event],
    amounts: Mapping[str, Column],
    *,
    like: DataFrame | None = None,
    repeats: bool = False,
) -> DataFrame:
    """Return one row per read event with the cashier's running totals of ``amounts``.

    Ties on timestamp and event are broken by ``id_col``. See :class:`Slices` for ``like`` and
    ``repeats``.
    """
    shared_cols = ["cashier_id", id_col]
    timeline_df = explode_events(df, events, amounts, shared_cols)
    sampling_df = (
        timeline_df if like is None else explode_events(like, events, {}, shared_cols)
    )
    slices = Slices(sampling_df, ["cashier_id"], [AT, TURN, id_col])
    totals_df = slices.scan(
        timeline_df, running={name: col(name) for name in amounts}, repeats=repeats
    )
    return totals_df.filter(READS).drop(AT, TURN, READS)
