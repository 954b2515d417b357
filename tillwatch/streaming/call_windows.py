"""Exact event-time window counts over the scoring service's access log stream."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence

from tillwatch.functions.times import (
    DAY,
    HOUR,
    to_epoch_day,
    floor_to,
    from_micros,
    is_late,
    to_epoch_period,
    to_micros,
)
from tillwatch.session import concurrently
from tillwatch.sources.tables import Outputs
from tillwatch.streaming.runner import TriggerConfig, for_each_batch


def for_each_deduplicated_batch(
    access_log: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    out: Outputs,
    name: str,
    pace: TriggerConfig,
) -> None:
    """Pass each logged call to ``on_batch`` once, however late or often it arrives.

    Duplicates share the same ``logged_at``, so ``<name>/seen_calls`` partitions the seen ids by log
    hour and a micro-batch reads only the partitions for its own hours. No watermark is needed.
    """
    seen_calls = out.partitioned(
        f"{name}/seen_calls", to_epoch_period(to_micros("logged_at"), HOUR)
    )

    def deduplicate(batch_df: DataFrame) -> DataFrame:
        calls = batch_df.dropDuplicates(["call_id"])
        if not seen_calls.exists():
            return calls
        return calls.join(
            seen_calls.read(seen_calls.parts_of(batch_df)), "call_id", "left_anti"
        )

    def process_batch(calls: DataFrame, batch_id: int) -> None:
        if not seen_calls.has_batch(batch_id):
            on_batch(calls, batch_id)
            seen_calls.append(calls.select("call_id", "logged_at"), batch_id)

    for_each_batch(access_log, process_batch, out, name, pace, deduplicate)


class CallWindowAggregator:
    """Aggregates calls over ``called_at`` windows, with ``duration`` and ``slide`` in microseconds.

    ``counters`` are additive aggregates computed alongside ``calls``. ``finalize`` turns their
    totals per ``window_start`` into output rows. Partial sums per slide go to ``<name>/steps``.
    """

    def __init__(
        self,
        out: Outputs,
        name: str,
        counters: Sequence[Column],
        finalize: Callable[[DataFrame], DataFrame],
        duration: int,
        slide: int | None = None,
    ):
        self._out = out
        self._name = name
        self._counters = counters
        self._present = finalize
        self._span = duration
        self._step = slide or duration
        self._steps = out.partitioned(
            f"{name}/steps", to_epoch_period(col("step"), DAY)
        )
        self._windows = out.partitioned(f"{name}/windows", to_epoch_day("window_start"))

    def track(self, access_log: DataFrame, pace: TriggerConfig) -> DataFrame:
        """Aggregate the access log stream and return ``<name>/windows``.

        After each micro-batch, that table holds each window once, covering all calls up to and
        including that batch. Late calls are counted only in ``reports/<name>_late_calls``.
        """
        for_each_deduplicated_batch(
            access_log, self._count, self._out, self._name, pace
        )
        return self._windows.read()

    def _count(self, calls: DataFrame, batch_id: int) -> None:
        is_late_call = is_late("called_at", "logged_at")
        late_report = self._out.snapshot(f"reports/{self._name}_late_calls")
        late_count = calls.agg(count_if(is_late_call).alias("late_calls"))
        step = floor_to(to_micros("called_at"), self._step).alias("step")
        partial_sums = (
            calls.filter(~is_late_call)
            .groupBy(step)
            .agg(count("*").alias("calls"), *self._counters)
        )
        concurrently(
            self._out.spark,
            lambda: self._publish(partial_sums, batch_id),
            lambda: late_report.add_counts(late_count, [], batch_id),
        )

    def _publish(self, partial_sums: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's partial sums and recompute the windows of the affected days."""
        self._steps.append(partial_sums, batch_id)
        if self._windows.has_batch(batch_id):
            return
        days = self._windows.parts_of(self._in_windows(partial_sums))
        steps = self._steps.read({*days, *(day + 1 for day in days)})
        totals = [
            F.sum(name).alias(name) for name in partial_sums.columns if name != "step"
        ]
        windows = self._in_windows(steps).filter(
            to_epoch_day("window_start").isin(days)
        )
        self._windows.replace(
            self._present(windows.groupBy("window_start").agg(*totals)), days
        )

    def _in_windows(self, steps: DataFrame) -> DataFrame:
        step = col("step")
        window_starts = sequence(
            step - (self._span - self._step), step, lit(self._step)
        )
        exploded = steps.withColumn("step", explode(window_starts))
        return exploded.withColumn("window_start", from_micros(step))
