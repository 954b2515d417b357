"""The first stage of live-feed jobs: deduplicate transactions and filter out late arrivals."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct, when

from tillwatch.functions.times import HOUR, is_late, to_epoch_period, to_micros
from tillwatch.operators.arrivals import ARRIVAL_ORDER
from tillwatch.operators.lookups import Lookup
from tillwatch.operators.trailing_hour import ROLLING_SOURCE_COLUMNS, has_window_keys
from tillwatch.session import concurrently
from tillwatch.sources.tables import Outputs
from tillwatch.streaming.runner import TriggerConfig, for_each_batch


def _is_on_time() -> Column:
    return ~is_late("txn_ts", "arrived_at")


def _with_first_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return the arrivals plus one ``is_winner`` row per on-time transaction id in the micro-batch.

    That row identifies the id's first on-time arrival so far. State holds one such row per id and
    never expires, because a correction may be on time again weeks later. Unlike ``dropDuplicates``,
    an aggregation is deterministic within a batch and combines duplicates before the shuffle.
    Ordering by batch time first stops an out-of-order file from displacing an accepted arrival.
    """
    first_arrival_id = F.min(struct("batch_time", *ARRIVAL_ORDER))["arrival_id"]
    first_arrivals = (
        arrivals.filter(_is_on_time())
        .withColumn("batch_time", current_timestamp())
        .groupBy("transaction_id")
        .agg(first_arrival_id.alias("arrival_id"))
        .select("arrival_id", lit(True).alias("is_winner"))
    )
    all_arrivals = arrivals.withColumn("is_winner", lit(False))
    return all_arrivals.unionByName(first_arrivals, allowMissingColumns=True)


class ArrivalRouter:
    """Routes a stream of arrivals to a job's ``accepted`` and ``set_aside`` tables.

    An arrival is rejected as 'no_time' if it has no event time, as 'late' if it arrives more than
    an hour after its event time, and as 'repeat' if its transaction was already accepted.
    """

    def __init__(self, out: Outputs, job_name: str):
        self._out, self._job = out, job_name
        self.accepted = out.appended(f"{job_name}/accepted")
        self.set_aside = out.appended(f"{job_name}/set_aside")
        self._activity = out.partitioned(
            f"{job_name}/activity", to_epoch_period(to_micros("txn_ts"), HOUR)
        )

    def run(
        self,
        arrivals: DataFrame,
        pace: TriggerConfig,
        on_batch: Callable[[DataFrame, int], None] | None = None,
    ) -> None:
        """Run the stream, calling ``on_batch`` with each micro-batch's activity and batch id.

        The activity contains the accepted arrivals, flagged ``is_new``, and previously accepted
        ones that can fall in the same one-hour window.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            outcome = (
                when(col("txn_ts").isNull(), "no_time")
                .when(_is_on_time(), "repeat")
                .otherwise("late")
            )
            accepted_ids = batch_df.filter("is_winner").select("arrival_id")
            batch_arrivals = batch_df.filter(~col("is_winner")).drop("is_winner")
            rejected = batch_arrivals.join(
                accepted_ids, "arrival_id", "left_anti"
            ).withColumn("outcome", outcome)

            def process_accepted() -> None:
                self.accepted.append(
                    batch_arrivals.join(accepted_ids, "arrival_id", "left_semi"),
                    batch_id,
                )
                if on_batch:
                    self._pass_on(on_batch, batch_id)

            concurrently(
                self._out.spark,
                process_accepted,
                lambda: self.set_aside.append(rejected, batch_id),
            )

        for_each_batch(
            _with_first_arrivals(arrivals), process_batch, self._out, self._job, pace
        )

    def _pass_on(
        self, on_batch: Callable[[DataFrame, int], None], batch_id: int
    ) -> None:
        accepted = self.accepted.read_batches([batch_id]).drop("batch_id")
        window_inputs = accepted.filter(has_window_keys()).select(
            *ARRIVAL_ORDER, *ROLLING_SOURCE_COLUMNS
        )
        activity = accepted.withColumn("is_new", lit(True))
        if self._activity.exists():
            history = self._sharing_an_hour(window_inputs).filter(
                col("batch_id") < batch_id
            )
            history = history.select(*window_inputs.columns, lit(False).alias("is_new"))
            activity = activity.unionByName(history, allowMissingColumns=True)
        concurrently(
            self._out.spark,
            lambda: on_batch(activity, batch_id),
            lambda: self._activity.append(
                window_inputs.withColumn("batch_id", lit(batch_id)), batch_id
            ),
        )

    def _sharing_an_hour(self, sales: DataFrame) -> DataFrame:
        """Read each cashier's stored sales, starting an hour before their earliest in ``sales``.

        History is stored in a table partitioned by event hour rather than in per-cashier state,
        where the busiest login's last two hours would be a single value in one task.
        """
        event_time = to_micros("txn_ts")
        cutoffs = sales.groupBy("cashier_id").agg(
            (F.min(event_time) - HOUR).alias("horizon")
        )
        first_hour = cutoffs.agg(to_epoch_period(F.min("horizon"), HOUR)).first()[0]
        recent_sales = self._activity.read(self._activity.parts_from(first_hour))
        return (
            Lookup(cutoffs, "cashier_id")
            .join(recent_sales, "inner")
            .filter(event_time > col("horizon"))
        )
