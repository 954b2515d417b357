"""Per-cashier rolling one-hour features from the live feed, with point-in-time lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillwatch.functions.times import HOUR, to_epoch_period, to_micros
from tillwatch.operators.arrivals import ARRIVAL_ORDER
from tillwatch.operators.live_hour import with_latest_rolling_features
from tillwatch.operators.slices import Slices
from tillwatch.schemas import ROLLING_INPUTS
from tillwatch.scratch import materialize
from tillwatch.sources.tables import Outputs
from tillwatch.streaming.admission import ArrivalRouter
from tillwatch.streaming.runner import TriggerConfig

_FEATURE_COLUMNS = ("as_of_ts", "rolling_txn_count", *ROLLING_INPUTS)

# An entry holds a cashier's features after one arrival. Entries sort by arrival order.
_ENTRY_COLUMNS = (*ARRIVAL_ORDER, *_FEATURE_COLUMNS)


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    latest = entries.groupBy("cashier_id").agg(
        F.max(struct(*_ENTRY_COLUMNS)).alias("entry")
    )
    return latest.select("cashier_id", "entry.*")


class FeatureStore:
    """The ``feature_store`` tables: current features (``cashiers``) and a changelog (``changes``).

    Each micro-batch logs its new entries, and those they supersede, in the hourly partition of its
    last arrival. An entry valid at a given time is thus current, or logged in that hour or later.
    """

    def __init__(self, out: Outputs):
        self._admission = ArrivalRouter(out, "feature_store")
        self._cashiers = out.partitioned(
            "feature_store/cashiers", combine=_get_latest_entries
        )
        self._changes = out.partitioned("feature_store/changes", col("filed_hour"))

    def follow(self, arrivals: DataFrame, pace: TriggerConfig) -> None:
        """Ingest a stream of arrivals, routing rejected ones to ``set_aside``."""
        self._admission.run(arrivals, pace, self._record)

    def current(self) -> DataFrame:
        """Return each cashier's features for the hour ending at their latest sale, ``as_of_ts``."""
        return self._cashiers.read().select("cashier_id", *_FEATURE_COLUMNS)

    def _record(self, activity: DataFrame, batch_id: int) -> None:
        updates = materialize(
            with_latest_rolling_features(activity)
            .filter("is_new")
            .select("cashier_id", *_ENTRY_COLUMNS)
        )
        changes = updates
        if self._cashiers.exists():
            updated_ids = updates.select("cashier_id").distinct()
            changes = updates.unionByName(
                self._cashiers.read().join(updated_ids, "cashier_id", "left_semi")
            )
        last_hour = updates.agg(
            to_epoch_period(F.max(to_micros("arrived_at")), HOUR)
        ).scalar()
        self._changes.append(changes.withColumn("filed_hour", last_hour), batch_id)
        self._cashiers.append(updates, batch_id)

    def fill_in(self, requests: DataFrame) -> DataFrame:
        """Add ``as_of_ts`` and ``from_store`` using a point-in-time lookup at ``received_at``.

        If the cashier's latest sale was less than an hour old at that time, the stored rolling
        inputs override the request's values. ``requests`` is read more than once.
        """
        request_time = to_micros("received_at")
        first_hour = requests.agg(to_epoch_period(F.min(request_time), HOUR)).first()[0]
        changes = self._changes.read(self._changes.parts_from(first_hour)).drop(
            "filed_hour"
        )
        entries = changes.unionByName(self._cashiers.read()).select(
            "cashier_id",
            to_micros("arrived_at").alias("_at"),
            struct(*_ENTRY_COLUMNS).alias("_entry"),
        )
        # Entries have a null request id, so they sort before requests with the same timestamp.
        timeline = requests.withColumn("_at", request_time).unionByName(entries, True)
        slices = Slices(timeline, ["cashier_id"], ["_at", "request_id"])
        as_of_df = slices.scan(timeline, highest={"_entry": col("_entry")})

        is_fresh = coalesce(
            to_micros("_entry.as_of_ts") > request_time - HOUR, lit(False)
        )
        rolling_columns = {
            name: when(is_fresh, col(f"_entry.{name}")).otherwise(col(name))
            for name in ROLLING_INPUTS
        }
        return (
            as_of_df.filter(col("request_id").isNotNull())
            .withColumns(
                {
                    "as_of_ts": col("_entry.as_of_ts"),
                    "from_store": is_fresh,
                    **rolling_columns,
                }
            )
            .drop("_at", "_entry")
        )
