"""Monitoring panels and counters computed from the scoring stream's responses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from tillwatch.functions import risk
from tillwatch.functions.buckets import INF_BUCKET_LABEL, RISK_BOUNDS
from tillwatch.functions.numbers import round_float, zero_if_null
from tillwatch.functions.times import (
    HOUR,
    SECOND,
    ceil_to,
    from_micros,
    to_epoch_period,
    to_micros,
)
from tillwatch.operators import counters
from tillwatch.sources.tables import Outputs

# The instance id for published counters, and the metric name for each panel.
INSTANCE = "tillwatch-scoring"
METRICS = {
    "throughput": counters.REQUESTS_METRIC,
    "risk_levels": counters.PREDICTIONS_METRIC,
    "score_heatmap": counters.SCORE_BUCKETS_METRIC,
}

# Both tables are rewritten in partitions of this duration, at most 73,440 rows each.
_PARTITION_SPAN = 6 * HOUR
_SERIES_KEY = ("panel", "series_label")


def _build_series_filters() -> dict[tuple[str, str], Column]:
    """Map each (panel, label) series to a predicate for the responses it counts."""
    accepted = col("accepted")
    score = when(accepted, round_float(col("risk_score"), 9))
    return {
        ("throughput", "2xx"): accepted,
        ("throughput", "4xx"): ~accepted,
        **{
            ("risk_levels", t.level): risk.risk_level(score) == t.level
            for t in risk.TIERS
        },
        **{("score_heatmap", f"{bound:.1f}"): score <= bound for bound in RISK_BOUNDS},
        ("score_heatmap", INF_BUCKET_LABEL): accepted,
    }


def _compute_series_increments(responses: DataFrame) -> DataFrame:
    """Return the increment of every series for each ``scraped_at`` in ``responses``."""
    series = [
        struct(*map(lit, key), count_if(predicate)).cast(
            "struct<a:string,b:string,c:long>"
        )
        for key, predicate in _build_series_filters().items()
    ]
    per_scrape = responses.groupBy("scraped_at").agg(array(*series).alias("series"))
    return per_scrape.select(
        "scraped_at", inline("series").alias(*_SERIES_KEY, "increase")
    )


class DashboardPanels:
    """Maintains the ``panels`` and ``metric_samples`` tables per series and five-second interval.

    A series has one row per scrape regardless of request volume, so its windows stay small.
    """

    def __init__(self, out: Outputs):
        partition_expr = to_epoch_period(to_micros("scraped_at"), _PARTITION_SPAN)
        self._panels = out.partitioned("panels", partition_expr)
        self._samples = out.partitioned("metric_samples", partition_expr)

    def read(self) -> DataFrame:
        return self._panels.read().drop("increase")

    def count(self, responses: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch, however late its requests are, and recompute all later values."""
        scrape_time = from_micros(
            ceil_to(to_micros("received_at"), counters.CHART_STEP)
        )
        responses = responses.withColumn("scraped_at", scrape_time)
        batch_partitions = self._panels.parts_of(responses)
        partitions = {
            *batch_partitions,
            *self._panels.parts_from(min(batch_partitions, default=None)),
        }
        if not self._panels.has_batch(batch_id):
            self._panels.replace(
                self._values(_compute_series_increments(responses), partitions),
                partitions,
            )
        if not self._samples.has_batch(batch_id):
            samples = (
                self._panels.read(partitions)
                .replace(METRICS, subset="panel")
                .select(
                    lit(INSTANCE).alias("instance_id"),
                    col("panel").alias("metric_name"),
                    "series_label",
                    "scraped_at",
                    col("counter_value").cast("double"),
                )
            )
            self._samples.replace(samples, partitions)

    def _values(self, increments: DataFrame, partitions: set[int]) -> DataFrame:
        """Recompute ``partitions``, seeding the counters from the preceding stored partition."""
        df = increments.withColumn("counter_value", lit(None).cast("long"))
        if self._panels.exists():
            preceding = [p for p in self._panels.parts() if p not in partitions][-1:]
            df = df.unionByName(
                self._panels.read([*preceding, *partitions]).drop("panel_value")
            )
        df = df.groupBy("scraped_at", *_SERIES_KEY).agg(
            F.sum("increase").alias("increase"),
            F.min(col("counter_value") - col("increase")).alias("stood_at"),
        )

        scrape_micros = to_micros("scraped_at")
        panel = col("panel")
        series_window = Window.partitionBy(*_SERIES_KEY).orderBy("at")
        unbounded_window = series_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        counter = zero_if_null(F.min("stood_at").over(unbounded_window)) + F.sum(
            "increase"
        ).over(series_window)

        def compute_rate(duration: int) -> Column:
            return F.sum("increase").over(
                series_window.rangeBetween(1 - duration, 0)
            ) / (duration / SECOND)

        panel_value = (
            when(panel == "throughput", compute_rate(counters.THROUGHPUT_WINDOW))
            .when(panel == "score_heatmap", compute_rate(counters.HISTOGRAM_WINDOW))
            .otherwise(counter)
        )
        return (
            df.withColumn("at", scrape_micros)
            .withColumns({"counter_value": counter, "panel_value": panel_value})
            .filter(
                to_epoch_period(scrape_micros, _PARTITION_SPAN)
                >= lit(min(partitions, default=None))
            )
            .drop("at", "stood_at")
        )
