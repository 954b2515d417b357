"""Run ledger: an append-only table with one record of settings and metrics per training run."""

from pyspark.sql import DataFrame

from tillwatch.schemas import RUN_LEDGER_SCHEMA
from tillwatch.sources.tables import Outputs


def record_runs(
    outputs: Outputs, runs: DataFrame, metrics: DataFrame | None = None
) -> DataFrame:
    """Append runs not yet in ``run_ledger``, with any available metrics, and return the ledger."""
    records = runs if metrics is None else runs.join(metrics, "run_id", "left")
    ledger = outputs.appended("run_ledger")
    ledger.append_new(records.to(RUN_LEDGER_SCHEMA), ["run_id"])
    return ledger.read()
