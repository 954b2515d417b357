"""Spark session setup and parallelism helpers."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of each expression makes building plans four times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let streaming queries and their micro-batches share Python workers and compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Scoring incurs overhead for every tree node once per Arrow batch.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "30000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session; ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("tillwatch").config(
        map=_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def repartition_small_scan(
    df: DataFrame, reference_df: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan across all cores if it would leave at least half of them idle.

    Raw text compresses so well that a file too small to split can be slow to parse. Streams do not
    expose a partition count, so they require ``reference_df``: a batch read of the same files.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        df if reference_df is None else reference_df
    ).rdd.getNumPartitions()
    return df.repartition(num_cores) if 2 * num_partitions <= num_cores else df
