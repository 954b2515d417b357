"""Helpers to materialize intermediate results to shared storage or cache them on the executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillwatch.errors import JobError
from tillwatch.session import is_local
from tillwatch.sources.folders import hadoop_path

CHECKPOINT_DIR = "spark.checkpoint.dir"

_cleanup_paths: ContextVar[list[str]] = ContextVar("steps_to_remove")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``, which all executors can access."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or _default_root(spark)
    return f"{root.rstrip('/')}/tillwatch/{prefix}-{uuid.uuid4().hex}"


def _default_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not is_local(spark):
            raise JobError(f"Set {CHECKPOINT_DIR} to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwatch-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read the result back with ``spark``.

    The result is computed once, survives executor loss, and allows column pruning on later reads.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark, "step")
    rows.write.parquet(path, mode="errorifexists")
    _cleanup_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` created within this context."""
    created_paths: list[str] = []
    token = _cleanup_paths.set(created_paths)
    try:
        yield
    finally:
        _cleanup_paths.reset(token)
        for path in created_paths:
            fs, fs_path = hadoop_path(spark, path)
            fs.delete(fs_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors while several sinks read it; lost blocks are recomputed.

    The cache is populated eagerly so that concurrent sinks do not each compute it.
    """
    rows.persist()
    try:
        rows.select().write.save(format="noop", mode="overwrite")
        yield rows
    finally:
        rows.unpersist()
