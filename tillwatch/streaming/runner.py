"""Streaming table readers and helpers for running checkpointed, restartable queries."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tillwatch.scratch import materialize, temporary_steps
from tillwatch.session import is_local, repartition_small_scan
from tillwatch.sources.catalog import Source, require_table, read_table
from tillwatch.sources.folders import Folder
from tillwatch.sources.raw_files import read_json_lines
from tillwatch.sources.tables import Outputs

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Defaults for this package's streaming queries. Explicit session settings take precedence.
_STREAM_DEFAULTS = {
    # RocksDB keeps state on disk, so the number of tracked IDs is not limited by executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a file stream.

    By default the query processes all available files and stops. With an ``interval`` such as
    ``"5 seconds"`` it keeps polling for new files. ``files_per_batch`` caps the micro-batch size.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def _build_stream_reader(
    spark: SparkSession, location: str, pace: TriggerConfig
) -> tuple[DataStreamReader, str]:
    reader = spark.readStream
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    if Folder(spark, location).is_file():
        # The file source requires a directory or glob, so convert a single file path to a glob.
        location = re.sub(r"(.)\Z", r"[\1]", location)
    return reader, location


def stream_source(
    spark: SparkSession, source: Source, pace: TriggerConfig
) -> DataFrame:
    """Stream a source's files, oldest first. Order within a micro-batch is not guaranteed."""
    reader, location = _build_stream_reader(spark, source.location, pace)
    return replace(source, location=location).read(reader)


def stream_replay_files(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return a stream and a function that converts its micro-batches to ``live_files`` rows.

    For JSON Lines, only file paths are streamed, because line numbering requires a batch read.
    """
    source = require_table(spark, data_dir, "live_files")
    if source.read_raw is not read_json_lines:
        return (
            stream_texts(spark, data_dir, "live_files", pace),
            lambda batch_df: batch_df,
        )
    reader, location = _build_stream_reader(spark, source.location, pace)
    paths_df = reader.load(location, "binaryFile", _BINARY_FILE_SCHEMA).select("path")
    return paths_df, lambda batch_df: read_json_lines(
        spark.read, [row.path for row in batch_df.collect()]
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, pace: TriggerConfig
) -> DataFrame:
    """Read an input table as a stream using its declared schema."""
    return stream_source(spark, require_table(spark, data_dir, table_name), pace)


def stream_texts(
    spark: SparkSession, data_dir: str, table_name: str, pace: TriggerConfig
) -> DataFrame:
    """Like :func:`stream_table`, but repartition small raw text inputs to parse on all cores."""
    return repartition_small_scan(
        stream_table(spark, data_dir, table_name, pace),
        read_table(spark, data_dir, table_name),
    )


def append_to_table(
    stream_df: DataFrame, outputs: Outputs, table_name: str, pace: TriggerConfig
) -> DataFrame:
    """Append a stream to a Parquet table with exactly-once semantics and return the full table."""
    _run(
        stream_df.writeStream.format("parquet").option(
            "path", outputs.path(table_name)
        ),
        outputs,
        table_name,
        pace,
    )
    return outputs.spark.read.schema(stream_df.schema).parquet(outputs.path(table_name))


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    outputs: Outputs,
    checkpoint_name: str,
    pace: TriggerConfig,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> None:
    """Apply ``transform`` to each micro-batch and pass the result and batch ID to ``handler``.

    The result is materialized once and read back in the job's own session, where adaptive query
    execution is not disabled. On restart, an unfinished batch is replayed with the same ID and
    rows. For idempotency, handlers pass that ID to their sinks, which skip batches already written.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_steps(outputs.spark):
            handler(materialize(transform(batch_df), outputs.spark), batch_id)

    _run(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        outputs,
        checkpoint_name,
        pace,
    )


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults for config keys the session has not set.

    A query copies the session config on start, so it is safe to restore immediately afterwards.
    """
    defaults = dict(_STREAM_DEFAULTS)
    if is_local(spark):
        # State partitions are never coalesced, and Spark's default of 200 is slow in local mode.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _run(
    writer: DataStreamWriter,
    outputs: Outputs,
    checkpoint_name: str,
    pace: TriggerConfig,
) -> None:
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    with _apply_stream_defaults(outputs.spark):
        query = writer.trigger(**trigger).start(
            checkpointLocation=outputs.path(f"checkpoints/{checkpoint_name}")
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
