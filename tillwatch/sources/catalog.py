"""Locate input tables in a directory and read them with their declared schemas."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from tillwatch.errors import MissingSourceError
from tillwatch.schemas import TABLE_SCHEMAS
from tillwatch.sources import raw_files
from tillwatch.sources.folders import Folder
from tillwatch.sources.partitioned import PartitionedTable
from tillwatch.sources.tables import SnapshotTable

# Files and directories accepted as alternatives to a Parquet table, in order of preference.
_ALTERNATE_SOURCES = {
    "till_transactions": {
        "merged_history": None,
        "history_csv": raw_files.read_history_csv,
        "till_transactions.csv": raw_files.read_history_csv,
    },
    "till_export_lines": {"till_exports": raw_files.read_export_lines},
    "live_files": {
        "replay_files": raw_files.read_json_arrays,
        "live_json": raw_files.read_json_lines,
    },
}

# Rows that jobs append to these tables are unioned with the original input on read.
_APPEND_ONLY_TABLES = ("holdout_scores", "metric_samples")


@dataclass(frozen=True)
class Source:
    """A table's location and schema. Files are Parquet unless ``read_raw`` provides a reader."""

    location: str
    schema: StructType
    read_raw: Callable[[raw_files.Reader, str], DataFrame] | None = None
    more_locations: tuple[str, ...] = ()
    delivered: "Source | None" = None

    def read(self, reader: raw_files.Reader) -> DataFrame:
        """Read the table with exactly its declared columns, filling missing ones with nulls."""
        if self.read_raw:
            return self.read_raw(reader, self.location).to(self.schema)
        df = reader.schema(self.schema).parquet(self.location, *self.more_locations)
        df = df.selectExpr(*self.schema.names)
        return df.union(self.delivered.read(reader)) if self.delivered else df

    def stored_columns(self, spark: SparkSession) -> list[str]:
        """Return the columns actually present in the files."""
        return (self.read_raw or DataFrameReader.parquet)(
            spark.read, self.location
        ).columns


def _get_candidate_sources(name: str) -> dict[str, Callable | None]:
    return {name: None, f"{name}.parquet": None, **_ALTERNATE_SOURCES.get(name, {})}


def _iter_existing_sources(
    spark: SparkSession, data_dir: str, name: str
) -> Iterator[tuple[str, Source]]:
    folder = Folder(spark, data_dir)
    for entry, read_raw in _get_candidate_sources(name).items():
        if not folder.has(entry):
            continue
        path = f"{folder.path}/{entry}"
        if (snapshot_table := SnapshotTable(spark, path)).exists():
            locations = [snapshot_table.location()]
        elif (partitioned_table := PartitionedTable(spark, path)).exists():
            locations = partitioned_table.locations()
        else:
            locations = [path] if Folder(spark, path).has_data() else []
        if locations:
            yield path, Source(
                locations[0], TABLE_SCHEMAS[name], read_raw, tuple(locations[1:])
            )


def _find_current_source(
    spark: SparkSession, data_dir: str, name: str, fallback_path: str | None = None
) -> tuple[str, Source] | None:
    sources = dict(_iter_existing_sources(spark, data_dir, name))
    if len(sources) > 1:
        sources.pop(fallback_path, None)
    if len(sources) > 1 and name == "till_transactions":
        return max(
            sources.items(), key=lambda item: Folder(spark, item[0]).changed_at()
        )
    if len(sources) > 1 and name in _APPEND_ONLY_TABLES:
        (path, appended_source), (_, input_source) = sources.items()
        return path, replace(appended_source, delivered=input_source)
    return next(iter(sources.items()), None)


def find_table(
    spark: SparkSession, data_dir: str, name: str, fallback_path: str | None = None
) -> Source | None:
    """Look for job output at ``<name>``, then for ``<name>.parquet``, then for raw files.

    If the transaction history has several sources, the most recently modified one is used.
    The source at ``fallback_path`` is used only if no other exists.
    """
    match = _find_current_source(spark, data_dir, name, fallback_path)
    return match[1] if match else None


def get_table_version(
    spark: SparkSession, data_dir: str, name: str, fallback_path: str | None = None
) -> str | None:
    """Return a fingerprint that changes with the table; derived tables record it for lineage."""
    if not (match := _find_current_source(spark, data_dir, name, fallback_path)):
        return None
    folder = Folder(spark, match[0])
    return (
        f"{match[0].rpartition('/')[2]}: {folder.size()} bytes at {folder.changed_at()}"
    )


def require_table(
    spark: SparkSession, data_dir: str, name: str, fallback_path: str | None = None
) -> Source:
    """Like :func:`find_table`, but raise ``MissingSourceError`` if the table is missing."""
    source = find_table(spark, data_dir, name, fallback_path)
    if source is None:
        candidates = ", ".join(_get_candidate_sources(name))
        raise MissingSourceError(
            f"Source table {name} is missing: {data_dir} has none of {candidates}"
        )
    return source


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return require_table(spark, data_dir, name).read(spark.read)
