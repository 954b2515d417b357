"""Output tables with atomic commits, so an interrupted job never exposes a partial write.

Spark writes to a hidden staging directory, which is renamed only once the write completes. No data
is ever overwritten or deleted; superseded versions are left to the storage retention policy.
"""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillwatch.errors import MissingSourceError
from tillwatch.scratch import scratch_path
from tillwatch.sources.folders import LATEST_HINT, Folder
from tillwatch.sources.formats import PARQUET, FileFormat
from tillwatch.sources.partitioned import PartitionedTable

log = logging.getLogger(__name__)

_LOGGED_REPORT_ROWS = 20
_SOURCE_COLUMN = "_origin"


def _commit(
    df: DataFrame,
    folder: Folder,
    name: str,
    file_format: FileFormat,
    origin: str | None = None,
) -> None:
    staging_dir = f".writing-{uuid.uuid4().hex}"
    file_format.write(df, f"{folder.path}/{staging_dir}")
    if origin:
        folder.write_text(f"{staging_dir}/{_SOURCE_COLUMN}", origin)
    folder.rename(staging_dir, name)
    log.info("Wrote %s/%s", folder.path, name)


class SnapshotTable:
    """A table replaced in full on each write. The highest ``version=<n>`` directory is current."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: FileFormat = PARQUET
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._format = file_format

    def version(self) -> int | None:
        """Return the current version number, or None if nothing has been written."""
        return self._folder.last_numbered("version=")

    def exists(self) -> bool:
        return self.version() is not None

    def location(self) -> str:
        """Return the path of the current version."""
        version = self.version()
        if version is None:
            raise MissingSourceError(
                f"No table has been written to {self._folder.path}"
            )
        return f"{self._folder.path}/version={version}"

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current version. The DataFrame stays valid after a newer one is written."""
        return self._format.read(self._spark, self.location(), schema)

    def origin(self) -> str | None:
        """Return the source the current version was derived from, or None if not recorded."""
        return self._folder.read_text(f"version={self.version()}/{_SOURCE_COLUMN}")

    def replace(
        self, df: DataFrame, batch_id: int | None = None, *, origin: str | None = None
    ) -> DataFrame:
        """Write ``df`` as a new version and return it read back from storage.

        Streams can pass ``batch_id`` as the version and check :meth:`has_batch` after a restart.
        """
        version = batch_id
        if version is None:
            version = 0 if (current := self.version()) is None else current + 1
        _commit(df, self._folder, name := f"version={version}", self._format, origin)
        if version:
            self._folder.write_text(LATEST_HINT, str(version))
        return self._format.read(self._spark, f"{self._folder.path}/{name}", df.schema)

    def has_batch(self, batch_id: int) -> bool:
        return self._folder.has(f"version={batch_id}")

    def add_counts(self, counts: DataFrame, keys: Sequence[str], batch_id: int) -> None:
        """Add a micro-batch's counts to the stored totals, unless it is already committed."""
        if self.has_batch(batch_id):
            return
        if self.exists():
            sums = [
                F.sum(name).alias(name) for name in counts.columns if name not in keys
            ]
            counts = (
                counts.unionByName(self.read(counts.schema)).groupBy(*keys).agg(*sums)
            )
        self.replace(counts, batch_id)


class AppendTable:
    """An append-only Parquet table of ``batch_id=<n>`` partitions, each written at most once."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema: StructType | None = None

    def batch_ids(self) -> list[int]:
        return self._folder.numbered("batch_id=")

    def exists(self) -> bool:
        return bool(self.batch_ids())

    def location(self) -> str:
        """Return the table's root path, which any Parquet reader can open."""
        if not self.exists():
            raise MissingSourceError(
                f"No table has been written to {self._folder.path}"
            )
        return self._folder.path

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        return PARQUET.read(self._spark, self.location(), self._schema).drop("batch_id")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches with their ``batch_id``, without listing other partitions."""
        paths = [f"{self._folder.path}/batch_id={batch_id}" for batch_id in batch_ids]
        return self._spark.read.load(
            paths, "parquet", self._schema, basePath=self._folder.path
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df``, skipping an already committed ``batch_id`` (e.g. after a restart)."""
        self._schema = df.schema
        if batch_id is None:
            batch_id = max(self.batch_ids(), default=-1) + 1
        if not self._folder.has(name := f"batch_id={batch_id}"):
            _commit(df, self._folder, name, PARQUET)

    def unseen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose ``keys`` are not in the table yet. Null keys never match."""
        if not self.exists():
            return df
        return df.join(self.read().select(*keys).distinct(), list(keys), "left_anti")

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows with new ``keys``, so that reruns are idempotent."""
        self.append(self.unseen(df, keys).select(*df.columns))


class Outputs:
    """The output directory for a job's tables, reports and checkpoints."""

    def __init__(self, spark: SparkSession, out_dir: str | None):
        self.spark = spark
        self.root = str(out_dir).rstrip("/") if out_dir else scratch_path(spark, "job")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def snapshot(self, name: str, file_format: FileFormat = PARQUET) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path(name), file_format)

    def appended(self, name: str) -> AppendTable:
        return AppendTable(self.spark, self.path(name))

    def partitioned(
        self,
        name: str,
        partition_expr: Column | None = None,
        combine: Callable | None = None,
    ) -> PartitionedTable:
        return PartitionedTable(self.spark, self.path(name), partition_expr, combine)

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a summary to ``reports/<name>`` and log its first rows."""
        report_df = self.snapshot(f"reports/{name}").replace(df)
        if log.isEnabledFor(logging.INFO):
            preview = report_df.limit(_LOGGED_REPORT_ROWS).toPandas()
            log.info("%s:\n%s", name, preview.to_string(index=False))
        return report_df

    def report_counts(self, name: str, counts: Mapping[str, int]) -> None:
        """Write precomputed counts as a single-row report."""
        columns = [
            lit(count).cast("long").alias(metric) for metric, count in counts.items()
        ]
        self.report(name, self.spark.range(1, numPartitions=1).select(*columns))
