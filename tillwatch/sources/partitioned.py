"""Large tables that are updated a few partitions at a time, such as one day of transactions."""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from tillwatch.errors import MissingSourceError
from tillwatch.operators.lookups import KeySet
from tillwatch.sources.folders import LATEST_HINT, Folder

_MANIFEST = "manifest="

# Sentinel partition for rows whose partition expression is null.
_NULL_PARTITION = -(2**62)

# A run is the set of files that one write added to a partition: (write ID, appends it contains).
_Run = tuple[str, int]


class PartitionedTable:
    """An integer-partitioned Parquet table in which updates rewrite only the affected partitions.

    Each update writes new files and then commits ``manifest=<n>``, which lists every partition's
    current directories. Commits are atomic, so readers never see a partial update. An instance is
    pinned to the version that it first loaded or last wrote.

    Writers supply ``partition_expr``, usually a row's hour or day. ``combine`` reduces appended
    rows, for example to the latest per key; it is applied whenever they are compacted or read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_expr: Column | None = None,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._part = (
            lit(0)
            if partition_expr is None
            else coalesce(partition_expr, lit(_NULL_PARTITION))
        )
        self._combine = combine or (lambda df: df)
        self.version = self._folder.last_numbered(_MANIFEST)

    @cached_property
    def _manifest(self) -> dict:
        return self._manifest_of(self.version)

    def _manifest_of(self, version: int | str | None) -> dict:
        manifest = json.loads(self._folder.read_text(f"{_MANIFEST}{version}") or "{}")
        return manifest | {
            "parts": {int(p): runs for p, runs in manifest.get("parts", {}).items()}
        }

    def exists(self) -> bool:
        return self.version is not None

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch is already committed, assuming one commit per batch."""
        return self.exists() and batch_id <= self.version

    def origin(self) -> str | None:
        """Return the source that the table was derived from, as last recorded by a writer."""
        return self._manifest.get("origin")

    def parts_of(self, df: DataFrame) -> list[int]:
        """Return the partitions that the rows of ``df`` belong to."""
        return sorted(row[0] for row in df.select(self._part).distinct().collect())

    def parts(self) -> list[int]:
        return sorted(self._manifest["parts"])

    def parts_from(self, start: int | None) -> list[int]:
        """Return the stored partitions at or after ``start``, or an empty list if it is None."""
        return (
            []
            if start is None
            else [partition for partition in self.parts() if partition >= start]
        )

    def parts_changed_since(self, version: int | str | None) -> list[int]:
        """Return the partitions written or emptied after ``version``, or all if it is None."""
        previous = self._manifest_of(version)["parts"]
        current = self._manifest["parts"]
        return sorted(
            p for p in previous | current if previous.get(p) != current.get(p)
        )

    def locations(self) -> list[str]:
        """Return the table's data directories; there is always at least one."""
        return self._locations(self._manifest["parts"])

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the whole table or only ``partitions``; files in pruned partitions are not listed."""
        if not self.exists():
            raise MissingSourceError(
                f"No table has been written to {self._folder.path}"
            )
        runs = self._manifest["parts"]
        selected_runs = (
            runs if partitions is None else {p: runs.get(p, []) for p in partitions}
        )
        return self._combine(self._read(selected_runs))

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch unless it is already committed. ``df`` is evaluated twice.

        New rows are compacted with their partition's latest runs while each is no larger than the
        merged run, as in a binary counter. After n appends a partition has at most log2(n) + 1 runs.
        """
        if self.has_batch(batch_id):
            return
        retained_runs = dict(self._manifest["parts"])
        runs_to_compact = {}
        append_counts = {}
        for partition in self.parts_of(df) if retained_runs else []:
            runs = retained_runs[partition] = list(retained_runs.get(partition, []))
            runs_to_compact[partition], append_counts[partition] = [], 1
            while runs and runs[-1][1] <= append_counts[partition]:
                append_counts[partition] += runs[-1][1]
                runs_to_compact[partition].append(runs.pop())
        if any(runs_to_compact.values()):
            df = df.unionByName(self._read(runs_to_compact))
        self._commit(self._combine(df), retained_runs, append_counts)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[int] | None = None,
        *,
        origin: str | None = None,
    ) -> None:
        """Overwrite the given ``partitions``, or the whole table, with ``df``."""
        runs = self._manifest["parts"]
        retained_runs = (
            {}
            if partitions is None
            else {p: runs[p] for p in runs.keys() - set(partitions)}
        )
        self._commit(df, retained_runs, {}, origin)

    def upsert(self, df: DataFrame, key: str) -> None:
        """Upsert a materialized ``df`` by ``key``, replacing matching rows in any partition."""
        keys = KeySet(df, key)
        partitions = self.parts_of(df)
        # Partitions receiving new rows are rewritten anyway, so only scan the others for matches.
        if other_partitions := sorted(set(self.parts()) - set(partitions)):
            partitions += self.parts_of(keys.matching(self.read(other_partitions)))
        if partitions:
            self.replace(df.unionByName(keys.others(self.read(partitions))), partitions)

    def _locations(self, runs: Mapping[int, list[_Run]]) -> list[str]:
        subdirs = [
            f"{write_id}/part={partition}"
            for partition in runs
            for write_id, _ in runs[partition]
        ]
        return [
            f"{self._folder.path}/_data/{subdir}" for subdir in subdirs or ["empty"]
        ]

    def _read(self, runs: Mapping[int, list[_Run]]) -> DataFrame:
        schema = StructType.fromJson(self._manifest["schema"])
        return self._spark.read.schema(schema).parquet(*self._locations(runs))

    def _commit(
        self,
        df: DataFrame,
        retained_runs: dict[int, list[_Run]],
        append_counts: Mapping[int, int],
        origin: str | None = None,
    ) -> None:
        write_id = uuid.uuid4().hex
        version = self.version + 1 if self.exists() else 0
        write_dir = Folder(self._spark, f"{self._folder.path}/_data/{write_id}")
        rebalanced_df = df.withColumn("part", self._part).hint("rebalance", "part")
        rebalanced_df.write.parquet(write_dir.path, partitionBy="part")
        for partition in write_dir.numbered("part="):
            retained_runs[partition] = [
                *retained_runs.get(partition, []),
                [write_id, append_counts.get(partition, 1)],
            ]
        if not self.exists():
            self._folder.write_text("_data/empty/_SUCCESS", "")

        schema = df.schema.jsonValue()
        manifest = {
            "parts": retained_runs,
            "origin": origin or self.origin(),
            "schema": schema,
        }
        self._folder.write_text(f".writing-{write_id}", json.dumps(manifest))
        self._folder.rename(f".writing-{write_id}", f"{_MANIFEST}{version}")
        self._folder.write_text(LATEST_HINT, str(version))
        self.version, self._manifest = version, manifest
