"""Model registry backed by the ``training_runs`` and ``model_trees`` tables in one folder.

Training writes them in the format that scoring reads, so a training job's output folder can be
passed to any scoring job as its ``registry_dir``. A run may store its own cashier baselines under
``run_baselines``; these are promoted and rolled back together with the run.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_set,
    desc,
    get,
    lit,
    size,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch.errors import JobError, MissingModelError
from tillwatch.functions import risk
from tillwatch.models.boosting import Classifier
from tillwatch.models.forest import SAMPLE_SIZE, Forest
from tillwatch.models.trees import Tree, group_trees_by_node_count
from tillwatch.operators.features import model_inputs
from tillwatch.schemas import TABLE_SCHEMAS
from tillwatch.session import concurrently
from tillwatch.sources.catalog import find_table, read_table
from tillwatch.sources.folders import Folder
from tillwatch.sources.tables import Outputs, SnapshotTable

UNSTAGED = "None"
STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"
BOOSTED, FOREST = "boosted", "forest"

_LEAF_FIELDS = {BOOSTED: "leaf_value", FOREST: "leaf_size"}


@dataclass(frozen=True)
class RunModels:
    """The classifier and isolation forest from one training run."""

    run_id: int
    classifier: Classifier
    forest: Forest

    def risk_score(self, inputs: Sequence[Column]) -> Column:
        return risk.serving_risk_score(
            self.classifier.fraud_prob(inputs), self.forest.anomaly_score(inputs)
        )

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``run_id``, ``fraud_prob`` and ``anomaly_score`` to a batch or stream of features."""
        inputs = model_inputs()
        return features.withColumns(
            {
                "run_id": lit(self.run_id).cast("long"),
                "fraud_prob": self.classifier.fraud_prob(inputs),
                "anomaly_score": self.forest.anomaly_score(inputs),
            }
        )

    def decide(self, features: DataFrame) -> DataFrame:
        """Run :meth:`predict` and add ``risk_score`` (unrounded), ``risk_level`` and ``action``."""
        score = risk.serving_risk_score(col("fraud_prob"), col("anomaly_score"))
        return (
            self.predict(features)
            .withColumn("risk_score", score)
            .withColumns(risk.decision_columns())
        )


@dataclass(frozen=True)
class TrainedRun:
    """The output of a training job: its settings and one or both models."""

    started_at: datetime
    settings: Mapping[str, float]
    classifier: Classifier | None = None
    forest: Forest | None = None

    def run_record(self) -> dict:
        """Build the ``training_runs`` row. A run with both models can serve, so it is staged."""
        record = {"started_at": self.started_at, **self.settings}
        record["stage"] = STAGING if self.classifier and self.forest else UNSTAGED
        if self.forest:
            record["forest_offset"] = self.forest.offset
            record["forest_sample_size"] = self.forest.sample_size
        return record

    def tree_records(self) -> list[dict]:
        """Build the ``model_trees`` rows."""
        return [
            {"model_kind": kind, "nodes": tree.to_nodes(_LEAF_FIELDS[kind])}
            for kind, model in ((BOOSTED, self.classifier), (FOREST, self.forest))
            if model
            for tree in model.trees
        ]


class Registry:
    """Store for training runs, their lifecycle stages and their trees."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")
        self._out = Outputs(spark, self._folder)

    def runs(self) -> DataFrame:
        return read_table(self._spark, self._folder, "training_runs")

    def trees(self) -> DataFrame:
        return read_table(self._spark, self._folder, "model_trees")

    def in_stage(self, *stages: str) -> RunModels:
        """Load the models of the latest run in any of the given stages."""
        description = f"in stage {' or '.join(stages)}"
        return self._models(self._newest_run(col("stage").isin(*stages), description))

    def models(self, run_id: int) -> RunModels:
        return self._models(self._run(run_id))

    def classifier(self, run_id: int) -> Classifier:
        return Classifier(self._load_trees(run_id, [BOOSTED])[BOOSTED])

    def forest(self, run_id: int) -> Forest:
        return _build_forest(
            self._run(run_id), self._load_trees(run_id, [FOREST])[FOREST]
        )

    def baselines(self, run_id: int) -> SnapshotTable:
        """Return the table for the cashier baselines that a run was trained with."""
        return self._out.snapshot(f"run_baselines/run_{run_id}")

    def baselines_in_stage(self, stage: str) -> SnapshotTable | None:
        """Return the baselines of the latest run in ``stage``, or None if either is missing."""
        if not (baseline_run_ids := self._runs_with_baselines()) or not self._has(
            "training_runs"
        ):
            return None
        latest_run_id = (
            self.runs().where(col("stage") == stage).agg(F.max("run_id")).first()[0]
        )
        return (
            self.baselines(latest_run_id) if latest_run_id in baseline_run_ids else None
        )

    def register(self, *runs: TrainedRun) -> list[int]:
        """Store new runs and return their IDs. Runs are visible only once their trees are saved."""
        self._record_last_change()
        last_id = max(
            self._highest(table, "run_id") for table in ("training_runs", "model_trees")
        )
        by_id = dict(enumerate(runs, start=last_id + 1))
        tree_ids = count(self._highest("model_trees", "tree_id") + 1)
        trees = [
            {"tree_id": next(tree_ids), "run_id": run_id, **tree}
            for run_id, run in by_id.items()
            for tree in run.tree_records()
        ]
        self._add("model_trees", trees)
        self._add(
            "training_runs",
            [{"run_id": i, **run.run_record()} for i, run in by_id.items()],
        )
        return list(by_id)

    def adopt(self, source: "Registry") -> "Registry":
        """Import missing runs from ``source``, writing their trees first, and return ``self``."""
        if source._folder == self._folder:
            return self
        runs, trees = source.runs(), source.trees()
        if self._has("training_runs"):
            runs = runs.join(self.runs(), ["run_id", "started_at"], "left_anti")
            if runs.isEmpty():
                return self
            if conflict := runs.join(self.runs(), "run_id", "left_semi").first():
                raise JobError(
                    f"{self._folder} already has a different run {conflict.run_id}"
                )
            new_id = col("tree_id") + self._highest("model_trees", "tree_id") + 1
            trees = trees.join(self.trees(), "run_id", "left_anti").withColumn(
                "tree_id", new_id
            )
            runs = self.runs().unionByName(runs)
            trees = self.trees().unionByName(trees)
        for run_id in set(source._runs_with_baselines()) - set(
            self._runs_with_baselines()
        ):
            source_table = source.baselines(run_id)
            self.baselines(run_id).replace(
                source_table.read(), origin=source_table.origin()
            )
        self._record_last_change()
        self._out.snapshot("model_trees").replace(trees)
        self._out.snapshot("training_runs").replace(runs)
        return self

    def promote(self, run_id: int) -> None:
        """Atomically promote a run to Production and archive any other Production runs.

        No stage changes if it is already the only Production run, is unknown or lacks a model.
        """
        is_target_run = col("run_id") == run_id
        stage = stage_after_promotion(run_id)
        _, kinds, is_unchanged = concurrently(
            self._spark,
            lambda: self._run(run_id),
            lambda: self.trees()
            .where(is_target_run)
            .agg(collect_set("model_kind"))
            .first()[0],
            lambda: self.runs().where(~stage.eqNullSafe(col("stage"))).isEmpty(),
        )
        if missing_kinds := " or ".join(sorted({BOOSTED, FOREST} - set(kinds))):
            raise MissingModelError(
                f"Run {run_id} in {self._folder} has no {missing_kinds} trees"
            )
        self._record_last_change()
        if not is_unchanged:
            stage_history = array_prepend(
                coalesce("earlier_stages", array()), col("stage")
            )
            self._restage("promotion", stage, stage_history)

    def roll_back(self) -> None:
        """Revert the last promotion not yet rolled back; runs registered since keep their stage."""
        self._record_last_change()
        history_size = array_size("earlier_stages")
        if self.runs().where(history_size > 0).isEmpty():
            raise JobError(
                f"The registry in {self._folder} has no promotion to roll back"
            )
        stage = when(history_size > 0, get("earlier_stages", 0)).otherwise(col("stage"))
        self._restage("rollback", stage, F.slice("earlier_stages", 2, history_size))

    def _restage(self, change: str, stage: Column, stage_history: Column) -> None:
        updates = {
            "stage": stage,
            "earlier_stages": stage_history,
            "old_stage": col("stage"),
        }
        self._out.snapshot("training_runs").replace(
            self.runs().withColumns(updates), origin=change
        )
        self._record_last_change()

    def _record_last_change(self) -> None:
        """Append the current snapshot version's stage change to ``stage_changes``.

        This is idempotent, and also recovers a change left unrecorded by an interrupted job.
        """
        table = self._out.snapshot("training_runs")
        changes = self._out.appended("stage_changes")
        if (
            not (change := table.origin())
            or (version := table.version()) in changes.batch_ids()
        ):
            return
        records = table.read().select(
            lit(version).alias("change_no"),
            lit(change).alias("change"),
            "run_id",
            "old_stage",
            col("stage").alias("new_stage"),
        )
        changes.append(records, version)

    def _runs_with_baselines(self) -> list[int]:
        candidate_ids = Folder(self._spark, self._out.path("run_baselines")).numbered(
            "run_"
        )
        return [run_id for run_id in candidate_ids if self.baselines(run_id).exists()]

    def _has(self, table: str) -> bool:
        return find_table(self._spark, self._folder, table) is not None

    def _highest(self, table: str, column: str) -> int:
        if not self._has(table):
            return 0
        return (
            read_table(self._spark, self._folder, table).agg(F.max(column)).first()[0]
            or 0
        )

    def _add(self, table: str, records: list[dict]) -> None:
        schema = TABLE_SCHEMAS[table]
        df = self._spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )
        if self._has(table):
            df = read_table(self._spark, self._folder, table).unionByName(df)
        self._out.snapshot(table).replace(df.hint("rebalance"))

    def _run(self, run_id: int) -> Row:
        return self._newest_run(col("run_id") == run_id, str(run_id))

    def _newest_run(self, condition: Column, description: str) -> Row:
        run = self.runs().where(condition).orderBy(desc("run_id")).first()
        if run is None:
            raise MissingModelError(
                f"The registry in {self._folder} has no run {description}"
            )
        return run

    def _models(self, run: Row) -> RunModels:
        trees = self._load_trees(run.run_id, [BOOSTED, FOREST])
        return RunModels(
            run.run_id, Classifier(trees[BOOSTED]), _build_forest(run, trees[FOREST])
        )

    def _load_trees(self, run_id: int, kinds: list[str]) -> dict[str, list[Tree]]:
        trees_df = self.trees().where(
            (col("run_id") == run_id) & col("model_kind").isin(kinds)
        )
        node_counts = dict(sorted(trees_df.select("tree_id", size("nodes")).collect()))
        trees: dict[str, list[Tree]] = {kind: [] for kind in kinds}
        for tree_ids in group_trees_by_node_count(
            list(node_counts), list(node_counts.values())
        ):
            batch_df = trees_df.where(col("tree_id").between(tree_ids[0], tree_ids[-1]))
            for tree in batch_df.toArrow().sort_by("tree_id").to_pylist():
                kind = tree["model_kind"]
                trees[kind].append(Tree.from_nodes(tree["nodes"], _LEAF_FIELDS[kind]))
        for kind in kinds:
            if not trees[kind]:
                raise MissingModelError(
                    f"Run {run_id} in {self._folder} has no {kind} trees"
                )
        return trees


def stage_after_promotion(run_id: int | None) -> Column:
    """Return each run's stage after promoting ``run_id``, or its current stage if that is None."""
    stage = col("stage")
    if run_id is None:
        return stage
    other_run_stage = when(stage == PRODUCTION, ARCHIVED).otherwise(stage)
    return when(col("run_id") == run_id, PRODUCTION).otherwise(other_run_stage)


def _build_forest(run: Row, trees: list[Tree]) -> Forest:
    if run.forest_offset is None:
        raise MissingModelError(f"Run {run.run_id} has no forest offset")
    return Forest(trees, run.forest_sample_size or SAMPLE_SIZE, run.forest_offset)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, for ``timestamp_ntz`` columns."""
    return datetime.now(UTC).replace(tzinfo=None)
