import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tillwatch.scratch import CHECKPOINT_DIR
from tillwatch.session import build_session

pytest_plugins = ["tests.side_by_side", "tests.stops"]
pytest.register_assert_rewrite("tests.expected")

_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.default.parallelism": "4",
    "spark.driver.memory": "8g",
    "spark.ui.showConsoleProgress": "false",
    # Results must not depend on the time zone, so test in one with daylight saving time.
    "spark.sql.session.timeZone": "America/New_York",
    # On a local disk, the default checkpoint file manager spawns several processes per file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xms4g -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session("local[*]", _SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_shop() -> str:
    """Return the path to a dataset with enough fraud cases to evaluate a model."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(made_up.write_tables(tmp_path_factory.mktemp("odd_shop")))
