import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tapeline.workspace import Folder
from tests import made_up, side_by_side

_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # The UTC+05:45 offset exposes any result that depends on the session time zone.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # These settings only reduce the overhead of running thousands of tiny queries.
    "spark.sql.ui.retainedExecutions": "10",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def pytest_configure(config: pytest.Config) -> None:
    if not config.pluginmanager.is_registered(side_by_side):
        config.pluginmanager.register(side_by_side)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]").config(map=_SPARK_CONF).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(made_up.TABLE_COLUMNS, [])
    )


@pytest.fixture(scope="session")
def data_dirs(sample_dir, large_dir, odd_dir, empty_dir) -> dict[str, str]:
    return {
        "sample": sample_dir,
        "large": large_dir,
        "odd": odd_dir,
        "empty": empty_dir,
    }


@pytest.fixture
def fine_blocks(monkeypatch) -> None:
    """Sample every row so that even a few hundred rows are split into many blocks."""
    monkeypatch.setattr("tapeline.operators.blocks.SAMPLED_SHARE", 1.0)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "out"))
