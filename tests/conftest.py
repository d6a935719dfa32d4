"""Shared fixtures for the Spark session and test data directories."""

import os
import time
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import write_tables
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps are converted to the time zone of the Python process.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = (
        SparkSession.builder.master("local[*]")
        .appName("roadledger tests")
        .config("spark.driver.memory", "3g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -Xmn400m -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.buffer.pageSize", "2m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory of about 12,000 realistic reports with their feed and CSV archive."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory with a few hundred rows per table, most of them edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_tasks(monkeypatch) -> None:
    """Lower the task size and broadcast thresholds so that small inputs exercise the large-input code paths."""
    monkeypatch.setattr("roadledger.operators.running.HOT_GROUP_ROWS", 20)
    monkeypatch.setattr("roadledger.operators.running.ROWS_PER_RANGE", 20)
    monkeypatch.setattr("roadledger.operators.components.EDGES_PER_TASK", 20)
    monkeypatch.setattr("roadledger.operators.proximity.POINTS_PER_CELL", 8)
    monkeypatch.setattr("roadledger.scratch.BROADCAST_LIMIT_BYTES", 0)


@pytest.fixture(params=["ordinary tasks", "tiny tasks"])
def task_size(request) -> None:
    """Run a test with the default thresholds, then again with ``tiny_tasks``."""
    if request.param == "tiny tasks":
        request.getfixturevalue("tiny_tasks")
