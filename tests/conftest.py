import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        # Retry a failed task once, to mimic task retries on a cluster.
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "2")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a session config setter, and revert every value set during the test on teardown."""
    original_conf = spark.conf.getAll
    yield spark.conf.set
    for key, value in spark.conf.getAll.items():
        if key not in original_conf:
            spark.conf.unset(key)
        elif original_conf[key] != value:
            spark.conf.set(key, original_conf[key])


@pytest.fixture(params=["broadcast", "shuffled"])
def join_strategy(request, monkeypatch) -> str:
    """Run a test twice: with the default join thresholds, and with thresholds that force salted shuffle joins."""
    if request.param == "shuffled":
        monkeypatch.setattr("tablesieve.operators.joins.BROADCAST_BYTES", -1)
        monkeypatch.setattr("tablesieve.operators.joins.ROWS_PER_SALT", 2)
    return request.param


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory) -> str:
    """The tiny dataset with edge-case values, malformed lines and one heavily duplicated row."""
    return odd_tables.write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory) -> str:
    """A dataset in which every table is empty."""
    return odd_tables.write_empty_tables(tiny_dir, tmp_path_factory.mktemp("empty"))
