"""Fixtures for the shared Spark session and the data directories used by report tests."""

import os
from pathlib import Path

import pytest

from tests import odd_tables
from tillflow.session import build_session

# Thousands of tiny jobs run faster with C1-only JIT compilation and the parallel GC.
TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session in a non-UTC time zone to expose any dependence on the session time zone."""
    work_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        master="local[*,2]",
        conf={
            "spark.checkpoint.dir": str(work_dir / "shared"),
            "spark.driver.extraJavaOptions": TEST_JVM_OPTIONS,
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write_tables(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def data_dirs(sample_dir, odd_dir, empty_dir) -> list[str]:
    return [sample_dir, odd_dir, empty_dir]


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
