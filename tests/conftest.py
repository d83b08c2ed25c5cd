"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import options
from wellbook.session import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS, build_session


@pytest.fixture(scope="session", autouse=True)
def spark() -> SparkSession:
    """Create a local SparkSession with the recommended config and one retry per failed task."""
    session = build_session(
        "local[*,2]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory with the widest range of data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def out(tmp_path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def as_if_huge() -> Iterator[None]:
    """Force small inputs through the large-data code paths: group splitting and salted joins."""
    overrides = {
        MAX_GROUP_ROWS: "2",
        MAX_BROADCAST_ROWS: "0",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with options(overrides):
        yield
