from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from txnrisk.session import build_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Allow two attempts per task to mimic task retries on a cluster.
    session = build_session(
        "local[4,2]", {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the standard test dataset with 1,000 transactions."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to the standard test dataset with 10,000 transactions."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
