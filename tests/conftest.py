"""Shared fixtures: one local Spark session and small tables written by the tests."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from caudal.config import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", app="caudal-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="caudal-test-checkpoint-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(test_data_root) -> str:
    return os.path.join(test_data_root, "sf0.01")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="caudal-test-")


def write_tables(spark: SparkSession, folder: str, **tables) -> str:
    """Write ``name=(rows, schema)`` pairs as ``folder/name.parquet``."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
