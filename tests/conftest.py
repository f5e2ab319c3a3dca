"""Shared fixtures: a local Spark session and the test tables.

``TEST_DATA_DIR`` names the folder holding the table folders ``sf0.001``,
``sf0.01``, ``sf0.1`` and ``odd``.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tables import data_root
from tidemark.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="tidemark-tests-")
    session = build_session(master="local[8]", app_name="tidemark-tests",
                            shuffle_partitions=8, checkpoint_dir=scratch,
                            extra={"spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")
