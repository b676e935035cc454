"""Shared Spark session and test-data location for the test suite."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("cityframe-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    if "spark.checkpoint.dir" not in dict(SparkConf().getAll()):
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="cityframe-ckpt-"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")
