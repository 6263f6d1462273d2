"""Shared fixtures: one local Spark session and the test data folders.

The folder that holds sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR environment
variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(sf: str = "0.01") -> str:
    return f"{data_root()}/sf{sf}"


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("reviewlab-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="reviewlab-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf01():
    return data_dir("0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="reviewlab-test-")
