"""Shared fixtures: one local Spark session and the test tables folder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _tables_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("tally-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="tally-test-ckpt-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def tables_root() -> str:
    return _tables_root()


@pytest.fixture(scope="session")
def sf001(tables_root) -> str:
    return os.path.join(tables_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(tables_root) -> str:
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(tables_root) -> str:
    return os.path.join(tables_root, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tally-test-")
