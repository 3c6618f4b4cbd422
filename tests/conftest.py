"""Shared fixtures: one local Spark session and the stored test tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` (a small copy with nulls, repeated rows and keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from spendlens.sources import DataFolder


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("spendlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spendlens-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder_for(spark, data_root: str, name: str) -> DataFolder:
    return DataFolder(spark, os.path.join(data_root, name))


@pytest.fixture(scope="session")
def small(spark, data_root) -> DataFolder:
    return folder_for(spark, data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(spark, data_root) -> DataFolder:
    return folder_for(spark, data_root, "odd")


@pytest.fixture(scope="session")
def tiny(spark, data_root) -> DataFolder:
    return folder_for(spark, data_root, "sf0.001")
