"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from studyloom.session import RECOMMENDED_CONF, apply_runtime_conf


def data_dir(scale: str) -> str:
    """Folder of the tables at one scale ('sf0.001', 'sf0.01', 'sf0.1', 'odd')."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("studyloom-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "4g")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="studyloom-test-"))
    apply_runtime_conf(session)
    yield session


def normalize(value):
    """A comparable, hashable form of one cell."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "tolist"):
        return normalize(value.tolist())
    if hasattr(value, "isoformat"):
        return value.isoformat(sep=" ")
    return value


def sorted_rows(rows):
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)
