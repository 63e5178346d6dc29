"""Shared fixtures: one local Spark session, the test tables and a SQL oracle.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession



@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="promptframe-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("promptframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    """A fresh folder for each test that writes files."""
    return tempfile.mkdtemp(prefix="promptframe-run-")
