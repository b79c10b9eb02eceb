"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``; it has no default.
"""

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="halfstar-test-"))
    yield session


@pytest.fixture()
def scratch():
    """A new folder for one test's own input files."""
    return tempfile.mkdtemp(prefix="halfstar-case-")
