"""Shared fixtures: one local Spark session for the whole test run, and the
folder of test tables (``$TEST_DATA_DIR``, holding sf0.001, sf0.01, sf0.1
and odd)."""

from __future__ import annotations

import os
import tempfile

import pytest

from tierhouse.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="tierhouse-test-")


@pytest.fixture(scope="session")
def spark(scratch_dir):
    session = build_session(
        "local[4]",
        app_name="tierhouse-tests",
        conf={
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.sql.warehouse.dir": os.path.join(scratch_dir, "warehouse"),
            "tierhouse.warehouse.dir": os.path.join(scratch_dir, "layers"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch_dir, "checkpoints"))
    yield session
    session.stop()
