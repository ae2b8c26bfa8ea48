"""Shared fixtures: one local Spark session and a scratch folder."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest

from trackside.session import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        app="trackside-tests",
        master="local[*]",
        **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
