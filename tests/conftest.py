"""Shared fixtures: one local Spark session and the catalogue test tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))



def data_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from reelmart.session import build_session

    session = build_session("local[4]", "reelmart-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelmart-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_folder() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="reelmart-test-")
