"""Shared fixtures: one local Spark session and the folder of sample catalogues.

TEST_DATA_DIR names the folder holding the sample catalogues sf0.001,
sf0.01 and sf0.1 (each with the five raw tables as Parquet).
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from civiclens.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(master="local[*]", shuffle_partitions=8, checkpoint_dir=f"{scratch}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf01(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
