"""Shared fixtures: one local Spark session, a scratch checkpoint folder, and
the folder holding the sample landing tables (``TEST_DATA_DIR``)."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from paddock.session import build_session

    session = build_session("local[*]", "paddock-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="paddock-tests-")
        session.sparkContext.setCheckpointDir(folder)
        session.conf.set("spark.checkpoint.dir", folder)
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark) -> str:
    """A new empty folder under the checkpoint root."""
    from paddock.session import new_workspace

    return new_workspace(spark, "test")
