"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
sys.path.insert(0, str(REPO))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark():
    from barline.session import STORE_CONF, build_session
    os.environ.setdefault("PYTHONPATH", str(REPO))
    session = build_session("barline-tests", master="local[4]", shuffle_partitions=8)
    scratch = tempfile.mkdtemp(prefix="barline-tests-")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set(STORE_CONF, os.path.join(scratch, "store"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="barline-case-")
