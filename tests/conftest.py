"""Shared fixtures: one local session, a fresh shared folder, and the test-table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` (and the
``odd`` copy with nulls and repeated rows, when present).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from fleetlens.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="fleetlens-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    for cand in (os.path.join(data_root(), "odd"), os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")):
        if os.path.isdir(cand):
            return cand
    return os.path.join(data_root(), "sf0.001")
