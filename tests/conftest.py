"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from solstice.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="solstice-tests")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    """Tables with nulls, repeated rows and repeated keys; falls back to the smallest scale."""
    path = os.path.join(data_dir, "odd")
    return path if os.path.isdir(path) else os.path.join(data_dir, "sf0.001")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="solstice-test-", dir="/tmp")
