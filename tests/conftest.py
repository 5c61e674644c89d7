"""Shared fixtures: one local Spark session and the input folders."""

from __future__ import annotations

import os

import pytest

from rowcheck import data_dir
from starloom.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "starloom-tests", shuffle_partitions=4)
    checkpoint_root(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_root() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_root() -> str:
    """Tables with NULLs, repeated rows and repeated keys (skipped where not provided)."""
    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale folders")
    return path
