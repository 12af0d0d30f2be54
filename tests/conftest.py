"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os

import pytest

from wellspark.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="wellspark-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def rows(df, *cols):
    """Collected rows as plain tuples, in a stable order."""
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)
