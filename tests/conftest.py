"""Shared fixtures: one local Spark session, the test-data folders and DuckDB views."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from barlytics.schemas import TABLES
from barlytics.session import local_session


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="barlytics-test-")
    session = local_session(app="barlytics-tests", cores=4, checkpoint_dir=os.path.join(scratch, "shared"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    import duckdb

    return duckdb.connect()


def duck_views(con, base: str) -> None:
    """Register every source table in ``base`` as a DuckDB view under its own name."""
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
