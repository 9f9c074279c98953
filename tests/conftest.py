"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from riskloom.session import create_local_session, settings
from tests.awkward import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    session = create_local_session("riskloom-tests")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory containing the bank tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Treat every input as large and detect every skewed key, to exercise the cluster-scale code paths."""
    monkeypatch.setattr("riskloom.operators.skew.PROBE_FRACTION", 1.0)
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with settings(spark, large_input_conf):
        yield


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write the edge-case tables from ``tests.awkward`` to a temporary directory and return its path."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())
