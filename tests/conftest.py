"""Shared pytest fixtures for the Spark session and test data directories."""

import os

import pytest

from seatcast.session import get_local_session
from tests import awkward


@pytest.fixture(scope="session")
def spark():
    session = get_local_session(4, memory="6g")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def model_dir():
    """Return the directory of a dataset with enough labelled journeys to evaluate accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write the small edge-case tables to a temporary directory and return its path."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_all_tables(data_dir)
    return str(data_dir)
