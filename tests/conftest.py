"""Shared pytest fixtures for the Spark session and test data."""

import os
from contextlib import ExitStack

import pytest

from tests import awkward, golden
from tests.support import changed_settings, start_session, write_tables
from tickfold.sources.warehouse import Warehouse
from tickfold.workspace import Workspace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables(seed=1))


@pytest.fixture(scope="session")
def golden_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("golden"), golden.TABLES)


@pytest.fixture
def space(spark, golden_dir, tmp_path):
    """Return a workspace over the golden tables, with a per-test warehouse seeded from them."""
    return Workspace(spark, golden_dir, str(tmp_path / "target"))


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings until the test ends."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))
