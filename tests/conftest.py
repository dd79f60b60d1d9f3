"""Shared fixtures: a local Spark session and directories of source tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfcover.sources.storage import Location
from tests.dirty import write_dirty_tables
from tests.support import local_session, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return local_session()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory that holds the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dirty_tables(tmp_path_factory.mktemp("dirty"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty source tables, except for the one store that the extract requires to start."""
    stores = [{"list_pos": 1, "store_code": "S1", "store_name": "North"}]
    return write_tables(tmp_path_factory.mktemp("empty"), store_list=stores)


@pytest.fixture
def root(spark: SparkSession, tmp_path: Path) -> Location:
    """Return a new temporary location whose name needs escaping in a URI."""
    return Location(spark, str(tmp_path / "my store+50%"))
