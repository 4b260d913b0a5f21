from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from rollbook.warehouse.store import Warehouse
from tests.rough_extracts import write_dirty_extracts
from tests.support import create_local_session, get_sample_extracts_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = create_local_session(tmp_path_factory.mktemp("scratch"))
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "district"))


@pytest.fixture(scope="session")
def rough_extracts(tmp_path_factory) -> str:
    """The smallest sample, with injected dirty data and skew on one student and one school."""
    extracts_dir = tmp_path_factory.mktemp("rough")
    write_dirty_extracts(get_sample_extracts_dir("sf0.001"), extracts_dir)
    return str(extracts_dir)
