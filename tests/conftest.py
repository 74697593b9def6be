import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from matchframe.session import build_session
from matchframe.sources.workspace import Workspace
from tests.builders import LARGE_DATA_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Sample dataset with one league."""
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Sample dataset with ten leagues, enough games to evaluate a model."""
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Sample dataset ten times the size of ``small_dir``, for events too rare to learn from less data."""
    return _get_sample_data_dir("sf0.1")


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    with settings(spark, LARGE_DATA_CONF):
        yield
