"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from skyledger.plans.workspace import Workspace
from skyledger.session import build_session
from skyledger.sources.datasets import RecordedDataset
from tests.odd_recording import write_edge_case_dataset
from tests.settings import treated_as_huge

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # The data spans this zone's DST gap on 2024-03-10, which must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.log.level": "OFF",
        }
    )


@pytest.fixture(scope="session")
def small(spark: SparkSession) -> RecordedDataset:
    """The smallest shared dataset (scale factor 0.001)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return RecordedDataset(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> RecordedDataset:
    """A small dataset consisting mostly of edge cases."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_dataset(folder)
    return RecordedDataset(spark, str(folder))


@pytest.fixture
def work(spark: SparkSession) -> Workspace:
    return Workspace(spark)


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with treated_as_huge(spark):
        yield


@pytest.fixture(params=["small", "huge"])
def at_either_size(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with the default settings and with the ``as_if_huge`` fixture."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
