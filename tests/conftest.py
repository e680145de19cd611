"""Shared fixtures for the Spark session, source datasets and warehouses."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallymill.session import build_session
from tallymill.sources.schemas import SOURCE_TABLES
from tallymill.sources.warehouse import Warehouse
from tests.dirty_rows import generate_dirty_tables
from tests.support import Deliveries


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """A local Spark session with a tiny partition size, so even small tables span partitions."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.tallymill.rowsPerPartition": "256",
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_values = {}

    def set_option(key: str, value: str) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_option
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def _get_sample_folder(scale: str) -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample(spark: SparkSession) -> Deliveries:
    """The smallest realistic sample dataset."""
    return Deliveries(spark, _get_sample_folder("sf0.001"))


@pytest.fixture(scope="session")
def large_sample(spark: SparkSession) -> Deliveries:
    """A sample dataset large enough to evaluate estimators and trained models."""
    return Deliveries(spark, _get_sample_folder("sf0.1"))


@pytest.fixture(scope="session")
def dirty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Deliveries:
    """A dataset with nulls, duplicates, malformed values and boundary timestamps."""
    dataset = Deliveries(spark, tmp_path_factory.mktemp("dirty"))
    for name, rows in generate_dirty_tables(seed=1).items():
        dataset.deliver(name, *rows)
    return dataset


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Deliveries:
    """A dataset in which every source table is empty."""
    dataset = Deliveries(spark, tmp_path_factory.mktemp("empty"))
    for name in SOURCE_TABLES:
        dataset.deliver(name)
    return dataset


@pytest.fixture(params=["sample", "dirty", "empty"])
def deliveries(request: pytest.FixtureRequest) -> Deliveries:
    """Parametrize a test over the sample, dirty and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def source(spark: SparkSession, tmp_path: Path) -> Deliveries:
    """A temporary source dataset for the test to populate with its own rows."""
    return Deliveries(spark, tmp_path / "source")


@pytest.fixture
def warehouse_dir(tmp_path: Path) -> str:
    """The path of a warehouse directory that doesn't exist yet."""
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    """The warehouse in ``warehouse_dir``."""
    return Warehouse(spark, warehouse_dir)
