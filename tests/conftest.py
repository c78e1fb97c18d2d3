"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from roomledger.session import start_session
from roomledger.sources.warehouse import Warehouse
from tests import estates


@pytest.fixture(scope="session")
def spark():
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Disable the optimizing JIT compiler, which costs more time than it saves on small tables.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1"
            ),
            "spark.sql.shuffle.partitions": "8",
            # A half-hour offset and daylight saving time expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.log.level": "OFF",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return estates.write_tables(
        tmp_path_factory.mktemp("messy"), **estates.generate_messy_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return estates.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes tables to a new data directory and returns its path. Omitted tables are empty."""
    return lambda **rows_by_table: estates.write_tables(
        tmp_path_factory.mktemp("data"), **rows_by_table
    )


@pytest.fixture
def warehouse(spark):
    return Warehouse.temporary(spark)
