"""Shared fixtures for the Spark session and the sample data."""

import os

import pytest

from tests.support import connect_tables
from uptake.queries.statements import load_statements
from uptake.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Mount the local disk through ViewFS to simulate storage that only Spark can access.
        "spark.hadoop.fs.viewfs.mounttable.remote.linkFallback": "file:///",
    }
    with build_session("local[*]", settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


def sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def data_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_data_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def stated(data_dir):
    """Return a function that runs a named SQL statement on the sample tables in DuckDB."""
    connection = connect_tables(data_dir)
    statements = load_statements()
    return lambda name: connection.sql(statements[name]).to_arrow_table()
