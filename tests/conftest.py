"""Shared fixtures: the Spark session and the sample data used by all tests."""

import os

import pytest

from tablewright.session import build_session
from tests.support import open_views


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that queries are tested on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.log.level": "ERROR",
    }
    # Use four cores and retry each failed task once.
    session = build_session("local[4,2]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables", "sf0.01")
    )


@pytest.fixture(scope="session")
def database(data_dir):
    with open_views(data_dir) as connection:
        yield connection


@pytest.fixture
def without_adaptive_execution(spark):
    """Disable adaptive query execution so that Spark does not coalesce small shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")
