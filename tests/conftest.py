"""Shared Spark session and data directory fixtures."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from driftline.session import create_session
from tests.awkward_market import write_edge_case_market
from tests.support import LARGE_TABLE_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": tmp_path_factory.mktemp("shared").as_uri(),
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        # Jobs on small inputs finish too quickly to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
    }
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def market() -> str:
    """Return the path to the shared test dataset of 100 symbols."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the test tables' folder sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_market(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Write small tables covering every edge case their constraints allow, and return the directory."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_market(data_dir)
    return str(data_dir)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of the test."""
    with ExitStack() as cleanup:

        def set_conf(key: str, value: object) -> None:
            cleanup.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, str(value))

        yield set_conf


@pytest.fixture
def nothing_is_small(configure: Callable[[str, object], None]) -> None:
    """Force the operators to use their large-table query plans."""
    for conf_entry in LARGE_TABLE_CONF.items():
        configure(*conf_entry)
