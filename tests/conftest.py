import os
import time
from pathlib import Path

import pytest

from spokehouse.session import build_session
from spokehouse.warehouse import Warehouse
from tests.extracts import write_extract


@pytest.fixture(scope="session")
def spark():
    # collect() converts timestamps to the time zone of the Python process.
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # On small test data, the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[8,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing sample extracts of several sizes."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def extract_of(tmp_path_factory):
    """Return a factory that writes the given tables as a new extract and returns its path."""
    return lambda **tables: str(
        write_extract(tmp_path_factory.mktemp("extract"), tables)
    )


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def override_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, str(value))

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
