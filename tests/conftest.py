import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_awkward_inputs
from tests.builders import write_inputs
from tidysheets.jobs import get_all_jobs
from tidysheets.session import build_session
from tidysheets.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session tuned for tiny tables, where few partitions suffice and planning and codegen dominate."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g -XX:MetaspaceSize=1g",
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(test_data) -> str:
    return str(test_data / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_awkward_inputs(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job by name on input tables passed as lists of rows."""
    return lambda name, **tables: get_all_jobs()[name](
        spark, write_inputs(tmp_path, **tables)
    )


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
