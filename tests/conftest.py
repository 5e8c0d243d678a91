import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from parcelworks.workspace import SETTINGS
from tests.awkward_market import EdgeCaseMarketGenerator, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = (
        SparkSession.builder.master("local[4]")
        .config(map=SETTINGS | settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(params=["sf0.001", "sf0.01"])
def sample_market(request, data_root):
    return str(data_root / request.param)


@pytest.fixture(scope="session")
def typical_market(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_market(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseMarketGenerator(1).tables()
    )


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory):
    """Write empty tables except for exchange rates, without which the FX job fails by design."""
    fx_tables = {"fx_observations": EdgeCaseMarketGenerator(1).observations()}
    return write_tables(tmp_path_factory.mktemp("empty"), fx_tables)


@pytest.fixture(params=["typical", "awkward", "empty"])
def any_market(request):
    return request.getfixturevalue(f"{request.param}_market")
