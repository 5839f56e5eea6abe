import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dimlake.session import SETTINGS
from dimlake.sources.lake import Lake
from tests.odd_archive import write_archive
from tests.support import NO_BROADCAST, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample archives sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("odd"), n_events=3000, seed=1)


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("empty"), n_events=0, seed=1)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(params=[{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
def either_join(request, spark):
    """Run a test with and without broadcast joins, to cover small- and large-table plans."""
    with settings(spark, request.param):
        yield
