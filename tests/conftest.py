import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("batchwatch-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="batchwatch-tests-"))
    yield session


@pytest.fixture(scope="session")
def tiny_dir():
    return f"{DATA_ROOT}/sf0.001"


@pytest.fixture(scope="session")
def small_dir():
    return f"{DATA_ROOT}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir():
    return f"{DATA_ROOT}/odd"


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="batchwatch-test-", dir="/tmp")
