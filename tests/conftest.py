import os
import tempfile

import pytest
from pyspark import SparkConf

from forgeline.session import build_session


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    if not SparkConf().get("spark.checkpoint.dir", None):
        conf["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    conf["spark.forgeline.store.dir"] = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[*]", "forgeline-tests", **conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1")
    return root
