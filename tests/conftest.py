from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tillflow.deploy import ship_package


@pytest.fixture(scope="session")
def spark():
    s = (
        SparkSession.builder.master("local[*]")
        .appName("tillflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-test-ckpt-"))
    ship_package(s)
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_dir):
    return f"{data_dir}/odd"


def feed_of(spark, docs, start=0):
    """A landing table from a list of record texts, seq from ``start``."""
    rows = [(start + i, "2026-03-01 00:00:00", 1001, d) for i, d in enumerate(docs)]
    df = spark.createDataFrame(rows, "seq BIGINT, ts STRING, endpoint_id BIGINT, value STRING")
    return df.selectExpr("seq", "CAST(ts AS TIMESTAMP) AS ts", "endpoint_id", "value")
