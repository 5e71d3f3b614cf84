"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (SparkSession.builder.master("local[4]").appName("wharf-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", str(checkpoints))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def messages_df(spark, rows):
    """Build a messages DataFrame from (seq, message_id, publish_time text, attributes, value) tuples."""
    from pyspark.sql import functions as F

    from wharf.schemas import MESSAGES

    df = spark.createDataFrame(rows, "seq long, message_id string, publish_time string, attributes map<string,string>, value string")
    return df.withColumn("publish_time", F.col("publish_time").cast("timestamp")).select(*MESSAGES.fieldNames())
