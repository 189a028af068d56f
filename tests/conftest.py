"""Spark session and data fixtures shared by all tests."""

import os

import hypothesis
import pytest
from pyspark.sql import SparkSession

from keelgap import session
from keelgap.operators.lookups import BROADCAST_ROWS_SETTING
from keelgap.operators.pairing import BLOCK_ROWS_SETTING
from keelgap.operators.sequencing import SLICE_ROWS_SETTING
from tests import building

pytest.register_assert_rewrite("tests.comparing")
hypothesis.settings.register_profile(
    "beside a busy JVM",
    deadline=None,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("beside a busy JVM")

# Tests run thousands of tiny jobs, each with its own generated code.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn1g -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a non-UTC time zone to expose any dependence on that setting."""
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    spark_session = (
        session.session_builder("tests")
        .master("local[*]")
        .config(map=settings)
        .getOrCreate()
    )
    spark_session.sparkContext.setLogLevel("ERROR")
    return spark_session


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    """Create a session with low thresholds, so small inputs exercise all large-data code paths."""
    spark_session = spark.newSession()
    spark_session.conf.set(SLICE_ROWS_SETTING, "60")
    spark_session.conf.set(BLOCK_ROWS_SETTING, "16")
    spark_session.conf.set(BROADCAST_ROWS_SETTING, "0")
    spark_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    return spark_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def data(tmp_path_factory):
    """Return a factory that writes tables to a new data directory; omitted tables are empty."""
    return lambda **tables: building.write_tables(
        tmp_path_factory.mktemp("data"), **tables
    )
