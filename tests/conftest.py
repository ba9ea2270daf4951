import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyworks.run_times import AS_OF_ENV_VAR, RUN_TIME_ENV_VAR
from tallyworks.session import session_builder
from tests.odd_rows import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session", autouse=True)
def pinned_moments():
    """Pin the run time and as-of timestamp to the values assumed by the jobs' reference SQL."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setenv(RUN_TIME_ENV_VAR, "2024-06-01 00:00:00")
        monkeypatch.setenv(AS_OF_ENV_VAR, "2024-05-28 12:00:00")
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        session_builder()
        # Allow one retry per task, since failed tasks are also retried on a cluster.
        .master("local[*,2]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strict_spark(spark) -> SparkSession:
    """Return a session that forces large-data execution paths and uses a time zone with DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
