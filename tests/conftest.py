from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from linkloom.plans.settings import SLICE_ROWS_KEY, session_settings
from linkloom.session import build_session
from tests import odd_wiki

# The tests run thousands of tiny jobs, which do not benefit from the optimising JIT compiler and spawn many processes.
_SMALL_JOB_JVM_OPTIONS = "-XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1 -Djdk.lang.Process.launchMechanism=VFORK"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": 8,
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": _SMALL_JOB_JVM_OPTIONS,
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": False,
        # Results must not depend on the session time zone, so use one with a large UTC offset.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = build_session("linkloom-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_wiki.write(tmp_path_factory.mktemp("odd-tables"))


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force large-table query plans on small inputs: disable auto-broadcast joins and lower the hot-key threshold."""
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, SLICE_ROWS_KEY: 9}
    ):
        yield
