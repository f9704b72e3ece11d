"""Session settings that control task sizing and partitioning."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SLICE_ROWS_KEY = "spark.linkloom.sliceRows"
TASK_ROWS_KEY = "spark.linkloom.taskRows"

# Below this many rows, the overhead of an extra task outweighs the gain in parallelism.
_MIN_TASK_ROWS = 50_000


def get_slice_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot and is split across tasks."""
    return int(spark.conf.get(SLICE_ROWS_KEY, "100000"))


def get_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows per task in an iterative job."""
    return int(spark.conf.get(TASK_ROWS_KEY, "8000000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(
    spark: SparkSession, row_count: int, max_cores: float = math.inf
) -> int:
    """Choose enough partitions for a loop over `row_count` narrow rows to bound task size and use up to `max_cores`."""
    min_partitions = math.ceil(row_count / get_task_rows(spark))
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        max_cores,
        math.ceil(row_count / _MIN_TASK_ROWS),
    )
    return max(2, min_partitions, parallelism)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply SQL settings inside the block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Inside the block, delete each query's shuffle files when it ends instead of waiting for garbage collection."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    )
