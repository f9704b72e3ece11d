"""Fault-tolerant checkpointing, with size metrics collected during materialization."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, DataType, StringType

from linkloom.plans.settings import get_broadcast_threshold, get_shuffle_partitions

CheckpointFn = Callable[[DataFrame], DataFrame]

_FIELD_BYTES = 16
_HASH_TABLE_BYTES = 32 * 1024 * 1024


def checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    A session on a single machine may leave the setting out and gets a temporary folder. On a cluster
    it is required, since every executor must reach the folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if current_dir and (
        not configured_dir or urlparse(configured_dir).path.strip("./") in current_dir
    ):
        return current_dir
    if not configured_dir and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="linkloom-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared checkpoint directory."""
    checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def write_through(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame` via Parquet, which enables column pruning and gives Spark accurate size statistics."""
    spark = frame.sparkSession
    path = scratch_path(spark, "table")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def checkpoint_with_metrics(
    frame: DataFrame, *metrics: Column, cut: CheckpointFn = checkpoint
) -> tuple[DataFrame, dict[str, Any]]:
    """Truncate the lineage of `frame` and evaluate named aggregates in the same job.

    The aggregates run in the job's final stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    return cut(frame.observe(observation, *metrics)), observation.get


@dataclass(frozen=True)
class SizedFrame:
    """A materialized DataFrame with its row count and size, so planning need not rely on optimizer estimates."""

    frame: DataFrame
    rows: int
    size_bytes: int

    @classmethod
    def of_numbers(cls, frame: DataFrame, row_count: int) -> SizedFrame:
        """Wrap a DataFrame of fixed-width columns whose row count is already known."""
        return cls(frame, row_count, row_count * _FIELD_BYTES * len(frame.columns))

    @property
    def fits_broadcast(self) -> bool:
        """Whether the measured size is within the session's broadcast threshold."""
        return self.size_bytes <= get_broadcast_threshold(self.frame.sparkSession)

    @property
    def shuffle_strategy(self) -> str:
        """The join hint for a table too large to broadcast. A hash join avoids the sort but cannot spill."""
        bytes_per_task = self.size_bytes / get_shuffle_partitions(
            self.frame.sparkSession
        )
        return "shuffle_hash" if bytes_per_task <= _HASH_TABLE_BYTES else "merge"

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it fits, else a shuffle hint. Does not handle hot keys."""
        return self.frame.hint(
            "broadcast" if self.fits_broadcast else self.shuffle_strategy
        )

    def project(self, *expressions: str) -> SizedFrame:
        """Select or rename columns, keeping the original size as an upper bound."""
        return replace(self, frame=self.frame.selectExpr(*expressions))


def materialize_with_size(
    frame: DataFrame, cut: CheckpointFn = checkpoint
) -> SizedFrame:
    """Materialize `frame` and measure its size in the same job."""
    materialized_df, metric_values = checkpoint_with_metrics(
        frame, *_size_metrics(frame), cut=cut
    )
    return SizedFrame(materialized_df, **metric_values)


def measure_materialized(df: DataFrame) -> SizedFrame:
    """Measure the size of an already materialized DataFrame. Requires one scan."""
    return SizedFrame(df, *df.agg(*_size_metrics(df)).first())


def _size_metrics(frame: DataFrame) -> tuple[Column, Column]:
    row_bytes = " + ".join(
        _bytes_sql(f"`{field.name}`", field.dataType) for field in frame.schema
    )
    return F.expr("count(*) AS rows"), F.expr(
        f"coalesce(sum({row_bytes}), 0) AS size_bytes"
    )


def _bytes_sql(value: str, data_type: DataType) -> str:
    """Build a SQL expression for the size of one value in a join's hash table, in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        payload = f"octet_length({value})"
    elif isinstance(data_type, ArrayType):
        payload = f"aggregate({value}, 0L, (total, item) -> total + {_bytes_sql('item', data_type.elementType)})"
    elif isinstance(data_type, AtomicType):
        payload = "0"
    else:
        raise TypeError(f"cannot measure a column of type {data_type.simpleString()}")
    return f"({_FIELD_BYTES}L + coalesce({payload}, 0))"
