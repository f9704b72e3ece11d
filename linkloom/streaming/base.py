"""Base class for streaming jobs, providing a file source, checkpointing and idempotent micro-batches."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkloom.sources.tables import SCHEMAS
from linkloom.sources.versioned import VersionedTable


class StreamJob(ABC):
    """A job that reads incoming Parquet files and persists its tables and checkpoint under `store`.

    Batch n reads each table's snapshot preceding version n and writes version n. On restart, Spark
    replays the last batch, which reads the same snapshots and writes only the missing versions.
    No job sets a watermark, so late rows are never dropped.
    """

    input_table: ClassVar[str]

    def __init__(self, spark: SparkSession, store: str) -> None:
        self.spark = spark
        self.store = store

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored result."""

    def start(
        self, input_path: str, files_per_batch: int = 1000, every: str | None = None
    ) -> StreamingQuery:
        """Stream from `input_path` with trigger interval `every`, e.g. '1 minute'. If unset, process available files and stop."""
        # Raise maxFileAge, since by default Spark skips files with a modification time over a week old.
        options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
        reader = self.spark.readStream.schema(SCHEMAS[self.input_table]).options(
            **options
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = reader.parquet(input_path).writeStream.option(
            "checkpointLocation", f"{self.store}/progress"
        )
        return writer.trigger(**trigger).foreachBatch(self.apply).start()

    def catch_up(self, input_path: str, files_per_batch: int = 1000) -> DataFrame:
        """Process the files that have arrived since the last run, and return the result."""
        self.start(input_path, files_per_batch).awaitTermination()
        return self.result()

    def table(
        self, name: str, schema: str, *key: str, cluster_by: str | None = None
    ) -> VersionedTable:
        """Return the versioned table `name` in this job's store."""
        return VersionedTable(
            self.spark, f"{self.store}/{name}", schema, key, cluster_by
        )
