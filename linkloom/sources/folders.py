"""Write-once output folders on any file system that Spark supports.

This module never overwrites, deletes or renames, because object stores cannot rename a folder atomically.
Output is written to its final location and committed by adding an empty `_SUCCESS` marker as the
last step. A restartable job leaves a partially written folder untouched and retries in a sibling folder.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, closing, contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Subfolder for records excluded from a text output. Spark skips it when reading the output.
SET_ASIDE_NAME = "_set_aside"


def _resolve_filesystem(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and qualified Path for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so that equivalent paths compare equal."""
    return _resolve_filesystem(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file at `path`, or of all files under it."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_marker(spark: SparkSession, folder: str, marker: str) -> None:
    """Create an empty file named `marker` in `folder` if it does not already exist."""
    fs, hadoop_path = _resolve_filesystem(spark, f"{folder}/{marker}")
    fs.createNewFile(hadoop_path)


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to `num_bytes` bytes from the start of a file, decompressing it based on its extension."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    with ExitStack() as stack:
        stream = stack.enter_context(closing(fs.open(hadoop_path)))
        if (codec := codec_factory.getCodec(hadoop_path)) is not None:
            stream = stack.enter_context(closing(codec.createInputStream(stream)))
        return bytes(stream.readNBytes(num_bytes))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the non-hidden files and folders in `path`."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    names = (
        (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else ()
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def list_completed_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the non-hidden folders in `path` that have a `_SUCCESS` marker."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return [
        name
        for name in list_children(spark, path)
        if fs.exists(hadoop_path.suffix(f"/{name}/{SUCCESS_MARKER}"))
    ]


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the output `path`, which must not exist yet, and write `_SUCCESS` if the block succeeds.

    Spark also writes this marker, so a write directly to `path` must either come last in the block
    or use `writer_without_success_marker`.
    """
    if exists(spark, path):
        raise FileExistsError(f"output already exists: {path}")
    yield path
    write_marker(spark, path, SUCCESS_MARKER)


def writer_without_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that omits the `_SUCCESS` marker, for writing one part of a larger output."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")


@dataclass(frozen=True)
class Stages:
    """The named stages of a restartable run, each stored in a folder and committed with a `_SUCCESS` marker."""

    spark: SparkSession
    path: str

    def claim(self, **arguments: object) -> None:
        """Bind the folder to a run's arguments, so that a run with different arguments cannot reuse its stages."""
        completed_stages = self.finished()
        markers = {
            name: f"argument-{name}-{_digest(value)}"
            for name, value in arguments.items()
        }
        for name, marker in markers.items():
            if any(
                stage.startswith(f"argument-{name}-") and stage != marker
                for stage in completed_stages
            ):
                raise ValueError(
                    f"{self.path} belongs to a run with other arguments: {name} differs"
                )
        for marker in markers.values():
            write_marker(self.spark, f"{self.path}/{marker}", SUCCESS_MARKER)

    def finished(self) -> dict[str, str]:
        """Return the folder of each completed stage, keyed by stage name."""
        folders = list_completed_folders(self.spark, self.path)
        return {
            folder.partition(".retry-")[0]: f"{self.path}/{folder}"
            for folder in folders
        }

    def writing(self, name: str) -> AbstractContextManager[str]:
        """Publish a stage. If its folder already exists, leave it untouched and use a new retry folder."""
        retry_names = (f"{name}.retry-{attempt}" for attempt in itertools.count(1))
        candidate_paths = (
            f"{self.path}/{folder}" for folder in itertools.chain([name], retry_names)
        )
        return publishing(
            self.spark,
            next(
                folder for folder in candidate_paths if not exists(self.spark, folder)
            ),
        )


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:16]
