"""Executor-side file I/O for two operations Spark's data sources lack: seeking and streaming a single line.

Uses Arrow's file systems, which support local files, HDFS and common object stores.
"""

from __future__ import annotations

import itertools
import re
import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Row

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COMPRESSIONS = {"gz": "gzip", "bz2": "bz2"}
_SKIP_BYTES = 1 << 20
_RECORDS_PER_BATCH = 64


def write_runs_as_lines(folder: str, runs: Iterator[Row]) -> None:
    """Write sorted (owner, text) runs as one line per owner. A retried task overwrites the same file."""
    if (first_run := next(runs, None)) is None:
        return
    fs, path = _resolve_filesystem(
        f"{folder}/part-long-{TaskContext.get().partitionId():05d}.txt"
    )
    with fs.open_output_stream(path) as file:
        for owner, owner_runs in itertools.groupby(
            itertools.chain([first_run], runs), lambda run: run.owner
        ):
            file.write(owner.encode())
            file.writelines(f"\t{run.text}".encode() for run in owner_runs)
            file.write(b"\n")


def read_records(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append the `record` read at each (file_name, byte_offset, byte_length). Rows must be sorted by those columns."""
    current_file_name = None
    file = pa.BufferReader(b"")
    position = 0
    try:
        for batch in batches:
            for start in range(0, len(batch), _RECORDS_PER_BATCH):
                locations, records = batch.slice(start, _RECORDS_PER_BATCH), []
                for location in locations.to_pylist():
                    if location["file_name"] != current_file_name:
                        file.close()
                        current_file_name, position = location["file_name"], 0
                        file = _open(f"{folder}/{current_file_name}")
                    _skip_bytes(file, location["byte_offset"] - position)
                    records.append(file.read(location["byte_length"]))
                    position = location["byte_offset"] + location["byte_length"]
                yield locations.append_column("record", pa.array(records, pa.binary()))
    finally:
        file.close()


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", path), safe="/:@"))


def _open(path: str) -> pa.NativeFile:
    fs, fs_path = _resolve_filesystem(path)
    compression = _COMPRESSIONS.get(path.rpartition(".")[2])
    return (
        fs.open_input_stream(fs_path, compression)
        if compression
        else fs.open_input_file(fs_path)
    )


def _skip_bytes(file: pa.NativeFile, num_bytes: int) -> None:
    if file.seekable():
        file.seek(min(file.tell() + num_bytes, file.size()))
        return
    while num_bytes and (skipped := len(file.read(min(num_bytes, _SKIP_BYTES)))):
        num_bytes -= skipped
