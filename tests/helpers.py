"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import bz2
import gzip
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.graph import Graph
from linkloom.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_graph(
    spark: SparkSession, pages: Iterable[str], links: Iterable[tuple[str, str]]
) -> Graph:
    return Graph.build(
        frame(spark, zip(pages), "page string"),
        frame(spark, links, "src string, dst string"),
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written with no rows."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_files(output_dir: Path, contents: Mapping[str, str]) -> str:
    """Write text files, inferring the compression codec from each file extension."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, text in contents.items():
        compress = {
            ".gz": gzip.compress,
            ".bz2": lambda data: bz2.compress(data, 1),
        }.get(Path(name).suffix, bytes)
        (output_dir / name).write_bytes(compress(text.encode()))
    return str(output_dir)


def list_part_files(output_dir: Path | str) -> list[Path]:
    return sorted(Path(output_dir).glob("part-*"))


def read_output_lines(output_dir: Path | str) -> list[str]:
    return "".join(
        part.read_bytes().decode() for part in list_part_files(output_dir)
    ).split("\n")[:-1]


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples with UTC timestamps, sorted by non-float values so rounding cannot affect the order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = [
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    ]
    return sorted(
        rows,
        key=lambda row: [
            (value is not None, value) for value in row if not isinstance(value, float)
        ],
    )


def collect_by_key(df: DataFrame) -> dict:
    """Return a dict mapping the first column, which must be unique, to the remaining column values."""
    rows = collect_sorted_rows(df)
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(row) == 2 else row[1:] for row in rows}


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(sql).to_arrow_table()
    assert actual_df.columns == expected.column_names
    assert collect_sorted_rows(actual_df) == [
        tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-15)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in collect_sorted_rows(expected)
    ]
