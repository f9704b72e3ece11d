"""Read and write link lists, rank states, the page count and rank reports as text files.

The writers do not create success markers; `publishing` handles that.
"""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions import lines
from linkloom.plans.ordering import SortedLists, number_rows
from linkloom.sources.folders import qualify_path, exists, writer_without_success_marker
from linkloom.sources.task_files import write_runs_as_lines

# The count file contains a single line: this label, a tab and the page count.
COUNT_LABEL = "N="


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at `path` into a `line_text` column, one row per line."""
    return spark.read.text(path).withColumnRenamed("value", "line_text")


def write_link_lists(link_lists: SortedLists, path: str) -> None:
    """Write tab-separated link lists, one line per page. Long lists are streamed to the file."""
    writer_without_success_marker(
        link_lists.short.select(lines.format_list_line("owner", "text"))
    ).text(path)
    if link_lists.long is not None:
        sorted_runs = link_lists.long.repartition("owner").sortWithinPartitions(
            "owner", "run"
        )
        sorted_runs.foreachPartition(
            partial(write_runs_as_lines, qualify_path(sorted_runs.sparkSession, path))
        )


def read_link_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_link_lists` as (page, links array)."""
    line = F.col("line_text")
    return read_lines(spark, path).select(
        lines.list_page(line).alias("page"), lines.links(line).alias("links")
    )


def write_rank_state(state: DataFrame, path: str) -> None:
    """Write (page, rank, links array) rows as state lines."""
    writer_without_success_marker(
        state.select(
            lines.format_state_line(
                "page", F.col("rank"), F.concat_ws(lines.TAB, "links")
            )
        )
    ).text(path)


def read_rank_state(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_rank_state` as (page, rank, links array). Lines are not validated."""
    page_and_rank = lines.list_page("line_text")
    return read_lines(spark, path).select(
        F.regexp_replace(page_and_rank, r", [^ ]+\z", "").alias("page"),
        F.substring_index(page_and_rank, " ", -1).cast("double").alias("rank"),
        lines.links("line_text").alias("links"),
    )


def write_page_count(spark: SparkSession, page_count: int, path: str) -> None:
    """Write the page count as a single one-line file under `path`."""
    writer_without_success_marker(
        spark.range(1, numPartitions=1).select(F.lit(f"{COUNT_LABEL}\t{page_count}"))
    ).text(path)


def read_page_count(spark: SparkSession, path: str) -> int:
    """Read the page count. Raise if the file is missing or malformed, since every rank depends on it."""
    if not exists(spark, path):
        raise FileNotFoundError(f"no count file at {path}")
    first_lines = [row.line_text for row in read_lines(spark, path).take(2)]
    match = (
        re.fullmatch(rf"{COUNT_LABEL}\t([0-9]+)", first_lines[0].strip())
        if len(first_lines) == 1
        else None
    )
    if match is None:
        raise ValueError(
            f"{path} must hold one line of {COUNT_LABEL!r}, a tab and the number of pages"
        )
    return int(match.group(1))


def write_report(ranks: DataFrame, path: str) -> None:
    """Write (page, rank) rows to one file, sorted by descending rank, then page. Intended for threshold-filtered ranks."""
    write_sorted_report(
        ranks.repartition(1).sortWithinPartitions(F.desc("rank"), "page"), path
    )


def write_sorted_report(ranks: DataFrame, path: str) -> None:
    """Write presorted (page, rank) rows. Reading the part files in name order preserves the sort order."""
    writer_without_success_marker(
        ranks.select(lines.format_report_line("page", F.col("rank")))
    ).text(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report as (page, rank)."""
    return _parse_report(spark.read.text(path))


def read_numbered_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report as (page, rank, position), where position is the 1-based line number."""
    positioned_lines = spark.read.text(path).selectExpr(
        "value",
        "_metadata.file_name",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS place",
    )
    numbered_lines = number_rows(
        positioned_lines, ["file_name", "file_block_start", "place"], "line"
    ).frame
    return _parse_report(numbered_lines, F.expr("line + 1 AS position"))


def _parse_report(text: DataFrame, *extra_cols: Column) -> DataFrame:
    rank = F.substring_index("value", lines.TAB, -1).cast("double")
    return text.select(
        lines.list_page("value").alias("page"), rank.alias("rank"), *extra_cols
    )
