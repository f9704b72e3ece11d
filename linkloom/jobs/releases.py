"""Publish a completed run's results as versioned, verifiable releases.

Each release is a new directory with the three results and a manifest. It is committed only once its
marker is written, so readers still see the previous release if publishing is interrupted.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions import lines
from linkloom.operators.link_lists import parse_state_lines
from linkloom.operators.ranking import REPORT_FACTOR, top_pages
from linkloom.plans.actions import run_concurrently
from linkloom.plans.lineage import checkpoint
from linkloom.plans.loops import union_all
from linkloom.sources.folders import (
    SET_ASIDE_NAME,
    list_children,
    list_completed_folders,
    exists,
    publishing,
    writer_without_success_marker,
)
from linkloom.sources.text_files import read_lines, write_page_count

RESULT_NAMES = ("outlink", "n", "report")

_RELEASE_PATTERN = re.compile(r"release-(\d{10})")
_MANIFEST_METRICS = ("line_count", "byte_count", "checksum")


class CorruptReleaseError(ValueError):
    """The files of a release do not match its manifest."""


def publish_release(
    spark: SparkSession, state: str, output: str, report_factor: float = REPORT_FACTOR
) -> str:
    """Publish a saved rank state's out-link lists, page count and report as the next release in `output`."""
    versions = (
        int(match.group(1))
        for name in list_children(spark, output)
        if (match := _RELEASE_PATTERN.fullmatch(name))
    )
    with publishing(
        spark, f"{output}/release-{max(versions, default=0) + 1:010d}"
    ) as release_dir:
        pages, malformed = parse_state_lines(read_lines(spark, state))
        page_count = pages.count()
        outlink_lines = pages.select(
            lines.format_list_line("page", F.concat_ws(lines.TAB, "links"))
        )
        report = (
            top_pages(pages, page_count, report_factor)
            .repartition(1)
            .sortWithinPartitions(F.desc("rank"), "page")
        )
        run_concurrently(
            spark,
            lambda: writer_without_success_marker(outlink_lines).text(
                f"{release_dir}/outlink"
            ),
            lambda: write_page_count(spark, page_count, f"{release_dir}/n"),
            lambda: writer_without_success_marker(
                report.select(F.concat_ws(lines.TAB, "page", "rank_text"))
            ).text(f"{release_dir}/report"),
            lambda: writer_without_success_marker(malformed).text(
                f"{release_dir}/{SET_ASIDE_NAME}"
            ),
        )
        writer_without_success_marker(_file_totals(spark, release_dir)).parquet(
            f"{release_dir}/manifest"
        )
    return release_dir


def get_latest_release(spark: SparkSession, output: str) -> str:
    """Return the directory of the latest committed release."""
    release_names = [
        name
        for name in list_completed_folders(spark, output)
        if _RELEASE_PATTERN.fullmatch(name)
    ]
    if not release_names:
        raise FileNotFoundError(f"no complete release in {output}")
    return f"{output}/{release_names[-1]}"


def verify_release(spark: SparkSession, release: str) -> DataFrame:
    """Verify a release against its manifest and return (result, line_count, byte_count, checksum).

    The checksum is the sum of per-line CRC-32 values, so it is independent of file partitioning.
    """
    if missing := [
        part
        for part in (*RESULT_NAMES, "manifest")
        if not exists(spark, f"{release}/{part}")
    ]:
        raise CorruptReleaseError(f"{release} lacks {', '.join(missing)}")
    actual = checkpoint(_file_totals(spark, release))
    expected = spark.read.parquet(f"{release}/manifest")
    if mismatch := actual.exceptAll(expected).union(expected.exceptAll(actual)).first():
        raise CorruptReleaseError(
            f"{release}/{mismatch.result}/{mismatch.file} does not match the manifest"
        )
    all_results = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(RESULT_NAMES))).alias("result")
    )
    totals = (
        F.coalesce(F.sum(metric), F.lit(0)).alias(metric)
        for metric in _MANIFEST_METRICS
    )
    return union_all([actual, all_results]).groupBy("result").agg(*totals)


def _file_totals(spark: SparkSession, release: str) -> DataFrame:
    """Compute the line count, byte count and checksum of each non-empty file."""
    result_dfs = (
        spark.read.text(f"{release}/{result}", lineSep="\n").selectExpr(
            f"'{result}' AS result",
            "_metadata.file_name AS file",
            "_metadata.file_size",
            "value",
        )
        for result in RESULT_NAMES
    )
    totals = F.count("*"), F.max("file_size"), F.sum(F.crc32("value"))
    return (
        union_all(result_dfs)
        .groupBy("result", "file")
        .agg(*totals)
        .toDF("result", "file", *_MANIFEST_METRICS)
    )
