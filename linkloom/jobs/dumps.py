"""Jobs that process a directory of uncompressed and compressed dump files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions import markup
from linkloom.functions.lines import TAB
from linkloom.operators.extraction import (
    build_edges,
    build_graph,
    link_fields,
    extract_page_name,
)
from linkloom.operators.graph import Graph, materialize_pages
from linkloom.operators.link_lists import build_inlink_lists
from linkloom.operators.ranking import (
    DAMPING,
    ITERATIONS,
    REPORT_FACTOR,
    teleport_probability,
    rank_snapshots,
    top_pages,
)
from linkloom.plans.actions import run_concurrently
from linkloom.plans.lineage import SizedFrame, measure_materialized
from linkloom.plans.ordering import concat_sorted
from linkloom.sources import text_files
from linkloom.sources.dumps import PAGE_START, DumpScan, list_dump_files, scan_dump
from linkloom.sources.folders import (
    SET_ASIDE_NAME,
    Stages,
    qualify_path,
    list_children,
    list_completed_folders,
    publishing,
)
from linkloom.sources.pieces import infer_codec, escape_glob_path
from linkloom.sources.tables import publish_tables, read_parquet

logger = logging.getLogger(__name__)

PAGE_TABLE_SCHEMA = "file_name string, codec string, page string, wiki_id bigint, revised_at timestamp, body string"

_EDGES_SCHEMA = (
    "src bigint, dst bigint, src_page string, dst_page string, weight bigint"
)
_ISSUES_SCHEMA = "file_name string, cut_off boolean, untitled bigint"


class TruncatedDumpError(ValueError):
    """Raised when one or more dump files end mid-record."""


@dataclass(frozen=True)
class DumpIssues:
    """Summary of a dump's truncated files and skipped untitled records."""

    cut_off_files: list[str]
    untitled_records: int


def dump_to_rank_reports(
    spark: SparkSession,
    dump: str,
    output: str,
    report_at: Sequence[int] = (1, ITERATIONS),
    damping: float = DAMPING,
    report_factor: float = REPORT_FACTOR,
) -> DumpIssues:
    """Run PageRank on a dump and publish its out-link lists, page count and reports for the selected iterations.

    Once all stages succeed, `find_published_results` returns the directory containing `outlinks`, `page-count`
    and `report-<i>`. Stage outputs are persisted in `<output>/stages`, and a restart skips completed stages.
    """
    iterations = sorted(set(report_at))
    if not iterations or iterations[0] < 0:
        raise ValueError("name at least one iteration to report, and none below 0")
    stages = Stages(spark, f"{output}/stages")
    # Fail fast on an invalid dump path, before the output directory is bound to it.
    if "graph" not in stages.finished() and not list_dump_files(spark, dump):
        logger.warning("no dump files in %s", dump)
    stages.claim(
        dump=qualify_path(spark, dump),
        ranking=(iterations, teleport_probability(damping), float(report_factor)),
    )

    if "graph" not in stages.finished():
        with stages.writing("graph") as stage_dir:
            _write_graph(scan_dump(spark, dump, link_fields), stage_dir)
    graph_dir = stages.finished()["graph"]
    vertices = measure_materialized(
        spark.read.schema("page string, id bigint").parquet(f"{graph_dir}/vertices")
    )
    edges = measure_materialized(
        spark.read.schema(_EDGES_SCHEMA).parquet(f"{graph_dir}/edges")
    )

    if "ranked" not in stages.finished():
        graph = Graph.of_weighted(vertices, edges.project("src", "dst", "weight"))
        with stages.writing("ranked") as stage_dir:
            rank_snapshots(graph, iterations, damping).write.parquet(stage_dir)

    if find_published_results(spark, output) is None:
        ranks_df = spark.read.parquet(stages.finished()["ranked"])
        with Stages(spark, output).writing("results") as stage_dir:
            _write_results(
                vertices, edges, ranks_df, iterations, report_factor, stage_dir
            )
    return _report_issues(spark, f"{graph_dir}/issues")


def find_published_results(spark: SparkSession, output: str) -> str | None:
    """Return the completed `dump_to_rank_reports` directory (`<output>/results` or a sibling from a retry), or None."""
    return Stages(spark, output).finished().get("results")


def _write_graph(scan: DumpScan, output_dir: str) -> None:
    """Write the graph with ids for ranking and page names for link lists, so red links are filtered only once."""
    graph = build_graph(_select_page_links(scan))
    edges = graph.links.groupBy(graph.links.columns).agg(F.count("*").alias("weight"))
    run_concurrently(
        edges.sparkSession,
        lambda: edges.write.parquet(f"{output_dir}/edges"),
        lambda: graph.vertices.frame.write.parquet(f"{output_dir}/vertices"),
        lambda: _write_issues(scan, f"{output_dir}/issues"),
    )


def _write_results(
    vertices: SizedFrame,
    edges: SizedFrame,
    ranks_df: DataFrame,
    iterations: list[int],
    factor: float,
    output_dir: str,
) -> None:
    def write_outlink_lists() -> None:
        entries = edges.project(
            "src_page AS owner", "dst_page AS item", "weight AS copies"
        )
        outlinks_df = concat_sorted(
            entries, vertices.frame.selectExpr("page AS owner"), TAB
        )
        text_files.write_link_lists(outlinks_df, f"{output_dir}/outlinks")

    def write_report(iteration: int) -> None:
        report_df = top_pages(
            ranks_df.selectExpr("page", f"rank_{iteration} AS rank"),
            vertices.rows,
            factor,
        )
        text_files.write_report(report_df, f"{output_dir}/report-{iteration}")

    run_concurrently(
        ranks_df.sparkSession,
        write_outlink_lists,
        lambda: text_files.write_page_count(
            ranks_df.sparkSession, vertices.rows, f"{output_dir}/page-count"
        ),
        *(partial(write_report, iteration) for iteration in iterations),
    )


def dump_to_inlink_lists(spark: SparkSession, dump: str, output: str) -> DumpIssues:
    """Write the in-link list of every page in a dump."""
    with publishing(spark, output):
        scan = scan_dump(spark, dump, link_fields)
        page_links_df = _select_page_links(scan)
        pages = materialize_pages(page_links_df)
        text_files.write_link_lists(
            build_inlink_lists(pages.frame, build_edges(page_links_df, pages)), output
        )
        _write_issues(scan, f"{output}/{SET_ASIDE_NAME}/files")
    return _report_issues(spark, f"{output}/{SET_ASIDE_NAME}/files")


def _select_page_links(scan: DumpScan) -> DataFrame:
    return scan.records().filter("page IS NOT NULL").select("page", "targets")


def _aggregate_per_file(scan: DumpScan, **counts: Column) -> DataFrame:
    """Return one row per scanned file with the given counts aggregated over its records."""
    counts_df = (
        scan.records()
        .groupBy("file_path")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    return scan.files().join(counts_df, "file_path", "left").fillna(0)


def _write_issues(scan: DumpScan, path: str) -> None:
    files_df = _aggregate_per_file(scan, untitled=F.count_if(F.isnull("page")))
    files_df.filter("cut_off OR untitled > 0").select(
        "file_name", "cut_off", "untitled"
    ).write.parquet(path)


def _report_issues(spark: SparkSession, path: str) -> DumpIssues:
    rows = spark.read.schema(_ISSUES_SCHEMA).parquet(path).collect()
    issues = DumpIssues(
        sorted(row.file_name for row in rows if row.cut_off),
        sum(row.untitled for row in rows),
    )
    if rows:
        logger.warning(
            "left out %d untitled records; cut-off files: %s",
            issues.untitled_records,
            issues.cut_off_files,
        )
    return issues


def index_dump(spark: SparkSession, dump: str) -> DataFrame:
    """Return (file_name, byte_offset, byte_length, page) for every record, to support page lookups."""
    return (
        scan_dump(spark, dump, lambda record: {"page": extract_page_name(record)})
        .located_records()
        .drop("file_path")
    )


def audit_dump(spark: SparkSession, dump: str, strict: bool = False) -> DataFrame:
    """Return each file's size, its total, untitled and merged record counts, and whether it is truncated.

    With `strict`, truncated files raise a `TruncatedDumpError` that lists them.
    """

    def extract_audit_fields(record: Column) -> dict[str, Column]:
        return {
            "page": extract_page_name(record),
            "merged": F.locate(PAGE_START, record, 2) > 0,
        }

    scan = scan_dump(spark, dump, extract_audit_fields)
    if strict and (
        truncated_files := sorted(
            row.file_name for row in scan.files().filter("cut_off").collect()
        )
    ):
        raise TruncatedDumpError(f"cut-off dump files: {', '.join(truncated_files)}")
    counts = {
        "records": F.count("*"),
        "untitled": F.count_if(F.isnull("page")),
        "run_together": F.count_if("merged"),
    }
    file_stats_df = _aggregate_per_file(scan, **counts).join(
        scan.file_sizes, "file_path"
    )
    audit_df = file_stats_df.select("file_name", "file_bytes", *counts, "cut_off")
    file_names = list_dump_files(spark, dump).values()
    if len(file_names) == scan.endings.rows:
        return audit_df
    all_files_df = spark.createDataFrame(
        [(name,) for name in set(file_names)], "file_name string"
    )
    return all_files_df.join(audit_df, "file_name", "left").fillna(0).fillna(False)


def load_dump(spark: SparkSession, dump: str, table: str) -> int:
    """Incrementally load new dump files into the page table at `table` and return the number of files loaded.

    Files are identified by name. Each load publishes its pages, untitled records and file manifest as one
    directory, so loading is idempotent: rerunning after a success or a failure never duplicates rows.
    """
    loaded_files = {
        row.file_name
        for row in _read_loads(spark, table, "files", "file_name string").collect()
    }
    pending_paths = [
        escape_glob_path(uri)
        for uri, name in list_dump_files(spark, dump).items()
        if name not in loaded_files
    ]
    if not pending_paths:
        return 0

    def extract_page_fields(record: Column) -> dict[str, Column]:
        return {
            "page": extract_page_name(record),
            "wiki_id": markup.wiki_id(record),
            "revised_at": markup.revised_at(record),
            "body": markup.body(record),
            "record_xml": F.when(extract_page_name(record).isNull(), record),
        }

    scan = scan_dump(spark, pending_paths, extract_page_fields)
    pages_df = (
        scan.records()
        .filter("page IS NOT NULL")
        .withColumn("codec", infer_codec("file_name"))
    )
    publish_tables(
        f"{table}/load-{len(list_children(spark, table)):06d}",
        pages=pages_df.select(
            "file_name", "codec", "page", "wiki_id", "revised_at", "body"
        ),
        quarantine=scan.records()
        .filter("page IS NULL")
        .select("file_name", "record_xml"),
        files=scan.files().drop("file_path"),
    )
    return scan.endings.rows


def read_page_table(spark: SparkSession, table: str) -> DataFrame:
    """Read all pages that `load_dump` has loaded into `table`."""
    return _read_loads(spark, table, "pages", PAGE_TABLE_SCHEMA)


def read_quarantined_records(spark: SparkSession, table: str) -> DataFrame:
    """Read the untitled records that `load_dump` quarantined for `table`, as (file_name, record_xml)."""
    return _read_loads(
        spark, table, "quarantine", "file_name string, record_xml string"
    )


def _read_loads(spark: SparkSession, table: str, part: str, schema: str) -> DataFrame:
    return read_parquet(
        spark,
        schema,
        [f"{table}/{load}/{part}" for load in list_completed_folders(spark, table)],
    )
