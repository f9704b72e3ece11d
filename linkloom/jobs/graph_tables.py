"""Jobs that write a graph or its scores for downstream jobs and tools."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linkloom.operators.extraction import (
    build_edges,
    extract_link_targets,
    untitled_records,
)
from linkloom.operators.graph import Graph, materialize_pages
from linkloom.operators.link_statistics import clean_edges
from linkloom.operators.rank_statistics import with_rank_positions
from linkloom.plans.lineage import materialize_with_size
from linkloom.sources.folders import publishing, writer_without_success_marker
from linkloom.sources.tables import publish_tables, build_metrics_table
from linkloom.sources.text_files import write_sorted_report

logger = logging.getLogger(__name__)


def write_link_graph(records_df: DataFrame, output: str) -> None:
    """Publish `vertices` (page, records), `edges` (src, dst) with parallel edges, and `quarantine`."""
    page_links_df = extract_link_targets(records_df)
    vertices = materialize_with_size(
        page_links_df.groupBy("page").agg(F.count("*").alias("records"))
    )
    edges = build_edges(page_links_df, vertices)
    publish_tables(
        output,
        vertices=vertices.frame,
        edges=edges,
        quarantine=untitled_records(records_df),
    )


def write_clean_edges(titles_df: DataFrame, links_df: DataFrame, output: str) -> int:
    """Publish the links between existing pages as `edges`, with a `report`. Return the number of rejected rows."""
    spark = links_df.sparkSession
    metrics = Observation()
    with publishing(spark, output):
        edges = clean_edges(materialize_pages(titles_df), links_df)
        writer_without_success_marker(
            edges.observe(metrics, F.expr("coalesce(sum(copies), 0) AS links"))
        ).parquet(f"{output}/edges")
        rejected_count = links_df.count() - metrics.get["links"]
        writer_without_success_marker(
            build_metrics_table(
                spark, kept=metrics.get["links"], rejected=rejected_count
            )
        ).parquet(f"{output}/report")
    logger.info("kept %d links and rejected %d", metrics.get["links"], rejected_count)
    return rejected_count


def write_encoded_graph(graph: Graph, output: str) -> None:
    """Publish `dictionary` (page, vertex_id) and `edges` (src_id, dst_id), one row per link."""
    graph.require_ordered_ids()
    publish_tables(
        output,
        dictionary=graph.vertices.frame.selectExpr("page", "id AS vertex_id"),
        edges=graph.links.selectExpr("src AS src_id", "dst AS dst_id"),
    )


def write_sorted_scores(scores_df: DataFrame, output: str) -> DataFrame:
    """Publish all (page, old_rank) rows as report lines, globally sorted by rank across files in name order.

    Return the sorted output of `with_rank_positions` so that callers can avoid a second sort.
    """
    with publishing(scores_df.sparkSession, output):
        sorted_df = with_rank_positions(scores_df)
        write_sorted_report(sorted_df.withColumnRenamed("old_rank", "rank"), output)
    return sorted_df
