"""Queries over the `dump_records` table and the `page_edits` made after the dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions import markup
from linkloom.functions.lines import TAB
from linkloom.jobs.graph_tables import write_link_graph
from linkloom.jobs.maintained_tables import TargetTable
from linkloom.jobs.search_index import read_search_index, write_search_index
from linkloom.operators import categories, edits, extraction, ranking, redirects
from linkloom.plans.lineage import scratch_path
from linkloom.sources.tables import read_table


def _read_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dump_records")


def records_to_top_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return pages with a rank of at least 5/N after eight PageRank iterations, highest first."""
    graph = extraction.build_graph(
        extraction.extract_link_targets(_read_records(spark, folder))
    )
    top_pages = ranking.top_pages(ranking.rank_pages(graph), graph.page_count)
    return top_pages.withColumn(
        "scaled_rank", F.col("rank") * graph.page_count
    ).orderBy(F.desc("rank"), "page")


def extract_page_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the raw title, page name and body from each record that has a title."""
    return extraction.page_fields(_read_records(spark, folder))


def extract_link_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Extract every wiki link and its target, flagging the first mention of each target per record."""
    return extraction.link_mentions(_read_records(spark, folder))


def distinct_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's links, deduplicated by target and including links to missing pages."""
    return extraction.explode_links(
        extraction.extract_link_targets(_read_records(spark, folder)), "record_id"
    )


def build_link_graph(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write `vertices`, `edges` and `quarantine` to `output`; return pages and edges with occurrence counts."""
    output = output or scratch_path(spark, "link-graph")
    write_link_graph(_read_records(spark, folder), output)
    pages = spark.read.parquet(f"{output}/vertices").selectExpr(
        "'page'", "page", "''", "records"
    )
    edges = (
        spark.read.parquet(f"{output}/edges")
        .groupBy("src", "dst")
        .count()
        .selectExpr("'edge'", "*")
    )
    return pages.union(edges).toDF("kind", "src", "dst", "copies")


def duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Find pages with multiple records, which produce parallel edges and affect ranks."""
    return extraction.duplicate_titles(_read_records(spark, folder))


def graph_build_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records, mentions and links remaining after each stage of the graph build."""
    return extraction.build_funnel(_read_records(spark, folder))


def anchor_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the anchor texts that other pages use to link to each page."""
    return extraction.aggregate_anchor_texts(_read_records(spark, folder))


def rank_weighted_by_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank with each link weighted by its mention count."""
    mention_targets = extraction.extract_link_targets(
        _read_records(spark, folder), targets=markup.targets("body")
    )
    return ranking.rank_pages(extraction.build_graph(mention_targets))


def resolve_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each redirect to its final target, identifying double, broken and circular redirects."""
    return redirects.resolve_redirects(_read_records(spark, folder))


def links_via_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Return links that point to a redirect, along with their resolved targets."""
    return redirects.find_links_via_redirects(_read_records(spark, folder))


def build_search_index(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write an inverted index of words to pages, highest rank first, to `output` and return it."""
    output = output or scratch_path(spark, "search-index")
    write_search_index(_read_records(spark, folder), output)
    return read_search_index(spark, output)


def rank_through_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank with redirects merged into their final targets."""
    return ranking.rank_pages(
        redirects.build_redirect_resolved_graph(_read_records(spark, folder))
    )


def category_rank_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate page ranks by category."""
    return categories.category_rank_totals(_read_records(spark, folder))


def category_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    """Return all ancestors of each category."""
    return categories.category_ancestors(_read_records(spark, folder))


def merge_page_edits(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load each page's link targets into a `TargetTable` at `output`, merge the edits and return non-deleted pages."""
    table = TargetTable(spark, output or scratch_path(spark, "targets"))
    table.load_dump(_read_records(spark, folder))
    table.apply(read_table(spark, folder, "page_edits"))
    active_pages = (
        table.pages.read()
        .filter("NOT deleted")
        .withColumnRenamed("edit_id", "last_edit_id")
    )
    return active_pages.select(
        "page", F.concat_ws(TAB, "targets").alias("targets"), "last_edit_id"
    )


def graph_diff_after_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Return edges added or removed by the edits, including those whose target was created or deleted."""
    return edits.graph_diff(
        _read_records(spark, folder), read_table(spark, folder, "page_edits")
    )


def rerank_after_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each page's rank before and after the edits."""
    return edits.rank_before_and_after_edits(
        _read_records(spark, folder), read_table(spark, folder, "page_edits")
    )
