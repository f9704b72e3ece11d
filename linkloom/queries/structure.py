"""Graph structure queries over the `page_titles` and `page_links` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs.graph_tables import write_clean_edges, write_encoded_graph
from linkloom.operators import (
    cocitation,
    cohesion,
    communities,
    components,
    distances,
    gateways,
    link_lists,
    link_statistics,
    repairs,
)
from linkloom.operators.graph import filter_links_between_pages
from linkloom.plans.lineage import scratch_path
from linkloom.queries.inputs import load_pages_and_links, load_wiki_graph
from linkloom.sources.tables import read_table


def drop_red_links(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the `edges` between existing pages and a `report` of rejected rows to `output`; return the edges."""
    output = output or scratch_path(spark, "edges")
    write_clean_edges(
        read_table(spark, folder, "page_titles"),
        read_table(spark, folder, "page_links"),
        output,
    )
    return spark.read.parquet(f"{output}/edges")


def encode_graph_ids(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the graph with dense vertex IDs to `output` and return each page with its ID and target IDs."""
    output = output or scratch_path(spark, "encoded-graph")
    write_encoded_graph(load_wiki_graph(spark, folder), output)
    pages = spark.read.parquet(f"{output}/dictionary").withColumnRenamed(
        "vertex_id", "owner"
    )
    edges = spark.read.parquet(f"{output}/edges").toDF("owner", "item")
    adjacency_lists = link_lists.build_sorted_lists(
        pages.select("owner"), edges, ","
    ).whole()
    return pages.join(adjacency_lists, "owner").selectExpr(
        "page", "owner AS vertex_id", "text AS target_ids"
    )


def inlink_lists(spark: SparkSession, folder: str, run_sources: int = 100) -> DataFrame:
    """Return each page's sorted in-links in zero-indexed chunks of `run_sources` source pages."""
    pages, links = load_pages_and_links(spark, folder)
    adjacency_lists = link_lists.build_inlink_lists(
        pages.frame, filter_links_between_pages(links, pages), run_sources
    )
    return adjacency_lists.runs().toDF("page", "run", "links", "link_count")


def outlink_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's sorted out-links to existing pages."""
    pages, links = load_pages_and_links(spark, folder)
    adjacency_lists = link_lists.build_outlink_lists(
        pages.frame, filter_links_between_pages(links, pages)
    )
    return adjacency_lists.whole().toDF("page", "links", "out_degree")


def page_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Count each page's in-links, out-links and red links, and identify orphaned, dangling and isolated pages."""
    return link_statistics.compute_page_degrees(*load_pages_and_links(spark, folder))


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the in-degree and out-degree distributions with their cumulative tail shares."""
    return link_statistics.compute_degree_distribution(
        *load_pages_and_links(spark, folder)
    )


def wanted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing link targets, with the count and total rank of the pages that link to them."""
    return link_statistics.find_wanted_pages(
        *load_pages_and_links(spark, folder), read_table(spark, folder, "prior_ranks")
    )


def red_link_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Match red links to existing pages whose names differ only by case, commas, underscores or one typo."""
    return repairs.suggest_red_link_repairs(*load_pages_and_links(spark, folder))


def mutual_links(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of pages that link to each other."""
    return link_statistics.find_mutual_links(*load_pages_and_links(spark, folder))


def cocited_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's top five related pages by co-citation count (the number of pages linking to both)."""
    return cocitation.find_cocited_pages(load_wiki_graph(spark, folder))


def page_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-page triangle counts and clustering coefficients, which reveal navigation boxes and link farms."""
    return cohesion.count_page_triangles(load_wiki_graph(spark, folder, ordered=False))


def core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each page's k-core number, which separates the densely linked core from the periphery."""
    return cohesion.core_numbers(load_wiki_graph(spark, folder))


def weak_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find weakly connected components: groups of pages connected by links in either direction."""
    return components.weak_components(load_wiki_graph(spark, folder, ordered=False))


def strong_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find strongly connected components and flag the closed ones, which act as rank sinks."""
    return components.strong_components(load_wiki_graph(spark, folder, ordered=False))


def bow_tie_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each page to a bow-tie region relative to the graph's core."""
    return components.bow_tie_regions(load_wiki_graph(spark, folder))


def click_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each page's shortest-path distance in clicks from the nearest page in `topic_portals`."""
    return distances.click_depth(
        load_wiki_graph(spark, folder), read_table(spark, folder, "topic_portals")
    )


def gateway_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Find dominators: pages whose deletion would make other pages unreachable from all `topic_portals`."""
    graph = load_wiki_graph(spark, folder, ordered=False)
    return gateways.find_gateway_pages(
        graph, read_table(spark, folder, "topic_portals")
    )


def link_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of pages that link mostly to each other."""
    return communities.detect_communities(load_wiki_graph(spark, folder))
