"""Input loaders shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.graph import Graph, materialize_pages
from linkloom.plans.lineage import SizedFrame
from linkloom.sources.tables import read_table


def load_wiki_graph(spark: SparkSession, folder: str, ordered: bool = True) -> Graph:
    """Build the link graph from the `page_titles` and `page_links` tables."""
    return Graph.build(
        read_table(spark, folder, "page_titles"),
        read_table(spark, folder, "page_links"),
        ordered,
    )


def load_pages_and_links(
    spark: SparkSession, folder: str
) -> tuple[SizedFrame, DataFrame]:
    """Load the distinct pages from `page_titles` and the raw rows from `page_links`."""
    return materialize_pages(read_table(spark, folder, "page_titles")), read_table(
        spark, folder, "page_links"
    )
