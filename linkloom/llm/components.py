"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.storage import store
from linkloom.plans.lineage import SizedFrame, checkpoint_with_metrics
from linkloom.plans.skew import lookup_join


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Return (node, parent) rows that map each node to the smallest node in its connected component.

    Input edges are (node, parent) rows with `parent < node`. Component roots get no output row. Each iteration
    shortens long paths geometrically, and a node's neighbours are only combined through partial aggregation.
    """
    edges = store(input_edges.distinct())
    while True:
        endpoints = edges.selectExpr("explode(array(node, parent)) AS end", "parent")
        node_stats = endpoints.groupBy("end").agg(
            F.min("parent").alias("lowest"), F.count("*").alias("degree")
        )
        # At convergence each component is a star, so every non-root node has degree 1.
        unconverged_count = F.expr(
            "count_if(lowest < end AND degree > 1) AS unfinished"
        )
        node_stats, metrics = checkpoint_with_metrics(
            node_stats, unconverged_count, F.expr("count(*) AS rows"), cut=store
        )
        if not metrics["unfinished"]:
            return edges
        min_neighbours = SizedFrame.of_numbers(
            node_stats.selectExpr("end AS parent", "lowest"), metrics["rows"]
        )
        large_star_edges = store(
            lookup_join(edges, min_neighbours, "parent").selectExpr(
                "node", "lowest AS parent"
            )
        )
        min_parents = large_star_edges.groupBy("node").agg(
            F.min("parent").alias("lowest")
        )
        other_parents = (
            large_star_edges.join(min_parents, "node")
            .filter("parent > lowest")
            .select("parent", "lowest")
        )
        edges = store(
            min_parents.union(other_parents).toDF("node", "parent").distinct()
        )
