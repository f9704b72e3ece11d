"""Approximate betweenness centrality by sampling one shortest path per random pair of pages.

The sample size required for a given error grows only logarithmically with the size of the graph
(Riondato and Kornaropoulos, 2014).
Each pair runs a bidirectional BFS that always expands the cheaper frontier, so a search visits a small
fraction of the edges and rarely expands a hub (Borassi and Natale, 2016).
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.chance import uniform_sql
from linkloom.operators.graph import Graph
from linkloom.plans.lineage import SizedFrame, checkpoint, materialize_with_size
from linkloom.plans.loops import Adjacency, adjacency_of, iterate_until_converged
from linkloom.plans.skew import lookup_join


def required_sample_size(
    page_count: int, error: float, relative_error: float, confidence: float
) -> int:
    """Return the number of pairs needed to estimate every score b within `error + relative_error * b`.

    The bound holds with probability `confidence`. It applies Bernstein's inequality at the worst-case
    score, with a union bound over all pages.
    """
    worst_case_score = min(1.0, error / relative_error) if relative_error else 1.0
    bernstein_factor = 2 * worst_case_score / (
        error + relative_error * worst_case_score
    ) ** 2 + 2 / (3 * error)
    return math.ceil(
        bernstein_factor
        * page_count
        / (page_count - 2)
        * math.log(2 * page_count / (1 - confidence))
    )


def approximate_betweenness(
    graph: Graph,
    error: float = 0.02,
    relative_error: float = 0.1,
    confidence: float = 0.99,
) -> DataFrame:
    """Return (page, betweenness): the fraction of shortest paths between other pages that pass through each page.

    With probability `confidence`, every estimate is within `error + relative_error * b` of its true score b.
    """
    graph.require_ordered_ids()
    page_count = graph.page_count
    if page_count < 3:
        return graph.vertices.frame.selectExpr("page", "0D AS betweenness")
    pair_count = required_sample_size(page_count, error, relative_error, confidence)

    # Vertex v maps to node 2v in the forward search and to node 2v + 1 in the backward search.
    edges = graph.simple()
    search_edges = edges.frame.selectExpr(
        "stack(2, 2 * src, 2 * dst, 2 * dst + 1, 2 * src + 1) AS (src, dst)"
    )
    fanouts = materialize_with_size(
        search_edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("fanout"))
    )
    edges_with_fanout = materialize_with_size(
        lookup_join(
            search_edges, fanouts.project("id AS dst", "fanout"), "dst", "left"
        ).fillna(0)
    )
    endpoints = lookup_join(
        _sample_endpoints(search_edges.sparkSession, page_count, pair_count),
        fanouts,
        "id",
        "left",
    ).fillna(0)
    state = checkpoint(
        endpoints.selectExpr(
            "*", "1D AS paths", "array(id DIV 2) AS trail", "'open' AS role"
        )
    )

    with adjacency_of(edges_with_fanout, 2 * page_count) as adjacency:
        state = iterate_until_converged(
            state,
            partial(_advance_bidirectional_bfs, adjacency, pair_count),
            "role != 'path'",
        )

    path_counts = (
        state.selectExpr("explode(slice(trail, 2, size(trail) - 2)) AS id")
        .groupBy("id")
        .count()
    )
    # Normalize over the pairs in which the page is not an endpoint.
    betweenness = F.col("count") / pair_count * page_count / (page_count - 2)
    return graph.named(
        path_counts.select("id", betweenness.alias("betweenness"))
    ).fillna(0.0)


def _sample_endpoints(
    spark: SparkSession, page_count: int, pair_count: int
) -> DataFrame:
    """Sample pairs of distinct pages and return (pair, id) rows for their source and target nodes."""
    source_sql = f"pmod(xxhash64(pair, 0), {page_count})"
    offset_sql = f"1 + pmod(xxhash64(pair, 1), {page_count - 1})"
    target_sql = f"({source_sql} + {offset_sql}) % {page_count}"
    return (
        spark.range(pair_count)
        .toDF("pair")
        .selectExpr(
            "pair", f"explode(array(2 * {source_sql}, {target_sql} * 2 + 1)) AS id"
        )
    )


def _advance_bidirectional_bfs(
    adjacency: Adjacency, pair_count: int, state: DataFrame
) -> DataFrame:
    """Expand the cheaper frontier of each pair's search by one level.

    Each row is a node visited by a pair. `paths` counts the shortest paths to it, and `trail` is one of them,
    sampled uniformly. `role` is 'open' on the frontier, 'passed' once expanded, 'met' where the two
    searches meet, and 'path' for the single result row of a connected pair.
    """
    pair_stats = state.groupBy("pair").agg(
        F.expr("sum(if(role = 'open' AND id % 2 = 0, fanout, 0)) AS ahead"),
        F.expr("sum(if(role = 'open' AND id % 2 = 1, fanout, 0)) AS back"),
        F.expr(
            f"min_by(id, if(role IN ('met', 'path'), {_weighted_sample_key_sql('pair', 'id')}, NULL)) AS winner"
        ),
    )
    # Drop pairs with no path: one frontier was exhausted before the searches met.
    pair_stats = pair_stats.filter(
        "winner IS NOT NULL OR least(ahead, back) > 0"
    ).withColumn("side", F.expr("int(back < ahead)"))
    state_with_stats = state.join(
        SizedFrame.of_numbers(pair_stats, pair_count).for_join(), "pair"
    )
    completed = state_with_stats.filter("id = winner").selectExpr(
        "pair", "id", "fanout", "paths", "trail", "'path' AS role"
    )
    active = state_with_stats.filter("winner IS NULL").withColumn(
        "moves", F.expr("role = 'open' AND id % 2 = side")
    )

    next_frontier = (
        adjacency.send(active.filter("moves").select("pair", "id", "paths", "trail"))
        .groupBy("pair", F.expr("dst DIV 2 AS vertex"))
        .agg(
            F.expr("max(dst) AS new_id"),
            F.expr("max(fanout) AS new_fanout"),
            F.expr("sum(paths) AS new_paths"),
            F.expr(
                f"min_by(trail, {_weighted_sample_key_sql('pair', 'id', 'dst')}) AS new_trail"
            ),
        )
    )
    visited = active.withColumn("vertex", F.expr("id DIV 2"))
    merged = visited.join(
        next_frontier.hint("merge"), ["pair", "vertex"], "full"
    ).selectExpr("*", "coalesce(id != new_id, false) AS meets")
    return completed.union(
        merged.selectExpr(
            "pair",
            "coalesce(id, new_id)",
            "coalesce(fanout, new_fanout)",
            "if(meets, paths * new_paths, coalesce(paths, new_paths))",
            "if(meets, concat(trail, reverse(new_trail)), coalesce(trail, array_append(new_trail, vertex)))",
            "CASE WHEN meets THEN 'met' WHEN moves THEN 'passed' ELSE coalesce(role, 'open') END",
        )
    )


def _weighted_sample_key_sql(*seeds: str) -> str:
    """Return SQL for a random key whose minimum selects a row with probability proportional to `paths`."""
    return f"-ln({uniform_sql(*seeds)}) / paths"
