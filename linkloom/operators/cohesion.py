"""Cohesion metrics on the undirected graph: triangle counts and k-core decomposition."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import Graph
from linkloom.plans.lineage import (
    SizedFrame,
    checkpoint,
    materialize_with_size,
    write_through,
)
from linkloom.plans.loops import Adjacency, adjacency_of, store_pass, union_all
from linkloom.plans.skew import lookup_ends

# The largest h such that h neighbours have a bound of at least h, from a map of bound to neighbour count.
_H_INDEX_SQL = """aggregate(
    sort_array(map_entries(tally), false),
    named_struct('seen', 0L, 'h', 0L),
    (so_far, entry) -> named_struct(
        'seen', so_far.seen + entry.value,
        'h', greatest(so_far.h, least(entry.key, so_far.seen + entry.value)))).h"""

_UPDATED_HISTOGRAM_SQL = """map_filter(
    map_zip_with(tally, change, (value, old, more) -> coalesce(old, 0) + coalesce(more, 0)),
    (value, votes) -> votes > 0)"""


def count_page_triangles(graph: Graph) -> DataFrame:
    """Return (page, neighbours, triangles, clustering) for every page.

    Each edge is oriented toward its higher-degree endpoint, which caps out-degree at sqrt(2E) and leaves
    hubs with very few outgoing edges. Each triangle is found once by intersecting the adjacency lists
    of its two lower-degree vertices, without enumerating pairs of neighbours.
    """
    pairs = graph.pairs().frame.select("src", "dst")
    endpoints = pairs.selectExpr("explode(array(src, dst)) AS id")
    degrees = materialize_with_size(
        endpoints.groupBy("id").agg(F.count("*").alias("neighbours"))
    )
    pairs_with_degrees = lookup_ends(pairs, degrees, "id").withColumn(
        "rises", F.expr("src_neighbours <= dst_neighbours")
    )
    oriented_edges = checkpoint(
        pairs_with_degrees.selectExpr(
            "if(rises, src, dst) AS src", "if(rises, dst, src) AS dst"
        )
    )
    adjacency_lists = materialize_with_size(
        oriented_edges.groupBy(F.col("src").alias("id")).agg(
            F.collect_list("dst").alias("above")
        )
    )
    triangles = (
        lookup_ends(oriented_edges, adjacency_lists, "id")
        .selectExpr(
            "src", "dst", "explode(array_intersect(src_above, dst_above)) AS top"
        )
        .selectExpr("explode(array(src, dst, top)) AS id")
        .groupBy("id")
        .agg(F.count("*").alias("triangles"))
    )
    clustering = F.expr(
        "if(neighbours < 2, 0, 2D * triangles / neighbours / (neighbours - 1))"
    )
    return (
        graph.named(degrees.frame.join(triangles, "id", "left"))
        .fillna(0)
        .withColumn("clustering", clustering)
    )


def core_numbers(graph: Graph) -> DataFrame:
    """Return (page, core_number): the largest k for which the page belongs to the k-core.

    Each page starts with its degree as an upper bound and lowers it to the h-index of its neighbours'
    bounds until convergence (Montresor, De Pellegrini and Miorandi, 2013). Pages keep a histogram of those
    bounds, so only deltas are sent. The histogram has one entry per distinct bound, not per neighbour.

    A decreasing bound can only affect bounds at or below its previous value, so pages above the highest
    decreasing bound have converged. Once more than half have, iteration continues on the subgraph of the rest.
    """
    edges = graph.undirected()
    page_count = graph.page_count
    state, results = None, []
    while True:
        with adjacency_of(edges, page_count, state_width=8) as adjacency:
            state, is_active, active_count = _tighten_bounds(
                adjacency, state or _init_bounds(adjacency), page_count
            )
        results.append(
            (state.filter(~is_active) if active_count else state).selectExpr(
                "id", "int(bound) AS core_number"
            )
        )
        if not active_count:
            return graph.named(union_all(results)).fillna(0)
        state = write_through(state.filter(is_active))
        page_count = active_count
        edges = materialize_with_size(
            lookup_ends(
                edges.frame,
                SizedFrame.of_numbers(state.select("id"), active_count),
                "id",
                "left_semi",
            )
        )


def _init_bounds(adjacency: Adjacency) -> DataFrame:
    degrees = adjacency.edges.groupBy("id").agg(F.count("*").alias("value"))
    histograms = _build_histogram(
        adjacency.send(degrees).selectExpr("dst AS id", "value", "1L AS vote"), "tally"
    )
    degree_sql = "aggregate(map_values(tally), 0L, (a, b) -> a + b)"
    return checkpoint(
        histograms.selectExpr(
            "id", "tally", f"{degree_sql} AS told", f"{_H_INDEX_SQL} AS bound"
        )
    )


def _tighten_bounds(
    adjacency: Adjacency, state: DataFrame, page_count: int
) -> tuple[DataFrame, Column, int]:
    """Lower the bounds until most pages have converged.

    Return the state, a predicate for the pages still active, and their count (0 once all have converged).
    """
    is_active = F.expr("told > 1")
    for iteration in itertools.count(1):
        messages = adjacency.send(
            state.filter("bound < told").select("id", "bound", "told")
        )
        deltas = _build_histogram(
            messages.selectExpr(
                "dst AS id", "stack(2, told, -1L, bound, 1L) AS (value, vote)"
            ),
            "change",
        )
        next_state = (
            state.join(deltas.hint("shuffle_hash"), "id", "left")
            .withColumn(
                "tally", F.expr(f"if(change IS NULL, tally, {_UPDATED_HISTOGRAM_SQL})")
            )
            .selectExpr(
                "id",
                "tally",
                "bound AS told",
                f"if(change IS NULL, bound, {_H_INDEX_SQL}) AS bound",
            )
        )
        max_decreasing_bound = F.expr(
            "max(if(bound < told, told, NULL)) AS highest_falling"
        )
        state, metrics = store_pass(
            next_state,
            iteration,
            max_decreasing_bound,
            F.count_if(is_active).alias("open"),
        )
        if metrics["highest_falling"] is None:
            return state, is_active, 0
        if 2 * metrics["open"] < page_count:
            return state, is_active, metrics["open"]
        is_active = F.col("told").between(2, metrics["highest_falling"])


def _build_histogram(weighted_values: DataFrame, output_col: str) -> DataFrame:
    counts = (
        weighted_values.groupBy("id", "value")
        .agg(F.expr("sum(vote) AS votes"))
        .filter("votes != 0")
    )
    return counts.groupBy("id").agg(
        F.expr(f"map_from_entries(collect_list(struct(value, votes))) AS {output_col}")
    )
