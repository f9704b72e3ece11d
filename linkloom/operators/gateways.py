"""Find each page's dominators: the single points of failure on every path to it from the portals.

Uses the classic iterative data-flow algorithm (Allen and Cocke, 1972). A page's dominator set (`route`) is
initialized to the first path that reaches it, then intersected with the routes through its other predecessors.

Pages with a single predecessor are first contracted into chains (`run`). A chain can only be entered at its
head, so a route contains a prefix of it, encoded as one (run, place, exit) entry. A directed chain therefore
takes one iteration and one entry regardless of its length.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import Graph
from linkloom.plans.lineage import (
    SizedFrame,
    checkpoint,
    materialize_with_size,
    write_through,
)
from linkloom.plans.loops import (
    Adjacency,
    adjacency_of,
    fixed_partitions,
    iterate_with_metrics,
    iterate_until_converged,
    union_all,
)
from linkloom.plans.ordering import compute_running_totals
from linkloom.plans.skew import lookup_join


def find_gateway_pages(graph: Graph, portals: DataFrame) -> DataFrame:
    """Return (page, reached, gateway, dependents) for every page, using `portals` as the entry points.

    `reached` is true if the page is reachable from a portal. `gateway` is its immediate dominator, or null.
    `dependents` counts the pages that would become unreachable if it were deleted. Portals have no gateway.
    Duplicate portals and portals that are not existing pages are ignored.
    """
    portal_ids = materialize_with_size(
        graph.vertices.frame.join(portals, "page", "left_semi").select("id")
    )
    links = graph.links.select("src", "dst").filter("src != dst").distinct()
    edges = materialize_with_size(
        lookup_join(links, portal_ids.project("id AS dst"), "dst", "left_anti")
    )
    chain_members = _find_chains(graph, edges)

    chain_heads = SizedFrame.of_numbers(
        chain_members.frame.filter("place = 0").selectExpr("id AS dst"),
        chain_members.rows,
    )
    edges_to_heads = lookup_join(edges.frame, chain_heads, "dst", "left_semi")
    exit_edges = lookup_join(
        edges_to_heads,
        chain_members.project("id AS src", "run", "place"),
        "src",
        keys_like=edges.frame,
    )
    dominators = _compute_dominators(
        materialize_with_size(
            exit_edges.selectExpr("run AS src", "dst", "place", "src AS exit")
        ),
        portal_ids.frame,
    )

    chain_lengths = chain_members.frame.groupBy("run").agg(F.count("*").alias("length"))
    dominated_lengths = dominators.join(chain_lengths, "run").selectExpr(
        "explode(route.exit) AS id", "length"
    )
    head_dominators = materialize_with_size(
        dominators.selectExpr("run", "try_element_at(route, -1).exit AS entrance")
    )
    reachable_pages = (
        lookup_join(chain_members.frame, head_dominators, "run")
        .join(
            dominated_lengths.groupBy("id").agg(F.sum("length").alias("behind")),
            "id",
            "left",
        )
        .selectExpr(
            "id",
            "run",
            "place",
            "coalesce(parent, entrance) AS gate",
            "1 + coalesce(behind, 0) AS weight",
        )
    )
    dependent_counts = _with_dependents(reachable_pages)
    gateway_names = graph.vertices.project("id AS gate", "page AS gateway")
    return graph.named(
        lookup_join(dependent_counts, gateway_names, "gate", "left")
    ).selectExpr(
        "page",
        "dependents IS NOT NULL AS reached",
        "gateway",
        "coalesce(dependents, 0) AS dependents",
    )


def _find_chains(graph: Graph, edges: SizedFrame) -> SizedFrame:
    """Assign every page to a chain, returning (id, run, place, parent).

    `run` is the id of the chain's head and `place` is the offset from it. When place > 0, `parent` is the
    page's only predecessor. A cycle with no inbound edges from outside has no head and is never reached.
    """
    in_degrees = edges.frame.groupBy(F.col("dst").alias("id")).agg(
        F.count("*").alias("n"), F.min("src").alias("parent")
    )
    children = checkpoint(in_degrees.filter("n = 1").drop("n"))
    parents = children.selectExpr("parent AS id", "true AS leads_on").distinct()
    # Pick one child to extend each parent's chain, preferring a child that has children of its own.
    successor_id = F.expr("max(struct(leads_on, id)).id AS id")
    successors = materialize_with_size(
        children.join(parents, "id", "left").groupBy("parent").agg(successor_id)
    )
    pointers = successors.frame.join(
        successors.frame.selectExpr("id AS parent", "true AS climbing"),
        "parent",
        "left",
    )
    state = pointers.selectExpr(
        "id", "parent", "parent AS run", "1L AS place", "id AS lowest", "climbing"
    )
    with fixed_partitions(state.sparkSession, successors.rows):
        chain_positions = iterate_until_converged(
            checkpoint(state), _pointer_jump, "climbing"
        )
    all_pages = graph.vertices.frame.join(chain_positions, "id", "left")
    return materialize_with_size(
        all_pages.selectExpr(
            "id", "coalesce(run, id) AS run", "coalesce(place, 0) AS place", "parent"
        )
    )


def _pointer_jump(state: DataFrame) -> DataFrame:
    """Run one pointer-doubling step. Two segments with the same `lowest` id indicate a cycle."""
    ancestors = state.selectExpr(
        "id AS next", "struct(run, place, lowest, climbing) AS above"
    )
    # Converged pages join to themselves so that chain heads do not become hot keys.
    joined = state.withColumn("next", F.expr("if(climbing, run, id)")).join(
        ancestors.hint("shuffle_hash"), "next"
    )
    return joined.selectExpr(
        "id",
        "parent",
        "above.run",
        "place + if(climbing, above.place, 0) AS place",
        "least(lowest, above.lowest) AS lowest",
        "above.climbing AND lowest != above.lowest AS climbing",
    )


def _compute_dominators(edges: SizedFrame, portal_ids: DataFrame) -> DataFrame:
    """Return (run, route) for each chain reachable from `portal_ids` over inter-chain (src, dst, place, exit) `edges`.

    An empty route cannot change again. Most edges point to pages with empty routes, and they are pruned
    whenever they exceed three quarters of the remaining edges.
    """
    in_degrees = edges.frame.groupBy(F.col("dst").alias("id")).agg(
        F.count("*").alias("in_edges")
    )
    empty_route_expr = "CAST(array() AS array<struct<run: bigint, place: bigint, exit: bigint>>) AS route"
    state = write_through(
        union_all(
            [
                portal_ids.selectExpr("id", empty_route_expr, "true AS changed"),
                in_degrees,
            ]
        )
    )
    is_active = F.expr("route IS NULL OR size(route) > 0")
    metric_columns = F.count_if("changed").alias("changed"), F.sum(
        F.when(is_active, F.col("in_edges"))
    ).alias("edges")
    finalized = []
    while True:
        with adjacency_of(edges, state.count(), state_width=4) as adjacency:
            iterations = iterate_with_metrics(
                state, partial(_intersect_dominators, adjacency), *metric_columns
            )
            state, metrics = next(
                (next_state, metrics)
                for next_state, metrics in iterations
                if not metrics["changed"] or 4 * (metrics["edges"] or 0) < edges.rows
            )
        if not metrics["changed"]:
            return write_through(
                union_all([*finalized, state])
                .filter("route IS NOT NULL")
                .selectExpr("id AS run", "route")
            )
        finalized.append(state.filter(~is_active & ~F.col("changed")))
        state = write_through(state.filter(is_active | F.col("changed")))
        active_targets = materialize_with_size(
            state.filter(is_active).selectExpr("id AS dst")
        )
        edges = materialize_with_size(
            lookup_join(edges.frame, active_targets, "dst", "left_semi")
        )


def _intersect_dominators(adjacency: Adjacency, state: DataFrame) -> DataFrame:
    """Intersect each chain's route with the changed routes through its predecessors.

    Entries are counted by (id, run) and matched against the shortest candidate route, which avoids
    collecting all the candidates for a hot key in one place.
    """
    messages = adjacency.send(state.filter("changed").select("id", "route"))
    extended_routes = messages.selectExpr(
        "dst", "concat(route, array(struct(id AS run, place, exit)))"
    )
    candidates = (
        state.filter("route IS NOT NULL").select("id", "route").union(extended_routes)
    )
    candidate_count = F.count("*").alias("votes")
    grouped_entries = candidates.selectExpr("id", "inline(route)").groupBy("id", "run")
    entry_counts = grouped_entries.agg(
        candidate_count,
        F.min("place").alias("place"),
        F.min_by("exit", "place").alias("exit"),
    )
    shortest_routes = candidates.groupBy("id").agg(
        candidate_count, F.expr("min_by(route.run, size(route)) AS runs")
    )
    sorted_entries_expr = "sort_array(collect_list(if(exit IS NULL, NULL, struct(position, struct(run, place, exit) AS entry))))"
    intersections = (
        shortest_routes.selectExpr(
            "id", "votes", "posexplode_outer(runs) AS (position, run)"
        )
        .hint("shuffle_hash")
        .join(entry_counts, ["id", "run", "votes"], "left")
        .groupBy("id")
        .agg(F.expr(f"{sorted_entries_expr}.entry AS shared"))
    )
    return state.join(intersections.hint("shuffle_hash"), "id", "left").selectExpr(
        "id", "NOT shared <=> route AS changed", "shared AS route", "in_edges"
    )


def _with_dependents(pages: DataFrame) -> DataFrame:
    """Add `dependents`: the total `weight` of the page and all later pages in its chain, minus 1 for the page itself."""
    running_totals, _ = compute_running_totals(
        pages, ["run", F.desc("place")], so_far=F.col("weight")
    )
    chain_offsets = materialize_with_size(
        running_totals.groupBy("run").agg(F.expr("min(so_far - weight) AS earlier"))
    )
    return lookup_join(running_totals, chain_offsets, "run").withColumn(
        "dependents", F.expr("so_far - earlier - 1")
    )
