"""Weakly connected components, strongly connected components (SCCs) and bow-tie decomposition.

All three use label propagation to assign each vertex the minimum label among the vertices that reach it.
Labels are randomly ordered and propagate through shortcuts as well as edges (Shiloach and Vishkin, 1982), so
a chain of n pages takes O(log n) iterations instead of O(n). Most of a wiki is within a few hops of one
pivot, so a cheap flood fill from the pivot runs first and label propagation handles only the remainder.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.floods import compute_reachability
from linkloom.operators.graph import Graph, with_degrees
from linkloom.plans.lineage import (
    SizedFrame,
    materialize_with_size,
    checkpoint_with_metrics,
    write_through,
)
from linkloom.plans.loops import adjacency_of, store_pass, union_all
from linkloom.plans.skew import lookup_join, lookup_ends

# SQL predicates for whether a label may propagate across a linked pair: (src to dst, dst to src).
Direction = tuple[str, str]
_FORWARD: Direction = ("ahead", "back")
_BACKWARD: Direction = ("back", "ahead")
_UNDIRECTED: Direction = ("true", "true")

_MIN_LABEL = -(1 << 63)
_MAX_ORDERINGS = 12
_ITERATIONS_BEFORE_SHORTCUTS = 2


@dataclass(frozen=True)
class _Subgraph:
    """Linked pairs, a vertex set containing their endpoints, and the pivot, which has the minimum label."""

    pairs: SizedFrame
    vertices: SizedFrame
    pivot: int

    @classmethod
    def whole(cls, graph: Graph) -> _Subgraph:
        """Build the subgraph of all linked vertices.

        The pivot is a vertex likely to be in the giant component, so one flood fill can cover that component.
        """
        pairs = graph.pairs()
        linked_vertices = with_degrees(
            graph.vertices.frame.select("id"), pairs.frame
        ).filter("in_degree + out_degree > 0")
        pivot_agg = F.expr(
            "max(struct(double(in_degree) * out_degree, in_degree + out_degree, id)).id AS pivot"
        )
        checkpointed, metrics = checkpoint_with_metrics(
            linked_vertices, F.expr("count(*) AS rows"), pivot_agg
        )
        return cls(
            pairs,
            SizedFrame.of_numbers(checkpointed.select("id"), metrics["rows"]),
            metrics["pivot"] or 0,
        )

    def own_label(self, ordering_sql: str = "0") -> Column:
        """Return the initial label of `id` under one of several random orderings.

        Hashing a single long is one-to-one, so labels are unique.
        """
        hashes = F.expr(
            f"xxhash64(id * {_MAX_ORDERINGS} + {ordering_sql}) ^ xxhash64({self.pivot * _MAX_ORDERINGS}L)"
        )
        return hashes.bitwiseXOR(_MIN_LABEL)


def weak_components(graph: Graph) -> DataFrame:
    """Return (page, component, component_size), naming each weakly connected component after its first page."""
    linked_graph = _Subgraph.whole(graph)
    labels = _min_labels_after_flood_fill(graph, linked_graph, [_UNDIRECTED])
    return graph.named_groups(labels.select("id", "label"), "component")


def strong_components(graph: Graph) -> DataFrame:
    """Return (page, component, component_size, is_trap) for the strongly connected components.

    `is_trap` marks a rank sink: a component with at least one internal link and no outgoing links.
    """
    graph = replace(graph, links=write_through(graph.links.select("src", "dst")))
    labels = materialize_with_size(_compute_scc_labels(graph, _Subgraph.whole(graph)))
    trap_flags = (
        lookup_ends(graph.links, labels, "id")
        .groupBy(F.col("src_label").alias("label"))
        .agg(F.expr("every(src_label = dst_label) AS is_trap"))
    )
    flagged_labels = lookup_join(
        labels.frame,
        materialize_with_size(trap_flags.filter("is_trap")),
        "label",
        "left",
    ).fillna({"is_trap": False})
    return graph.named_groups(flagged_labels, "component").select(
        "page", "component", "component_size", "is_trap"
    )


def bow_tie_regions(graph: Graph) -> DataFrame:
    """Return (page, region) relative to the largest SCC: core, in, out, attached or detached."""
    graph.require_ordered_ids()
    linked_graph = _Subgraph.whole(graph)
    regions = write_through(_regions_around_pivot(graph, linked_graph))
    region_sizes = dict(regions.groupBy("region").count().collect())
    # Every other SCC lies within a single region, so a core larger than every other region is the largest SCC.
    if region_sizes.pop("core", 0) > max(region_sizes.values(), default=-1):
        return regions
    components = (
        _compute_scc_labels(graph, linked_graph)
        .groupBy("label")
        .agg(F.count("*").alias("size"), F.min("id").alias("id"))
    )
    largest = components.orderBy(F.desc("size"), "id").first()
    return _regions_around_pivot(
        graph, _Subgraph(linked_graph.pairs, linked_graph.vertices, largest.id)
    )


def _regions_around_pivot(graph: Graph, linked_graph: _Subgraph) -> DataFrame:
    labels = _min_labels_after_flood_fill(
        graph, linked_graph, [_FORWARD, _BACKWARD, _UNDIRECTED]
    )
    reached = labels.filter(F.col("label") == _MIN_LABEL)
    flags = reached.groupBy("id").agg(
        F.expr("any(layer = 0) AS from_pivot"), F.expr("any(layer = 1) AS to_pivot")
    )
    return graph.vertices.frame.join(flags, "id", "left").selectExpr(
        "page",
        f"""CASE WHEN id = {linked_graph.pivot} OR (from_pivot AND to_pivot) THEN 'core'
                 WHEN to_pivot THEN 'in'
                 WHEN from_pivot THEN 'out'
                 WHEN from_pivot IS NOT NULL THEN 'attached'
                 ELSE 'detached' END AS region""",
    )


def _compute_scc_labels(graph: Graph, linked_graph: _Subgraph) -> DataFrame:
    """Return (id, label) for every vertex, with one distinct label per SCC.

    Members of an SCC share the same minimum ancestor label and minimum descendant label. If the two are
    equal, the SCC is resolved. A pair whose endpoints differ in either label spans two SCCs and is
    pruned. As the subgraph shrinks, the freed capacity is used to try several label orderings at once.
    """
    results = [graph.vertices.frame.selectExpr("id", "id AS label").limit(0)]
    remaining = linked_graph
    while remaining.pairs.rows:
        ordering_count = min(
            _MAX_ORDERINGS, linked_graph.pairs.rows // remaining.pairs.rows
        )
        matching_labels_sql = "filter(labels, (label, layer) -> layer % 2 = 0 AND label = get(labels, layer + 1))"
        directions = [_FORWARD, _BACKWARD]
        min_labels = (
            _min_labels_after_flood_fill(graph, linked_graph, directions)
            if remaining is linked_graph
            else _compute_min_labels(remaining, directions, ordering_count)
        )
        vertex_labels = materialize_with_size(
            min_labels.groupBy("id")
            .agg(
                F.expr("sort_array(collect_list(struct(layer, label))).label AS labels")
            )
            .selectExpr("id", "labels", f"get({matching_labels_sql}, 0) AS label")
        ).frame
        results.append(vertex_labels.filter("label IS NOT NULL").select("id", "label"))
        unresolved = materialize_with_size(
            vertex_labels.filter("label IS NULL").select("id", "labels")
        )
        candidate_pairs = lookup_ends(remaining.pairs.frame, unresolved, "id").filter(
            "src_labels = dst_labels"
        )
        pairs = materialize_with_size(
            candidate_pairs.select(remaining.pairs.frame.columns), cut=write_through
        )
        vertices = materialize_with_size(
            pairs.frame.selectExpr("explode(array(src, dst)) AS id").distinct()
        )
        remaining = _Subgraph(pairs, vertices, remaining.pivot)
    return _fill_singleton_labels(graph, linked_graph, union_all(results))


def _fill_singleton_labels(
    graph: Graph, linked_graph: _Subgraph, labels: DataFrame
) -> DataFrame:
    all_vertices = graph.vertices.frame.join(labels, "id", "left")
    return all_vertices.select(
        "id", F.coalesce("label", linked_graph.own_label()).alias("label")
    )


def _min_labels_after_flood_fill(
    graph: Graph, linked_graph: _Subgraph, directions: Sequence[Direction]
) -> DataFrame:
    """Return the same labels as `_compute_min_labels` with one ordering, but for every vertex of `graph`.

    Nodes reached by the flood fill already have their final, minimum label, so their incoming edges are
    dropped and their outgoing edges are reassigned to the pivot.
    """
    count = len(directions)
    forward_mask, backward_mask = (
        " + ".join(
            f"{1 << bit} * int({direction[side]})"
            for bit, direction in enumerate(directions)
        )
        for side in (0, 1)
    )
    edges = linked_graph.pairs.frame.selectExpr(
        f"stack(2, src, dst, {forward_mask}, dst, src, {backward_mask}) AS (src, dst, layers)"
    )
    reachability = compute_reachability(
        SizedFrame.of_numbers(edges, 2 * linked_graph.pairs.rows),
        graph.vertices.project("id"),
        linked_graph.pivot,
        count,
    )
    unresolved_pairs = lookup_ends(linked_graph.pairs.frame, reachability, "id").filter(
        f"bit_count(src_reached & dst_reached) < {count}"
    )
    remaining_edges = materialize_with_size(
        _build_layered_edges(unresolved_pairs, directions, "reached")
        .filter("getbit(dst_reached, layer) = 0")
        .selectExpr(
            f"if(getbit(src_reached, layer) = 1, {linked_graph.pivot * count}L + layer, src) AS src",
            "dst",
            "both_ways AND getbit(src_reached, layer) = 0 AS both_ways",
        )
        .distinct(),
        cut=write_through,
    )
    nodes = materialize_with_size(
        remaining_edges.frame.selectExpr("explode(array(src, dst)) AS node").distinct()
    )
    decoded_nodes = nodes.frame.selectExpr(
        f"node DIV {count} AS id", f"node % {count} AS layer"
    )
    propagated_labels = _propagate_labels(
        remaining_edges,
        replace(
            nodes, frame=decoded_nodes.withColumn("label", linked_graph.own_label())
        ),
        count,
    )
    default_label = F.when(F.expr("getbit(reached, layer) = 1"), _MIN_LABEL).otherwise(
        linked_graph.own_label()
    )
    all_nodes = reachability.frame.selectExpr(
        "*", f"explode(sequence(0L, {count - 1})) AS layer"
    )
    return all_nodes.join(propagated_labels, ["id", "layer"], "left").select(
        "id", "layer", F.coalesce("label", default_label).alias("label")
    )


def _compute_min_labels(
    subgraph: _Subgraph, directions: Sequence[Direction], ordering_count: int = 1
) -> DataFrame:
    """Return (id, layer, label) with the minimum label that reaches each vertex.

    Each combination of ordering and direction is a layer, a separate copy of the graph. All layers share one loop.
    """
    count = len(directions) * ordering_count
    layered_edges = _build_layered_edges(
        subgraph.pairs.frame, list(directions) * ordering_count
    ).drop("layer")
    nodes = subgraph.vertices.frame.selectExpr(
        "id", f"explode(sequence(0, {count - 1})) AS layer"
    )
    labelled_nodes = nodes.withColumn(
        "label", subgraph.own_label(f"layer DIV {len(directions)}")
    )
    edges = SizedFrame.of_numbers(layered_edges, subgraph.pairs.rows * 2 * count)
    return _propagate_labels(
        edges,
        SizedFrame.of_numbers(labelled_nodes, subgraph.vertices.rows * count),
        count,
    )


def _build_layered_edges(
    pairs: DataFrame, layers: Sequence[Direction], *endpoint_cols: str
) -> DataFrame:
    """Expand pairs into (src, dst, layer, both_ways, ...) edges between the nodes of each layer.

    The src and dst values of `endpoint_cols` are swapped on reversed edges.
    """
    count = len(layers)
    stack_args = ", ".join(
        f"{start} * {count} + {layer}, {end} * {count} + {layer}, {layer}, {allowed}, {forward} AND {backward}"
        + "".join(f", {start}_{name}, {end}_{name}" for name in endpoint_cols)
        for layer, (forward, backward) in enumerate(layers)
        for start, end, allowed in (("src", "dst", forward), ("dst", "src", backward))
    )
    aliases = "src, dst, layer, allowed, both_ways" + "".join(
        f", src_{name}, dst_{name}" for name in endpoint_cols
    )
    return (
        pairs.selectExpr(f"stack({2 * count}, {stack_args}) AS ({aliases})")
        .filter("allowed")
        .drop("allowed")
    )


def _propagate_labels(edges: SizedFrame, nodes: SizedFrame, count: int) -> DataFrame:
    """Propagate minimum labels among the (id, layer, label) `nodes` of `count` layers until convergence.

    `edges` come from `_build_layered_edges`. Each node tracks its label's `owner` and whether the path from
    it is bidirectional (`two_way`). This allows two shortcuts: a node adopts its owner's label (pointer
    jumping), and it sends a lower label to a `former` owner that it is known to reach (hooking).
    """
    node_count = nodes.rows
    if not edges.rows:
        return nodes.frame
    state = nodes.frame.selectExpr(f"id * {count} + layer AS id", "label").selectExpr(
        "*",
        "id AS owner",
        "true AS two_way",
        "true AS changed",
        "bigint(NULL) AS former",
    )
    min_label_aggs = [
        F.expr(f"min_by({name}, label) AS new_{name}")
        for name in ("label", "owner", "two_way")
    ]
    change_count = F.expr("count_if(changed) AS changes")

    with adjacency_of(edges, node_count) as adjacency:
        for iteration in itertools.count(1):
            edge_messages = adjacency.send(state.filter("changed"))
            messages = edge_messages.selectExpr(
                "dst AS id", "label", "owner", "two_way AND both_ways AS two_way"
            )
            if iteration > _ITERATIONS_BEFORE_SHORTCUTS:
                messages = messages.union(_shortcut_messages(state, node_count))
            next_state = state.join(
                messages.groupBy("id").agg(*min_label_aggs).hint("shuffle_hash"),
                "id",
                "left",
            ).selectExpr(
                "id",
                *(
                    f"if(new_label < label, new_{name}, {name}) AS {name}"
                    for name in ("label", "owner", "two_way")
                ),
                "coalesce(new_label < label, false) AS changed",
                "if(new_label < label AND two_way, owner, NULL) AS former",
            )
            state, metrics = store_pass(next_state, iteration, change_count)
            if not metrics["changes"]:
                break
    return write_through(
        state.selectExpr(f"id DIV {count} AS id", f"id % {count} AS layer", "label")
    )


def _shortcut_messages(state: DataFrame, node_count: int) -> DataFrame:
    """Return (id, label, owner, two_way) messages for pointer jumping and hooking, which bypass the edges."""
    owners = state.selectExpr(
        "id AS owner",
        "label AS its_label",
        "owner AS its_owner",
        "two_way AS its_two_way",
    )
    unresolved = state.filter(F.col("label") != _MIN_LABEL)
    from_owners = lookup_join(
        unresolved, SizedFrame.of_numbers(owners, node_count), "owner"
    ).filter("its_label < label")
    to_former_owners = state.filter("former != id").select(
        "former", "label", "owner", "two_way"
    )
    return from_owners.selectExpr(
        "id", "its_label", "its_owner", "two_way AND its_two_way"
    ).union(to_former_owners)
