"""Detect communities with the Louvain method of modularity optimization (Blondel et al., 2008)."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import Graph, symmetrize_edges
from linkloom.plans.lineage import (
    SizedFrame,
    checkpoint,
    materialize_with_size,
    write_through,
)
from linkloom.plans.loops import adjacency_of
from linkloom.plans.matrix import run_starts
from linkloom.plans.skew import SALT_COL, lookup_join, lookup_ends

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MOVE_SCHEMA = (
    "id bigint, volume bigint, gain double, at_home boolean, community bigint"
)


def detect_communities(
    graph: Graph, sweeps: int = 2, least_gain: float = 0.01
) -> DataFrame:
    """Return (page, community, community_size), naming each community after its first page.

    Each level runs `sweeps` rounds in which nodes may move to their best neighbouring community, then
    contracts the communities into the nodes of the next level. The loop stops when modularity improves by
    less than `least_gain`. Moves depend only on integer weights and hashes, so the result is deterministic.
    """
    graph.require_ordered_ids()
    pairs = graph.pairs().project("src", "dst", "1L AS weight")
    total = 2 * pairs.rows
    nodes = materialize_with_size(
        symmetrize_edges(pairs)
        .frame.groupBy(F.col("src").alias("id"))
        .agg(F.count("*").alias("volume"))
    )
    page_labels = graph.vertices.frame.selectExpr("id", "id AS label")
    modularity = -1.0
    community_cols = "src_community", "dst_community"
    while pairs.rows:
        assigned_nodes = _run_local_moves(
            nodes, symmetrize_edges(pairs, "weight"), total, sweeps
        )
        assignments = assigned_nodes.project("id", "community")
        nodes = materialize_with_size(
            assigned_nodes.frame.groupBy(F.col("community").alias("id")).agg(
                F.sum("volume").alias("volume")
            )
        )
        pairs = materialize_with_size(
            lookup_ends(pairs.frame, assignments, "id")
            .filter("src_community != dst_community")
            .groupBy(
                F.least(*community_cols).alias("src"),
                F.greatest(*community_cols).alias("dst"),
            )
            .agg(F.sum("weight").alias("weight")),
            cut=write_through,
        )
        gain = _modularity(nodes.frame, pairs.frame, total) - modularity
        if gain > 0:
            reassigned = lookup_join(
                page_labels,
                assignments.project("id AS label", "community"),
                "label",
                "left",
            )
            page_labels = checkpoint(
                reassigned.selectExpr("id", "coalesce(community, label) AS label")
            )
            modularity += gain
        if gain < least_gain:
            break
    return graph.named_groups(page_labels, "community")


def _modularity(nodes: DataFrame, pairs: DataFrame, total: int) -> float:
    """Compute modularity with each node as its own community. `pairs` has one row per undirected edge."""
    losses = nodes.selectExpr(f"pow(volume / {total}, 2) AS loss").union(
        pairs.selectExpr(f"2 * weight / {total}")
    )
    return round(1 - losses.agg(F.sum("loss")).first()[0], 9)


def _run_local_moves(
    nodes: SizedFrame, edges: SizedFrame, total: int, sweeps: int
) -> SizedFrame:
    """Run the local moving phase and return (id, volume, community).

    Each sweep updates a random half of the nodes and then the other half, because neighbours updated
    simultaneously would mostly swap communities.
    """
    state = nodes.frame.selectExpr("id", "volume", "id AS community")
    state_with_volumes = state.withColumn("community_volume", F.col("volume"))
    with adjacency_of(edges, nodes.rows, state_width=2) as adjacency:
        for half_sweep in range(2 * sweeps):
            if half_sweep:
                volumes = state.groupBy("community").agg(
                    F.sum("volume").alias("community_volume")
                )
                state_with_volumes = lookup_join(
                    state, SizedFrame.of_numbers(volumes, nodes.rows), "community"
                )
            messages = adjacency.send(state_with_volumes).filter(
                f"pmod(xxhash64(dst, {half_sweep // 2}L), 2) = {half_sweep % 2}"
            )
            candidates = messages.selectExpr(
                "dst AS id", "community", "community_volume", "weight", "0L AS volume"
            )
            assignments = state_with_volumes.selectExpr(
                "id", "community", "community_volume", "0L AS weight", "volume"
            )
            if hubs := adjacency.hubs:
                # Salt hubs by community so each community is scored in one bucket, then take the best across buckets.
                salted = hubs.scatter(
                    candidates, ["id"], F.xxhash64("community")
                ).union(hubs.replicate(assignments, ["id"]))
                partitioned = salted.repartition("id", SALT_COL).drop(SALT_COL)
            else:
                partitioned = candidates.union(assignments).repartition("id")
            state = checkpoint(
                partitioned.mapInArrow(partial(_select_best_moves, total), _MOVE_SCHEMA)
                .groupBy("id")
                .agg(
                    F.expr("max(volume) AS volume"),
                    F.expr(
                        "max(struct(gain, at_home, community)).community AS community"
                    ),
                )
            )
    return materialize_with_size(state, cut=write_through)


def _select_best_moves(
    total: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Select the best community for each node within one partition.

    In the input, `volume` is nonzero only on the row for the node's current community.
    """
    if not (batches := list(batches)):
        return
    candidates = pa.Table.from_batches(batches)
    sort_indices = np.lexsort(
        [candidates["community"].to_numpy(), candidates["id"].to_numpy()]
    )

    def get_sorted_column(name: str) -> np.ndarray:
        return candidates[name].to_numpy()[sort_indices]

    ids, communities = get_sorted_column("id"), get_sorted_column("community")
    group_starts = run_starts(ids, communities)
    ids, communities = ids[group_starts], communities[group_starts]
    node_starts = run_starts(ids)

    def max_per_node(values: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.maximum.reduceat(values, node_starts),
            np.diff(node_starts, append=len(ids)),
        )

    own_volume = np.maximum.reduceat(get_sorted_column("volume"), group_starts)
    volume = max_per_node(own_volume)
    is_current = own_volume > 0
    other_volume = get_sorted_column("community_volume")[group_starts] - own_volume
    gain = (
        np.add.reduceat(get_sorted_column("weight"), group_starts)
        - volume.astype(float) * other_volume / total
    )
    priority = np.where(gain == max_per_node(gain), 1 + is_current, 0)
    best_indices = np.maximum.reduceat(
        np.where(priority == max_per_node(priority), np.arange(len(ids)), 0),
        node_starts,
    )
    columns = {
        "id": ids,
        "volume": volume,
        "gain": gain,
        "at_home": is_current,
        "community": communities,
    }
    yield pa.record_batch(
        {name: values[best_indices] for name, values in columns.items()}
    )
