"""Compute partial single-source reachability across multiple graph layers with breadth-first search."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark import cloudpickle

from linkloom.plans.lineage import SizedFrame
from linkloom.plans.matrix import Block, Tile, from_gaps, link_matrix, to_gaps

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MIN_GROWTH_RATE = 0.01


def compute_reachability(
    edges: SizedFrame, vertices: SizedFrame, source: int, layer_count: int
) -> SizedFrame:
    """Return (id, reached) for all `vertices`, with a bit set per layer in which a path from `source` was found.

    `edges` is (src, dst, layers), where `layers` is a bitmask of the layers containing the edge. The breadth-first
    search stops early once the frontier is small, so an unset bit does not mean that a vertex is unreachable.
    Long chains are left to a separate search that uses shortcutting.
    """
    with link_matrix(edges, vertices) as matrix:
        matrix.change(partial(_init_reachability, source, (1 << layer_count) - 1))
        total_updates = 0
        for _ in range(vertices.rows.bit_length()):
            frontier_size = sum(matrix.step(_send_frontier, _update_reached))
            total_updates += frontier_size
            if frontier_size <= _MIN_GROWTH_RATE * total_updates:
                break
        return SizedFrame.of_numbers(
            matrix.table(_export_reached, "id bigint, reached bigint"), vertices.rows
        )


def _init_reachability(source: int, all_layers: int, pages: Block) -> None:
    pages.reached = pages.fresh = np.where(pages.id == source, all_layers, 0).astype(
        np.min_scalar_type(all_layers)
    )


def _send_frontier(pages: Block, tiles: list[Tile]) -> Iterator[tuple[int, tuple]]:
    for tile in tiles:
        layer_masks = np.bitwise_or.reduceat(
            pages.fresh.take(tile.sources) & tile.layers, tile.start
        )
        yield tile.block, (
            to_gaps(tile.targets[layer_masks > 0]),
            layer_masks[layer_masks > 0],
        )


def _update_reached(pages: Block, messages: Iterator[tuple]) -> int:
    previously_reached = pages.reached.copy()
    for target_deltas, layer_masks in messages:
        pages.reached[from_gaps(target_deltas)] |= layer_masks
    pages.fresh = pages.reached ^ previously_reached
    return int(np.count_nonzero(pages.fresh))


def _export_reached(pages: Block) -> list[dict[str, np.ndarray]]:
    return [{"id": pages.id, "reached": pages.reached.astype(np.int64)}]
