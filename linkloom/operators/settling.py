"""The rank update on a link matrix, for runs that take dozens of updates to settle."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from linkloom.operators.graph import Graph
from linkloom.operators.ranking import teleport_probability
from linkloom.plans.lineage import SizedFrame
from linkloom.plans.matrix import (
    Block,
    LinkMatrix,
    Tile,
    from_gaps,
    link_matrix,
    to_gaps,
)

# Tasks carry the code that they run, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class InPlaceRanks:
    """Ranks that are updated in place. Made by `settling_ranks`."""

    matrix: LinkMatrix
    base: float
    damping: float

    def update(self) -> float:
        """Update all ranks at once, and return the sum of their absolute changes."""
        return sum(
            self.matrix.step(
                _send_ranks, partial(_update_ranks, self.base, self.damping)
            )
        )

    def start_echo(self) -> None:
        """Add a second lane, in which every page gets its present rank in each update besides what it receives."""
        self.matrix.change(
            partial(_init_error_bounds, teleport_probability(self.damping))
        )

    def update_with_echo(self) -> float:
        """Update both lanes, and return a bound on every page's error relative to its present rank."""
        bounds = self.matrix.step(
            _send_ranks_and_error_bounds,
            partial(_update_ranks_and_error_bounds, self.base, self.damping),
        )
        return float(np.max(bounds, axis=0).prod()) if bounds else 0.0

    def ranks(self) -> DataFrame:
        """The present (id, rank) rows, stored."""
        return self.matrix.table(
            lambda pages: [{"id": pages.id, "rank": pages.rank}],
            "id bigint, rank double",
        )


@contextmanager
def settling_ranks(
    graph: Graph, start: DataFrame, damping: float
) -> Iterator[InPlaceRanks]:
    """A run from one (id, rank) row per page in `start`, in which every link counts once."""
    base = teleport_probability(damping) / max(graph.page_count, 1)
    edges = graph.weighted().project("src", "dst", "weight")
    with link_matrix(edges, SizedFrame.of_numbers(start, graph.page_count)) as matrix:
        matrix.step(_send_out_weights, _set_out_weights)
        yield InPlaceRanks(matrix, base, damping)


def _send_out_weights(
    pages: Block, tiles: list[Tile]
) -> Iterator[tuple[int, np.ndarray]]:
    weights = np.zeros(len(pages.id))
    for tile in tiles:
        np.add.at(weights, tile.sources, tile.weight.astype(float))
    yield pages.block, weights


def _set_out_weights(pages: Block, weights: Iterator[np.ndarray]) -> None:
    pages.out_weight = np.maximum(sum(weights), 1)


def _sums(shares: np.ndarray, tile: Tile) -> np.ndarray:
    return np.add.reduceat(shares.take(tile.sources) * tile.weight, tile.start)


def _send_ranks(pages: Block, tiles: list[Tile]) -> Iterator[tuple[int, tuple]]:
    shares = pages.rank / pages.out_weight
    return (
        (tile.block, (to_gaps(tile.targets), _sums(shares, tile))) for tile in tiles
    )


def _send_ranks_and_error_bounds(
    pages: Block, tiles: list[Tile]
) -> Iterator[tuple[int, tuple]]:
    """The echo only serves a bound, so it travels in single precision."""
    shares = pages.rank / pages.out_weight
    echoes = pages.echo / pages.out_weight
    for tile in tiles:
        yield tile.block, (
            to_gaps(tile.targets),
            _sums(shares, tile),
            _sums(echoes, tile).astype(np.float32),
        )


def _sum_messages(pages: Block, messages: Iterator[tuple], lanes: int) -> np.ndarray:
    totals = np.zeros((lanes, len(pages.id)))
    for gaps, *sums in messages:
        places = from_gaps(gaps)
        for total, arrived in zip(totals, sums, strict=True):
            total[places] += arrived
    return totals


def _update_ranks(
    base: float, damping: float, pages: Block, messages: Iterator[tuple]
) -> float:
    previous, pages.rank = (
        pages.rank,
        base + damping * _sum_messages(pages, messages, 1)[0],
    )
    return float(np.abs(pages.rank - previous).sum())


def _init_error_bounds(jump: float, pages: Block) -> None:
    pages.base_echo, pages.echo = pages.rank, pages.rank / jump


def _update_ranks_and_error_bounds(
    base: float, damping: float, pages: Block, messages: Iterator[tuple]
) -> tuple[float, float]:
    """Returns the largest ratios of a change to the echo's input, and of the echo to a rank."""
    previous_rank = pages.rank
    previous_echo = pages.echo
    got_rank, got_echo = _sum_messages(pages, messages, 2)
    pages.rank, pages.echo = (
        base + damping * got_rank,
        pages.base_echo + damping * got_echo,
    )
    # The last term covers the rounding of the echo on its way.
    echo_input = (
        pages.base_echo
        - (pages.echo - previous_echo)
        - got_echo * np.finfo(np.float32).eps
    )
    change = np.abs(pages.rank - previous_rank)
    factor = (change / echo_input).max() if (echo_input > 0).all() else np.inf
    return float(factor), float((previous_echo / pages.rank).max())
