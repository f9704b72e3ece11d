"""The damped random-walk ranking (Page, Brin, Motwani and Winograd, 1999).

Ranks start at 1/N. An update gives each page (1 - damping)/N plus damping times what it receives, and
every page sends its rank in equal parts along its links. Pages without links send nothing, and ranks
are never rescaled, so they may sum to less than 1.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import Graph
from linkloom.plans.lineage import (
    SizedFrame,
    checkpoint,
    materialize_with_size,
    measure_materialized,
)
from linkloom.plans.loops import Adjacency, adjacency_of, repeat
from linkloom.plans.skew import lookup_join

# The chance that a reader follows a link, and the number of updates in a run.
DAMPING = 0.85
ITERATIONS = 8

# A page is reported if it has at least this many times the rank that all pages start with.
REPORT_FACTOR = 5.0


def teleport_probability(damping: float) -> float:
    """1 - damping, without the float noise that would turn 0.15 into 0.15000000000000002."""
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    return round(1 - damping, 15)


@dataclass(frozen=True)
class Lane:
    """One rank vector. Several lanes share each pass over the edges and each shuffle.

    `start` is a page's first rank and `base` what it gets in every update besides what it receives;
    both are expressions over the vertex table. `weight` names the edge column that divides a rank.
    """

    start: Column
    base: Column
    damping: float = DAMPING
    weight: str = "weight"

    @classmethod
    def uniform(
        cls,
        page_count: int,
        damping: float = DAMPING,
        weight: str = "weight",
        only: Column | None = None,
    ) -> Lane:
        """The usual ranking of `page_count` pages. With `only`, other pages get no rank of their own."""
        count = max(page_count, 1)
        start = F.lit(1 / count)
        base = F.lit(teleport_probability(damping) / count)
        if only is not None:
            start = F.when(only, start).otherwise(0.0)
            base = F.when(only, base).otherwise(0.0)
        return cls(start, base, damping, weight)


class RankLoop:
    """The rank update over laid-out edges. A state has `id` and one rank column per lane."""

    def __init__(
        self, adjacency: Adjacency, vertices: DataFrame, lanes: Mapping[str, Lane]
    ) -> None:
        weights = sorted({lane.weight for lane in lanes.values()})
        outgoing = adjacency.edges.groupBy("id").agg(
            *(F.expr(f"sum({name}) AS out_{name}") for name in weights)
        )
        seeds = vertices.select(
            "id",
            *(lane.start.alias(name) for name, lane in lanes.items()),
            *(lane.base.alias(f"base_{name}") for name, lane in lanes.items()),
        )
        self.start = checkpoint(seeds.join(outgoing.hint("shuffle_hash"), "id", "left"))
        self._adjacency = adjacency
        self._names = list(lanes)
        self._constants = [name for name in self.start.columns if name not in lanes]
        self._shares = [
            f"try_divide({name}, out_{lane.weight}) AS {name}"
            for name, lane in lanes.items()
        ]
        self._sums = [
            F.expr(f"sum({name} * {lane.weight}) AS got_{name}")
            for name, lane in lanes.items()
        ]
        self._ranks = [
            f"base_{name} + {lane.damping!r}D * coalesce(got_{name}, 0) AS {name}"
            for name, lane in lanes.items()
        ]

    def update(self, state: DataFrame) -> DataFrame:
        """The next state, at the price of one shuffle of partial sums."""
        return self._advance(self.start, state)

    def update_keeping_previous(self, state: DataFrame) -> DataFrame:
        """Like `update`, with each lane's old rank beside the new one as `previous_<lane>`."""
        return self._advance(
            state, state, *(f"{name} AS previous_{name}" for name in self._names)
        )

    def _advance(self, vertices: DataFrame, state: DataFrame, *extra: str) -> DataFrame:
        received = self._adjacency.gather(
            vertices, state.selectExpr("id", *self._shares), *self._sums
        )
        return received.selectExpr(*self._constants, *extra, *self._ranks)


@contextmanager
def plain_rank_loop(graph: Graph, damping: float = DAMPING) -> Iterator[RankLoop]:
    """A loop with the one lane `rank`, in which every link counts once."""
    with adjacency_of(graph.weighted(), graph.page_count) as adjacency:
        yield RankLoop(
            adjacency,
            graph.vertices.frame,
            {"rank": Lane.uniform(graph.page_count, damping)},
        )


def rank_lanes(
    graph: Graph,
    lanes: Mapping[str, Lane],
    iterations: int = ITERATIONS,
    *,
    edges: SizedFrame | None = None,
    attributes: DataFrame | None = None,
) -> DataFrame:
    """Each page with its `attributes` and its rank in every lane.

    `attributes` has at most one row per `page` and holds the columns that the lanes refer to.
    """
    vertices = graph.vertices.frame
    if attributes is not None:
        vertices = checkpoint(vertices.join(attributes, "page", "left"))
    with adjacency_of(
        edges or graph.weighted(), graph.page_count, len(lanes)
    ) as adjacency:
        loop = RankLoop(adjacency, vertices, lanes)
        state = repeat(loop.start, loop.update, iterations)
    return vertices.join(state.select("id", *lanes), "id").drop("id")


def rank_pages(
    graph: Graph, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """(page, rank) after a fixed number of updates."""
    return rank_lanes(
        graph, {"rank": Lane.uniform(graph.page_count, damping)}, iterations
    )


def rank_snapshots(
    graph: Graph, at: Sequence[int] = (1, ITERATIONS), damping: float = DAMPING
) -> DataFrame:
    """Each page with a column `rank_<i>` for every chosen iteration of one run."""
    with plain_rank_loop(graph, damping) as loop:
        state, done, snapshots = loop.start, 0, loop.start.select("id")
        for iteration in sorted(set(at)):
            state, done = repeat(state, loop.update, iteration - done), iteration
            snapshots = snapshots.join(
                state.selectExpr("id", f"rank AS rank_{iteration}").hint(
                    "shuffle_hash"
                ),
                "id",
            )
        return graph.named(checkpoint(snapshots))


def is_reported(rank: str, page_count: int, factor: float = REPORT_FACTOR) -> Column:
    """Whether the column `rank` is at least factor/N."""
    return F.col(rank) >= factor / max(page_count, 1)


def top_pages(
    ranks: DataFrame, page_count: int, factor: float = REPORT_FACTOR
) -> DataFrame:
    """The rows whose `rank` is at least factor/N. Ranks that sum to at most 1 give at most N/factor."""
    return ranks.filter(is_reported("rank", page_count, factor))


def initial_state(outlinks: DataFrame, page_count: int) -> DataFrame:
    """Give each (page, links array) row the rank 1/N."""
    return outlinks.select(
        "page", Lane.uniform(page_count).start.alias("rank"), "links"
    )


def advance_state(
    state: DataFrame, page_count: int, damping: float = DAMPING
) -> DataFrame:
    """One update of a stored (page, rank, links array) state. Linked names without a row get one."""
    received = (
        state.selectExpr("links", "try_divide(rank, size(links)) AS share")
        .selectExpr("explode(links) AS page", "share")
        .groupBy("page")
        .agg(F.sum("share").alias("received"))
    )
    rank = Lane.uniform(page_count, damping).base + damping * F.coalesce(
        "received", F.lit(0.0)
    )
    return state.join(received, "page", "full").select(
        "page", rank.alias("rank"), _coalesce_links()
    )


@contextmanager
def later_states(
    state: DataFrame, page_count: int, damping: float = DAMPING
) -> Iterator[Iterator[DataFrame]]:
    """The states that repeated `advance_state` would give. An update shuffles neither links nor names."""
    linked = state.selectExpr("explode(links) AS page").distinct()
    everyone = state.join(linked, "page", "full").select(
        "page", "rank", _coalesce_links()
    )
    pages = materialize_with_size(
        everyone.withColumn("id", F.monotonically_increasing_id())
    )
    ids = measure_materialized(pages.frame.selectExpr("page", "id AS dst"))
    links = lookup_join(
        pages.frame.selectExpr("id AS src", "explode(links) AS page"), ids, "page"
    )
    edges = materialize_with_size(
        links.groupBy("src", "dst").agg(F.count("*").alias("weight"))
    )
    lane = replace(
        Lane.uniform(page_count, damping), start=F.coalesce("rank", F.lit(0.0))
    )

    with adjacency_of(edges, pages.rows) as adjacency:
        lists = checkpoint(pages.frame.repartition("id"))
        loop = RankLoop(adjacency, lists, {"rank": lane})

        def states() -> Iterator[DataFrame]:
            ranks = loop.start
            while True:
                ranks = checkpoint(loop.update(ranks))
                ranked = lists.drop("rank").join(ranks.hint("shuffle_hash"), "id")
                yield ranked.select("page", "rank", "links")

        yield states()


def _coalesce_links() -> Column:
    return F.expr("coalesce(links, array()) AS links")
