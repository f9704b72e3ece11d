"""Rankings that differ from the plain one in where they start, when they stop or which links count."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import Graph
from linkloom.operators.ranking import (
    DAMPING,
    ITERATIONS,
    Lane,
    RankLoop,
    is_reported,
    teleport_probability,
    plain_rank_loop,
    rank_lanes,
    rank_snapshots,
    top_pages,
)
from linkloom.operators.settling import settling_ranks
from linkloom.plans.lineage import SizedFrame, checkpoint, checkpoint_with_metrics
from linkloom.plans.loops import adjacency_of, iterate_with_metrics, repeat, union_all
from linkloom.plans.ordering import number_rows
from linkloom.plans.skew import lookup_join

_LANES_PER_RUN = 16
_UPDATES_PER_ERROR_CHECK = 4

# Below this, floating-point noise could keep a loop from ever ending.
_MIN_TOLERANCE = 1e-12


def compare_reports(graph: Graph, first: int = 1, last: int = ITERATIONS) -> DataFrame:
    """The pages reported after either of two iterations, and whether they stayed, entered or left."""
    ranks = rank_snapshots(graph, (first, last)).selectExpr(
        "page", f"rank_{first} AS first_rank", f"rank_{last} AS last_rank"
    )
    in_first = is_reported("first_rank", graph.page_count)
    in_last = is_reported("last_rank", graph.page_count)
    status = (
        F.when(in_first & in_last, "stayed").when(in_last, "entered").otherwise("left")
    )
    return ranks.filter(in_first | in_last).withColumn("status", status)


def track_rank_mass(graph: Graph, iterations: int = ITERATIONS) -> DataFrame:
    """Per iteration: the total rank, the part about to be lost at dangling pages, the top rank and the change."""
    with plain_rank_loop(graph) as loop:
        updates = iterate_with_metrics(
            loop.start, loop.update_keeping_previous, F.count("*")
        )
        states = [loop.start.withColumn("previous_rank", F.lit(None).cast("double"))]
        states += [state for state, _ in itertools.islice(updates, iterations)]
    history = union_all(
        state.withColumn("iteration", F.lit(number))
        for number, state in enumerate(states)
    )
    return history.groupBy("iteration").agg(
        F.expr("sum(rank) AS total_rank"),
        F.expr("sum(if(out_weight IS NULL, rank, 0)) AS dangling_rank"),
        F.expr("max(rank) AS top_rank"),
        F.expr("sum(abs(rank - previous_rank)) AS total_change"),
    )


def rank_until_converged(
    graph: Graph, tolerance: float = 1e-6, damping: float = DAMPING
) -> DataFrame:
    """(page, rank, iterations) after the first update whose absolute changes sum to less than `tolerance`."""
    if tolerance < _MIN_TOLERANCE:
        raise ValueError(f"the tolerance must be at least {_MIN_TOLERANCE}")
    start = graph.vertices.frame.select(
        "id", Lane.uniform(graph.page_count, damping).start.alias("rank")
    )
    with settling_ranks(graph, start, damping) as run:
        done = next(done for done in itertools.count(1) if run.update() < tolerance)
        return graph.named(run.ranks()).withColumn("iterations", F.lit(done))


def rank_redistributing_dangling(
    graph: Graph, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """(page, rank) as probabilities: the rank of pages without links is spread over all pages."""
    stranded = F.expr("coalesce(sum(if(out_weight IS NULL, rank, 0)), 0) AS stranded")
    with plain_rank_loop(graph, damping) as loop:
        state, seen = loop.start, loop.start.agg(stranded).first()
        for _ in range(iterations):
            bonus = damping * seen["stranded"] / max(graph.page_count, 1)
            state, seen = checkpoint_with_metrics(
                loop.update(state).withColumn("rank", F.col("rank") + bonus), stranded
            )
    return graph.named(state.select("id", "rank"))


def rank_from_scores(
    graph: Graph, scores: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """(page, old_rank, rank), starting from stored (page, old_rank) scores, or 1/N where there is none."""
    return rank_lanes(
        graph, {"rank": _warm_start_lane(graph, DAMPING)}, iterations, attributes=scores
    )


def rank_within_error(
    graph: Graph, scores: DataFrame, relative_error: float, damping: float = DAMPING
) -> DataFrame:
    """(page, rank) with every page provably within `relative_error` of its settled rank, from `scores`.

    The error left is what the links will still make of the last change. To bound it, a second lane, the
    echo, tracks what the links make of a known input about the size of the ranks. If the change is
    nowhere more than c times that input, the error is nowhere more than c times the echo.
    """
    if relative_error < _MIN_TOLERANCE:
        raise ValueError(f"the relative error must be at least {_MIN_TOLERANCE}")
    known = graph.vertices.frame.join(scores, "page", "left")
    start = checkpoint(
        known.select("id", _warm_start_lane(graph, damping).start.alias("rank"))
    )
    # The bound is relative to the present rank, which may itself be too high by that much.
    allowed = relative_error / (1 + relative_error)
    with settling_ranks(graph, start, damping) as run:
        for _ in range(ITERATIONS):
            run.update()
        run.start_echo()
        for done in itertools.count(1):
            error = run.update_with_echo()
            if done % _UPDATES_PER_ERROR_CHECK == 0 and error <= allowed:
                return graph.named(run.ranks())


def _warm_start_lane(graph: Graph, damping: float) -> Lane:
    lane = Lane.uniform(graph.page_count, damping)
    return replace(lane, start=F.coalesce("old_rank", lane.start))


def sweep_damping_factors(
    graph: Graph, percents: Sequence[int] = (50, 70, 85, 95)
) -> DataFrame:
    """(damping_percent, page, rank) for several damping factors, in one run."""
    lanes = {
        f"rank_{percent}": Lane.uniform(graph.page_count, percent / 100)
        for percent in percents
    }
    return _unpivot_lanes(rank_lanes(graph, lanes), "damping_percent", percents, "page")


def compute_rank_history(
    graph: Graph, period_ends: Mapping[int, datetime], period: str
) -> DataFrame:
    """The report (<period>, page, rank) at the end of each period, from links whose `added_at` is earlier.

    Undated links count in every period. Each period is an edge weight, so all share one run.
    """
    added = F.col("added_at")
    weights = {
        f"links_{label}": F.count_if(added.isNull() | (added < end))
        for label, end in period_ends.items()
    }
    lanes = {
        f"rank_{label}": Lane.uniform(graph.page_count, weight=f"links_{label}")
        for label in period_ends
    }
    ranks = rank_lanes(graph, lanes, edges=graph.weighted(**weights))
    return top_pages(
        _unpivot_lanes(ranks, period, list(period_ends), "page"), graph.page_count
    )


def rank_forward_and_reverse(graph: Graph) -> DataFrame:
    """(page, rank, reverse_rank, ratio). A high ratio marks a starting point such as a list."""
    links = graph.links.selectExpr(
        "stack(2, src, dst, false, dst, src, true) AS (src, dst, turned)"
    )
    both = replace(graph, links=links)
    edges = both.weighted(
        weight=F.expr("count_if(NOT turned)"), turned_weight=F.expr("count_if(turned)")
    )
    lanes = {
        "rank": Lane.uniform(graph.page_count),
        "reverse_rank": Lane.uniform(graph.page_count, weight="turned_weight"),
    }
    return rank_lanes(graph, lanes, edges=edges).withColumn(
        "ratio", F.expr("reverse_rank / rank")
    )


def compute_trusted_share(graph: Graph, trusted_pages: DataFrame) -> DataFrame:
    """(page, rank, trusted_rank, trusted_share): how much of each rank stems from `trusted_pages`."""
    lanes = {
        "rank": Lane.uniform(graph.page_count),
        "trusted_rank": Lane.uniform(graph.page_count, only=F.col("trusted")),
    }
    ranks = rank_lanes(
        graph,
        lanes,
        attributes=trusted_pages.selectExpr("page", "true AS trusted").distinct(),
    )
    return ranks.selectExpr(
        "page", "rank", "trusted_rank", "least(trusted_rank / rank, 1) AS trusted_share"
    )


def rank_by_topic(
    graph: Graph, seeds: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """(topic, page, rank) as seen from each topic's (topic, page) `seeds`; only ranks above 0."""
    ranks = compute_topic_ranks(graph, graph.weighted(), seeds, iterations)
    return lookup_join(ranks, graph.vertices, "id").select("topic", "page", "rank")


def compute_topic_ranks(
    graph: Graph,
    edges: SizedFrame,
    seeds: DataFrame,
    iterations: int,
    damping: float = DAMPING,
) -> DataFrame:
    """(id, topic, rank) above 0, where a topic's walks start at and jump back to its seed pages."""
    placed = lookup_join(seeds.select("topic", "page"), graph.vertices, "page").select(
        "topic", "id"
    )
    starts = checkpoint(placed.distinct())
    topics = number_rows(starts.groupBy("topic").count(), ["topic"], "lane")
    shares = lookup_join(starts, topics, "topic").selectExpr(
        "id", "lane", "1 / count AS share"
    )
    runs = []
    with adjacency_of(
        edges, graph.page_count, min(topics.rows, _LANES_PER_RUN)
    ) as adjacency:
        for numbers in itertools.batched(range(max(topics.rows, 1)), _LANES_PER_RUN):
            columns = (
                F.expr(f"max(if(lane = {number}, share, 0)) AS share_{number}")
                for number in numbers
            )
            vertices = graph.vertices.frame.join(
                shares.groupBy("id").agg(*columns), "id", "left"
            ).fillna(0.0)
            lanes = {}
            for number in numbers:
                share = F.col(f"share_{number}")
                lanes[f"rank_{number}"] = Lane(
                    share, teleport_probability(damping) * share, damping
                )
            loop = RankLoop(adjacency, vertices, lanes)
            runs.append(
                _unpivot_lanes(
                    repeat(loop.start, loop.update, iterations), "lane", numbers, "id"
                )
            )
    return lookup_join(union_all(runs).filter("rank > 0"), topics, "lane").select(
        "id", "topic", "rank"
    )


def _unpivot_lanes(
    ranks: DataFrame, label: str, numbers: Sequence[int], key: str
) -> DataFrame:
    """Turn the columns `rank_<number>` into (<label>, <key>, rank) rows."""
    cells = ", ".join(f"{number}, rank_{number}" for number in numbers)
    return ranks.selectExpr(
        key, f"stack({len(numbers)}, {cells}) AS ({label}, rank)"
    ).select(label, key, "rank")


def compute_hits_scores(graph: Graph, iterations: int = ITERATIONS) -> DataFrame:
    """(page, hub, authority), each scaled to sum to 1 (Kleinberg, 1999)."""
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    edges = graph.simple()
    summed = F.expr("sum(score) AS score")
    total = F.expr("sum(score) AS total")

    def scaled(scores: DataFrame) -> DataFrame:
        stored, seen = checkpoint_with_metrics(scores, total)
        return stored.withColumn("score", F.col("score") / (seen["total"] or 1.0))

    with (
        adjacency_of(edges, graph.page_count) as forward,
        adjacency_of(
            edges.project("dst AS src", "src AS dst"), graph.page_count
        ) as backward,
    ):
        # Scaling only changes a common factor, so once per iteration is enough until the last.
        hubs = graph.vertices.frame.selectExpr("id", "1D AS score")
        for _ in range(iterations - 1):
            hubs = scaled(backward.receive(forward.receive(hubs, summed), summed))
        authorities = scaled(forward.receive(hubs, summed))
        hubs = scaled(backward.receive(authorities, summed))
    scores = hubs.toDF("id", "hub").join(
        authorities.toDF("id", "authority"), "id", "full"
    )
    return graph.named(scores).fillna(0.0)
