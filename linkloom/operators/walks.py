"""Estimate the settled ranks by counting the visits of random walks (Avrachenkov et al., 2007)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.chance import uniform_sql
from linkloom.operators.graph import Graph
from linkloom.operators.ranking import DAMPING, teleport_probability
from linkloom.plans.lineage import (
    SizedFrame,
    checkpoint,
    materialize_with_size,
    checkpoint_with_metrics,
)
from linkloom.plans.loops import Adjacency, adjacency_of, union_all
from linkloom.plans.ordering import number_rows
from linkloom.plans.settings import get_slice_rows
from linkloom.plans.skew import lookup_join, repeat_rows

# A job carries ended walks to its last step. So the first jobs, which have the most walks, are the shortest.
_FIRST_JOB_STEPS = 3
_MAX_JOB_STEPS = 24

# So many slices of single walks fit one task, even if all of them take the same link.
_INDIVIDUAL_WALK_SLICES = 10


def rank_by_random_walks(
    graph: Graph, walks_per_page: int = 30, damping: float = DAMPING
) -> DataFrame:
    """(page, visits, rank) from independent walks that start at every page and go on with the chance `damping`.

    Walks are never cut short. While there are very many, those that take the same link in the same step
    travel as one counted row, so a step shuffles at most one row per link however many crowd onto a
    hub. The rest travel one by one and carry their trail, so that a job takes many steps and stores once.
    """
    graph.require_ordered_ids()
    exits, onward = _index_links(graph)
    few_walks = _INDIVIDUAL_WALK_SLICES * get_slice_rows(onward.frame.sparkSession)
    sizes = [
        F.expr(f"coalesce({total}(if(choices > 0, walks, 0)), 0) AS {total}")
        for total in ("sum", "max")
    ]

    arrivals = [
        graph.vertices.frame.selectExpr("id AS dst", f"{walks_per_page}L AS walks")
    ]
    crowds = exits.frame.selectExpr("*", f"{walks_per_page}L AS walks", "0 AS step")
    going = {"sum": walks_per_page * exits.rows, "max": walks_per_page}
    # Each link number has one row, so there are no hubs to look for.
    with adjacency_of(onward, graph.page_count, split_hubs=False) as adjacency:
        while True:
            walks = repeat_rows(
                crowds.filter("choices > 0"), "walks", "walk", at_most=going["max"]
            )
            walks = walks.selectExpr(
                "xxhash64(id, step, walk) AS seed", "step", "first_link", "choices"
            )
            if going["sum"] <= few_walks:
                break
            crowds, going = checkpoint_with_metrics(
                _advance_grouped_walks(adjacency, walks, damping), *sizes
            )
            arrivals.append(crowds.select("dst", "walks"))
        arrivals += _finish_individual_walks(adjacency, walks, damping)

    visits = (
        union_all(arrivals)
        .groupBy(F.col("dst").alias("id"))
        .agg(F.sum("walks").alias("visits"))
    )
    per_visit = teleport_probability(damping) / (
        walks_per_page * max(graph.page_count, 1)
    )
    return graph.named(visits).withColumn("rank", F.col("visits") * per_visit)


def _index_links(graph: Graph) -> tuple[SizedFrame, SizedFrame]:
    """Each page's `choices` of link numbers from `first_link` on, and for each number its target with the same."""
    # Copies of a link are alike, so their order is free. Telling them apart lets tasks share a much-repeated one.
    links = checkpoint(
        graph.links.selectExpr("src", "dst", "monotonically_increasing_id() AS link")
    )
    numbered = number_rows(links, ["src", "dst", "link"], "link")
    by_page = numbered.frame.groupBy(F.col("src").alias("id"))
    exits = materialize_with_size(
        by_page.agg(F.expr("min(link) AS first_link"), F.expr("count(*) AS choices"))
    )
    onward = lookup_join(
        numbered.frame,
        exits.project("id AS dst", "first_link", "choices"),
        "dst",
        "left",
    )
    return exits, SizedFrame.of_numbers(
        onward.selectExpr("link AS src", "dst", "first_link", "choices"), numbered.rows
    )


def _next_link_sql(damping: float) -> str:
    """SQL for the number of the link that a walk takes next; null if it ends."""
    goes_on = f"{uniform_sql('seed', '0')} < {damping!r}D"
    return f"if({goes_on}, first_link + pmod(xxhash64(seed, 1), choices), NULL)"


def _advance_grouped_walks(
    adjacency: Adjacency, walks: DataFrame, damping: float
) -> DataFrame:
    taken = walks.selectExpr(f"{_next_link_sql(damping)} AS id", "step").filter(
        "id IS NOT NULL"
    )
    return adjacency.send(
        taken.groupBy("id").agg(
            F.expr("count(*) AS walks"), F.expr("max(step) + 1 AS step")
        )
    )


def _finish_individual_walks(
    adjacency: Adjacency, walks: DataFrame, damping: float
) -> list[DataFrame]:
    """Tables of (dst, walks) with all further visits of the `walks`."""
    # A walk that has ended takes a negative link number, which matches nothing and crowds no task.
    draw = (
        f"coalesce({_next_link_sql(damping)}, ~shiftrightunsigned(seed, 1)) AS id",
        "xxhash64(seed, 2) AS seed",
    )
    longer_trail = "if(dst IS NULL, trail, concat(trail, array(dst))) AS trail"
    walks = walks.selectExpr(*draw)
    visits = []
    steps = _FIRST_JOB_STEPS
    while True:
        walks = walks.filter("id >= 0").selectExpr(
            "id", "seed", "CAST(array() AS array<bigint>) AS trail"
        )
        for _ in range(steps):
            walks = (
                walks.hint("shuffle_hash")
                .join(adjacency.edges, "id", "left")
                .selectExpr(*draw, longer_trail)
            )
        walks, seen = checkpoint_with_metrics(
            walks, F.expr("count_if(id >= 0) AS going")
        )
        visits.append(walks.selectExpr("explode(trail) AS dst", "1L AS walks"))
        if not seen["going"]:
            return visits
        steps = min(2 * steps, _MAX_JOB_STEPS)
