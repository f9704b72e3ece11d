"""Find related pages by co-citation: how often two pages are linked from the same source.

The counts are the sparse product of the link matrix with its transpose. A list page with k links would add
k^2 pairs, so long lists are excluded from the product and handled by signature instead. A page's
signature is the set of list pages that link to it. Pages with the same signature get identical
contributions from those lists, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import Graph
from linkloom.plans.lineage import SizedFrame, checkpoint, materialize_with_size
from linkloom.plans.skew import lookup_join, lookup_ends, tiled_join, top_n_per_group


def find_cocited_pages(
    graph: Graph, top_n: int = 5, list_links: int = 256
) -> DataFrame:
    """Return (page, position, related, shared) for each page's `top_n` most co-cited pages.

    A pair must share at least two sources. Pages with more than `list_links` links are treated as lists;
    this threshold affects performance but not the result.
    """
    graph.require_ordered_ids()
    edges = graph.simple().frame
    eligible_targets = materialize_with_size(
        edges.groupBy("dst").count().filter("count > 1").select("dst")
    )
    edges = checkpoint(lookup_join(edges, eligible_targets, "dst", "left_semi"))
    out_degrees = edges.groupBy("src").agg(F.count("*").alias("size"))
    list_pages = materialize_with_size(out_degrees.filter(f"size > {list_links}"))
    signatures = materialize_with_size(
        lookup_join(edges, list_pages, "src")
        .groupBy(F.col("dst").alias("id"))
        .agg(F.expr("sort_array(collect_list(struct(size, src))).src AS lists"))
    )

    non_list_edges = checkpoint(lookup_join(edges, list_pages, "src", "left_anti"))
    cocitation_counts = checkpoint(
        tiled_join(
            non_list_edges.selectExpr("src", "dst AS a"),
            non_list_edges.selectExpr("src", "dst AS b"),
            "src",
        )
        .filter("a < b")
        .groupBy("a", "b")
        .count()
    )
    candidates = (
        lookup_ends(cocitation_counts, signatures, "id", "left", ends=("a", "b"))
        .selectExpr(
            "a",
            "b",
            "count + coalesce(array_size(array_intersect(a_lists, b_lists)), 0) AS shared",
        )
        .filter("shared > 1")
        .selectExpr("stack(2, a, b, b, a) AS (a, b)", "shared")
    )
    top_candidates = checkpoint(
        top_n_per_group(candidates, ["a"], [F.desc("shared"), "b"], top_n)
    )
    thresholds = top_candidates.filter(f"position = {top_n}").selectExpr(
        "a AS id", "shared AS floor"
    )
    pairs = top_candidates.drop("position").union(
        _list_only_candidates(signatures, thresholds, top_n)
    )
    pairs = pairs.groupBy("a", "b").agg(F.max("shared").alias("shared"))
    top_pairs = top_n_per_group(pairs, ["a"], [F.desc("shared"), "b"], top_n)
    return lookup_ends(
        checkpoint(top_pairs), graph.vertices, "id", ends=("a", "b")
    ).selectExpr("a_page AS page", "position", "b_page AS related", "shared")


def _list_only_candidates(
    signatures: SizedFrame, thresholds: DataFrame, top_n: int
) -> DataFrame:
    """Return (a, b, shared) candidates that could reach a page's top `top_n` on shared lists alone.

    The join matches signatures instead of pages, using each signature's lowest ids as representatives.
    A page that already has `top_n` candidates at or above its threshold (`floor`) can ignore lower counts,
    so it is probed only if it appears in at least that many lists. Prefix filtering then probes only its
    smallest lists, since any match that reaches the threshold must share one of them.
    """
    multi_list_pages = signatures.frame.filter("size(lists) > 1")
    # Keep one extra representative because a page may match itself.
    representatives = checkpoint(
        top_n_per_group(multi_list_pages, ["lists"], ["id"], top_n + 1)
        .groupBy("lists")
        .agg(F.collect_list("id").alias("firsts"))
    )
    probe_pages = checkpoint(
        multi_list_pages.join(thresholds, "id", "left")
        .fillna({"floor": 2})
        .filter("floor <= size(lists)")
    )
    # If enough other pages have the same signature, only matches that share all of its lists can qualify.
    probe_signatures = (
        probe_pages.groupBy("lists")
        .agg(F.min("floor").alias("floor"))
        .join(representatives, "lists")
        .selectExpr(
            "lists", f"int(if(size(firsts) > {top_n}, size(lists), floor)) AS floor"
        )
    )
    probes = checkpoint(
        probe_signatures.selectExpr(
            "*", "explode(slice(lists, 1, size(lists) - floor + 1)) AS src"
        )
    )
    # Skip each signature's largest list: it cannot be the smallest of two or more shared lists.
    inverted_index = representatives.selectExpr(
        "lists AS other_lists",
        "firsts",
        "explode(slice(lists, 1, size(lists) - 1)) AS src",
    )
    candidates = (
        tiled_join(probes, inverted_index, "src")
        .filter("size(other_lists) >= floor")
        .withColumn("common", F.array_intersect("lists", "other_lists"))
        .filter("size(common) >= floor AND get(common, 0) = src")
        .selectExpr("lists", "explode(firsts) AS b", "bigint(size(common)) AS shared")
    )
    top_candidates = materialize_with_size(
        top_n_per_group(candidates, ["lists"], [F.desc("shared"), "b"], top_n + 1)
    )
    return (
        lookup_join(probe_pages, top_candidates, "lists")
        .filter("id != b")
        .selectExpr("id AS a", "b", "shared")
    )
