"""Find pairs of pages with similar outlink sets using prefix filtering (Xiao et al., 2008)."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.operators.graph import Graph
from linkloom.plans.lineage import SizedFrame, checkpoint, materialize_with_size
from linkloom.plans.skew import lookup_join, tiled_join

# Targets with equal in-degree are hashed into this many buckets and ordered by bucket, not individually.
_TIE_CLASSES = 32


def find_similar_link_sets(
    graph: Graph, threshold: Fraction = Fraction(4, 5), min_links: int = 5
) -> DataFrame:
    """Return (page_a, page_b, shared, jaccard) for all pairs whose link sets have Jaccard similarity >= `threshold`.

    Identical sets are deduplicated to one representative page for comparison, then expanded in the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    edges = graph.simple().frame
    fingerprint = {
        "size": "count(*)",
        "low": "bit_xor(xxhash64(0, dst))",
        "high": "bit_xor(xxhash64(1, dst))",
    }
    link_sets = edges.groupBy("src").agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in fingerprint.items())
    )
    pages = checkpoint(
        link_sets.filter(f"size >= {min_links}").join(
            graph.vertices.frame, F.expr("src = id")
        )
    )
    groups = materialize_with_size(
        pages.groupBy(*fingerprint).agg(
            F.min("src").alias("first"), F.count("*").alias("copies")
        )
    )
    members = checkpoint(
        lookup_join(pages, groups, list(fingerprint)).select("first", "page")
    )

    distinct_sets = materialize_with_size(
        lookup_join(edges, groups.project("first AS src"), "src", "left_semi")
    )
    exact_matches = groups.frame.filter("copies > 1").selectExpr(
        "first", "first", "size", "1D"
    )
    similar_pairs = checkpoint(
        _jaccard_self_join(distinct_sets, threshold).union(exact_matches)
    )

    left_expanded = checkpoint(tiled_join(similar_pairs, members.toDF("a", "one"), "a"))
    return (
        tiled_join(left_expanded, members.toDF("b", "other"), "b")
        .filter("a != b OR one < other")
        .selectExpr(
            "least(one, other) AS page_a",
            "greatest(one, other) AS page_b",
            "shared",
            "jaccard",
        )
    )


def _jaccard_self_join(edges: SizedFrame, threshold: Fraction) -> DataFrame:
    """Return (a, b, shared, jaccard) for each pair of similar sources.

    With targets sorted by ascending in-degree, the prefixes of two similar sets must overlap. Only prefixes
    are joined, so a hub that most pages link to generates no candidates. There are no false negatives, and
    every candidate is verified against the full sets.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    prefixes = checkpoint(_select_prefix_targets(edges.frame, threshold))

    # The smaller set of a pair shares at least 2t/(1+t) of its links, so it can use an even shorter prefix.
    short_prefixes = prefixes.filter(
        f"rest * {denominator + numerator} >= size * {2 * numerator}"
    ).toDF("dst", "a", "a_size", "a_rest")
    candidates = checkpoint(
        tiled_join(short_prefixes, prefixes.toDF("dst", "b", "b_size", "b_rest"), "dst")
        .filter("a_size < b_size OR (a_size = b_size AND a < b)")
        .filter(
            f"least(a_rest, b_rest) * {denominator + numerator} >= (a_size + b_size) * {numerator}"
        )
        .selectExpr("a", "b", "a_size + b_size AS sizes")
        .distinct()
    )
    candidate_links = tiled_join(
        candidates, edges.frame.selectExpr("src AS a", "dst"), "a"
    )
    return (
        lookup_join(
            candidate_links, edges.project("src AS b", "dst"), ["b", "dst"], "left_semi"
        )
        .groupBy("a", "b", "sizes")
        .agg(F.count("*").alias("shared"))
        .filter(f"shared * {denominator} >= (sizes - shared) * {numerator}")
        .selectExpr("a", "b", "shared", "shared / (sizes - shared) AS jaccard")
    )


def _select_prefix_targets(edges: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (dst, src, size, rest) for each target that could be the rarest one shared with a similar source.

    `size` is the source's out-degree, and `rest` counts its targets that are no rarer than this one. The
    window runs over buckets of targets with equal in-degree, so it has few rows even for a huge link list.
    """
    in_degrees = materialize_with_size(
        edges.groupBy("dst").agg(F.count("*").alias("linkers"))
    )
    bucketed_edges = checkpoint(
        lookup_join(edges, in_degrees, "dst").withColumn(
            "tie", F.pmod(F.xxhash64("dst"), _TIE_CLASSES)
        )
    )
    source_window = Window.partitionBy("src")
    prefix_buckets = materialize_with_size(
        bucketed_edges.groupBy("src", "linkers", "tie")
        .count()
        .withColumn("size", F.sum("count").over(source_window))
        .withColumn(
            "rest", F.sum("count").over(source_window.orderBy(F.desc("linkers"), "tie"))
        )
        .filter(
            f"linkers > 1 AND rest * {threshold.denominator} >= size * {threshold.numerator}"
        )
    )
    return lookup_join(
        bucketed_edges, prefix_buckets, ["src", "linkers", "tie"]
    ).select("dst", "src", "size", "rest")
