"""Aggregate page ranks by category and resolve the category hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.names import is_category
from linkloom.operators.extraction import (
    build_edges,
    build_graph,
    explode_links,
    extract_page_name,
    extract_link_targets,
)
from linkloom.operators.ranking import rank_pages
from linkloom.plans.lineage import materialize_with_size
from linkloom.plans.loops import iterate_until_converged
from linkloom.plans.skew import lookup_join


def category_rank_totals(records: DataFrame) -> DataFrame:
    """Return (category, members, total_rank, top_rank), aggregated over the pages that link to each category.

    A category is included even if its own page does not exist.
    """
    parsed = extract_link_targets(records)
    ranks = materialize_with_size(
        rank_pages(build_graph(parsed)).withColumnRenamed("page", "src")
    )
    category_links = explode_links(parsed).filter(is_category("dst"))
    return (
        lookup_join(category_links.distinct(), ranks, "src", keys_like=category_links)
        .groupBy(F.col("dst").alias("category"))
        .agg(
            F.count("*").alias("members"),
            F.sum("rank").alias("total_rank"),
            F.max("rank").alias("top_rank"),
        )
    )


def category_ancestors(records: DataFrame) -> DataFrame:
    """Return (category, ancestor, depth): the transitive closure over category pages, with minimum depths.

    Each iteration extends only the pairs first found in the previous one, so the loop terminates on cycles.
    """
    edges = build_edges(
        extract_link_targets(records.filter(is_category(extract_page_name())))
    )
    parents = materialize_with_size(
        edges.filter("src != dst").distinct().toDF("ancestor", "parent")
    )

    def expand_ancestors(pairs: DataFrame) -> DataFrame:
        next_level = lookup_join(pairs.filter("fresh"), parents, "ancestor").filter(
            "parent != category"
        )
        return (
            pairs.withColumn("fresh", F.lit(False))
            .union(next_level.selectExpr("category", "parent", "depth + 1", "true"))
            .groupBy("category", "ancestor")
            .agg(F.min("depth").alias("depth"), F.every("fresh").alias("fresh"))
        )

    direct_parents = parents.frame.toDF("category", "ancestor").selectExpr(
        "*", "1 AS depth", "true AS fresh"
    )
    return iterate_until_converged(direct_parents, expand_ancestors, "fresh").drop(
        "fresh"
    )
