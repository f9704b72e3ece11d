"""Link statistics computed from a page table (page) and a link table (src, dst, added_at)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.operators.graph import filter_links_between_pages
from linkloom.plans.lineage import SizedFrame, checkpoint, materialize_with_size
from linkloom.plans.skew import lookup_join, lookup_ends


def clean_edges(pages: SizedFrame, links: DataFrame) -> DataFrame:
    """Deduplicate links between existing pages into (src, dst, copies, first_added) rows."""
    return (
        filter_links_between_pages(links, pages)
        .groupBy("src", "dst")
        .agg(F.count("*").alias("copies"), F.min("added_at").alias("first_added"))
    )


def find_red_links(pages: SizedFrame, links: DataFrame) -> DataFrame:
    """Return the links whose `dst` names a page that does not exist."""
    return lookup_join(
        links.filter("dst != ''"), pages.project("page AS dst"), "dst", "left_anti"
    )


def compute_page_degrees(pages: SizedFrame, links: DataFrame) -> DataFrame:
    """Return (page, in_degree, out_degree, red_links, role) for every page."""
    non_null_links = links.select("src", "dst").dropna()
    valid_source_links = lookup_join(
        non_null_links, pages.project("page AS src"), "src", "left_semi"
    )
    flagged_links = lookup_join(
        valid_source_links,
        pages.project("page AS dst", "1 AS edge"),
        "dst",
        "left",
        keys_like=non_null_links,
    )
    degrees = (
        flagged_links.selectExpr(
            "stack(2, src, 0, edge, int(edge IS NULL AND dst != ''), if(edge = 1, dst, NULL), 1, 0, 0) "
            "AS (page, in_degree, out_degree, red_links)"
        )
        .filter("page IS NOT NULL")
        .groupBy("page")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("in_degree", "out_degree", "red_links")
            )
        )
    )
    role = F.expr("""CASE WHEN in_degree = 0 AND out_degree = 0 THEN 'isolated'
                WHEN in_degree = 0 THEN 'orphan'
                WHEN out_degree = 0 THEN 'dangling'
                ELSE 'linked' END""")
    return pages.frame.join(degrees, "page", "left").fillna(0).withColumn("role", role)


def compute_degree_distribution(pages: SizedFrame, links: DataFrame) -> DataFrame:
    """Return the degree histogram as (direction, degree, pages, tail_share).

    `tail_share` is the fraction of pages with at least that degree.
    """
    histogram = (
        compute_page_degrees(pages, links)
        .selectExpr(
            "stack(2, 'in', in_degree, 'out', out_degree) AS (direction, degree)"
        )
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("pages"))
    )
    # A graph with E edges has at most sqrt(2E) + 1 distinct degrees, which bounds the window partition size.
    cumulative_pages = F.sum("pages").over(
        Window.partitionBy("direction").orderBy(F.desc("degree"))
    )
    return histogram.withColumn("tail_share", cumulative_pages / max(pages.rows, 1))


def find_wanted_pages(
    pages: SizedFrame, links: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return missing pages linked from existing pages, with the count and total stored rank of the linking pages."""
    red_link_counts = checkpoint(
        find_red_links(pages, links)
        .groupBy("src", "dst")
        .agg(F.count("*").alias("links"), F.min("added_at").alias("added"))
    )
    source_ranks = materialize_with_size(
        pages.frame.join(scores, "page", "left").fillna(0.0)
    ).project("page AS src", "old_rank AS rank")
    return (
        lookup_join(red_link_counts, source_ranks, "src")
        .groupBy(F.col("dst").alias("target"))
        .agg(
            F.sum("links").alias("links"),
            F.count("*").alias("linking_pages"),
            F.sum("rank").alias("linking_rank"),
            F.min("added").alias("first_added"),
        )
    )


def find_mutual_links(pages: SizedFrame, links: DataFrame) -> DataFrame:
    """Return (page_a, page_b, a_to_b, b_to_a) for pages that link to each other.

    A single aggregation finds the mutual pairs first, so only that small subset is joined to `pages`.
    """
    mutual_pairs = checkpoint(
        links.filter("src != dst")
        .groupBy(
            F.least("src", "dst").alias("page_a"),
            F.greatest("src", "dst").alias("page_b"),
        )
        .agg(
            F.expr("count_if(src < dst) AS a_to_b"),
            F.expr("count_if(src > dst) AS b_to_a"),
        )
        .filter("a_to_b > 0 AND b_to_a > 0")
    )
    return lookup_ends(
        mutual_pairs, pages, "page", "left_semi", ends=("page_a", "page_b")
    ).select(mutual_pairs.columns)
