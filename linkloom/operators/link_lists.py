"""Parse link lists and rank states from text lines, and convert between link lists and edges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions import lines
from linkloom.operators.graph import distinct_pages
from linkloom.plans.lineage import materialize_with_size, write_through
from linkloom.plans.ordering import SortedLists, concat_sorted
from linkloom.plans.skew import lookup_join, repeat_rows, top_n_per_group

PageExtractor = Callable[[str], Column]


def parse_link_lists(lines_df: DataFrame) -> DataFrame:
    """Parse each valid list line into (page, links array), without deduplicating pages."""
    return _filter_valid_lines(lines_df, lines.list_page).select(
        "page", lines.links("line_text").alias("links")
    )


def deduplicate_link_lists(lines_df: DataFrame) -> DataFrame:
    """Return one (page, links array) row per page, keeping its lexicographically greatest list line."""
    return _max_line_per_page(lines_df, lines.list_page).select(
        "page", lines.links("line_text").alias("links")
    )


def parse_state_lines(
    lines_df: DataFrame, with_links: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Parse state lines in one pass, returning (page, rank, links array, rank_text) rows and the malformed lines.

    Each page keeps its lexicographically greatest line. If `with_links` is false, lines are truncated after
    the first tab before the shuffle, which does not affect the selected rank.
    """
    page, line = F.col("page"), F.col("line_text")
    retained_text = (
        line
        if with_links
        else F.concat(F.substring_index(line, lines.TAB, 1), F.lit(lines.TAB))
    )
    deduplicated = write_through(
        lines_df.withColumn("page", lines.parse_state_page(line))
        .groupBy(page, F.when(page.isNull(), line).alias("malformed"))
        .agg(
            F.max(F.when(page.isNotNull(), retained_text)).alias("line_text"),
            F.count("*").alias("copies"),
        )
    )
    fields = (
        lines.parse_state_rank(line),
        lines.links(line),
        lines.extract_state_rank_text(line),
    )
    state = (
        deduplicated.filter(page.isNotNull())
        .select(page, *fields)
        .toDF("page", "rank", "links", "rank_text")
    )
    malformed = repeat_rows(deduplicated.filter(page.isNull()), "copies", "copy")
    return state, malformed.selectExpr("malformed AS line_text")


def find_malformed_lines(lines_df: DataFrame, extract_page: PageExtractor) -> DataFrame:
    """Return the rows for which `extract_page` cannot parse a page from `line_text`."""
    return lines_df.filter(extract_page("line_text").isNull())


def count_listed_pages(
    lines_df: DataFrame, extract_page: PageExtractor = lines.list_page
) -> DataFrame:
    """Return a single row with the number of distinct pages (`n`) and valid lines (`list_lines`)."""
    pages = lines_df.select(extract_page("line_text").alias("page"))
    return pages.agg(
        F.count_distinct("page").alias("n"), F.count("page").alias("list_lines")
    )


def _filter_valid_lines(lines_df: DataFrame, extract_page: PageExtractor) -> DataFrame:
    return lines_df.withColumn("page", extract_page("line_text")).filter(
        "page IS NOT NULL"
    )


def _max_line_per_page(lines_df: DataFrame, extract_page: PageExtractor) -> DataFrame:
    # A truncated duplicate is a prefix of the complete line, so max() selects the complete one.
    return (
        _filter_valid_lines(lines_df, extract_page)
        .groupBy("page")
        .agg(F.max("line_text").alias("line_text"))
    )


def build_outlink_lists(pages: DataFrame, edges: DataFrame) -> SortedLists:
    """Build a sorted, tab-separated list of out-link targets for every page."""
    return build_sorted_lists(
        pages.selectExpr("page AS owner"),
        edges.selectExpr("src AS owner", "dst AS item"),
    )


def build_inlink_lists(
    pages: DataFrame, edges: DataFrame, run_items: int | None = None
) -> SortedLists:
    """Build a sorted, tab-separated list of in-link sources for every page."""
    pairs = edges.selectExpr("dst AS owner", "src AS item")
    return build_sorted_lists(
        pages.selectExpr("page AS owner"), pairs, run_items=run_items
    )


def build_sorted_lists(
    owners: DataFrame,
    pairs: DataFrame,
    separator: str = lines.TAB,
    run_items: int | None = None,
) -> SortedLists:
    """Build a sorted item list for each of the `owners` from (owner, item) `pairs`, preserving duplicates."""
    item_counts = materialize_with_size(
        pairs.groupBy("owner", "item").agg(F.count("*").alias("copies"))
    )
    return concat_sorted(item_counts, owners, separator, run_items)


def transpose(inlinks: DataFrame) -> SortedLists:
    """Convert (page, links array) in-link lists to out-link lists for every name in either column."""
    page_names = inlinks.selectExpr("explode(array_append(links, page)) AS page")
    return build_outlink_lists(
        distinct_pages(page_names),
        inlinks.selectExpr("explode(links) AS src", "page AS dst"),
    )


def compute_edge_shares(outlinks: DataFrame) -> DataFrame:
    """Return (src, dst, copies, share) per distinct link, where `share` is its fraction of the source's rank."""
    return (
        outlinks.selectExpr("page AS src", "links", "size(links) AS listed")
        .selectExpr("src", "listed", "explode(links) AS dst")
        .groupBy("src", "dst")
        .agg(F.expr("count(*) AS copies"), F.expr("count(*) / max(listed) AS share"))
    )


def validate_state_lines(lines_df: DataFrame) -> DataFrame:
    """Validate each (line_id, line_text) row of a saved rank state.

    Adds `status` (ok, superseded or malformed), `page`, `rank`, `out_degree`, and `unknown_links`, the
    number of links whose target has no valid line.
    """
    parsed = lines_df.withColumn("page", lines.parse_state_page("line_text"))
    valid_lines = parsed.filter("page IS NOT NULL")
    deduplicated = top_n_per_group(
        valid_lines, ["page"], [F.desc("line_text"), "line_id"], 1
    )
    selected_line_ids = materialize_with_size(
        deduplicated.selectExpr("page", "line_id AS winner")
    )
    links = valid_lines.select(
        "line_id", F.explode(lines.links("line_text")).alias("page")
    )
    unknown_link_counts = (
        lookup_join(links, selected_line_ids, "page", "left_anti")
        .groupBy("line_id")
        .count()
    )
    has_page = F.col("page").isNotNull()
    status = (
        F.when(~has_page, "malformed")
        .when(F.expr("line_id = winner"), "ok")
        .otherwise("superseded")
    )
    return (
        lookup_join(parsed, selected_line_ids, "page", "left")
        .join(unknown_link_counts, "line_id", "left")
        .select(
            "line_id",
            "line_text",
            status.alias("status"),
            "page",
            lines.parse_state_rank("line_text").alias("rank"),
            F.when(has_page, F.size(lines.links("line_text")))
            .cast("bigint")
            .alias("out_degree"),
            F.when(has_page, F.coalesce("count", F.lit(0))).alias("unknown_links"),
        )
    )
