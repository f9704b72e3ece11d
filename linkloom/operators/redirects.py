"""Resolve redirect chains to their final targets and remove redirect pages from the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions import markup
from linkloom.operators.extraction import (
    explode_links,
    page_fields,
    extract_link_targets,
)
from linkloom.operators.graph import Graph
from linkloom.plans.lineage import (
    SizedFrame,
    checkpoint,
    materialize_with_size,
    write_through,
)
from linkloom.plans.skew import lookup_join, top_n_per_group


def resolve_redirects(records: DataFrame) -> DataFrame:
    """Return (page, status, final_target, hops) for each redirect. The status is resolved, broken or loop."""
    return _resolve_redirect_status(
        _get_redirect_targets(
            page_fields(records).withColumn(
                "next", markup.extract_redirect_target(F.col("body"))
            )
        )
    )


def find_links_via_redirects(records: DataFrame) -> DataFrame:
    """Return (record_id, src, dst, status, replacement, hops) for each link to a redirect.

    `replacement` and `hops` are null unless the redirect is resolved.
    """
    parsed = extract_link_targets(
        records, next=markup.extract_redirect_target(F.col("body"))
    )
    redirects = materialize_with_size(
        _resolve_redirect_status(_get_redirect_targets(parsed)).withColumnRenamed(
            "page", "dst"
        )
    )
    return lookup_join(explode_links(parsed, "record_id"), redirects, "dst").selectExpr(
        *("record_id", "src", "dst", "status"),
        "if(status = 'resolved', final_target, NULL) AS replacement",
        "if(status = 'resolved', hops, NULL) AS hops",
    )


def _resolve_redirect_status(pages: SizedFrame) -> DataFrame:
    final_targets = lookup_join(
        _follow_redirect_chains(pages).frame,
        pages.project("page AS next", "true AS found"),
        "next",
        "left",
    )
    return final_targets.selectExpr(
        "page",
        "CASE WHEN NOT ended THEN 'loop' WHEN found THEN 'resolved' ELSE 'broken' END AS status",
        "if(ended, next, NULL) AS final_target",
        "int(if(ended, hops, NULL)) AS hops",
    )


def build_redirect_resolved_graph(records: DataFrame) -> Graph:
    """Build the graph without redirect pages, rewriting each link to a redirect to point at its final target."""
    parsed = extract_link_targets(
        records, next=markup.extract_redirect_target(F.col("body"))
    )
    pages = _get_redirect_targets(parsed)
    links_with_targets = lookup_join(
        explode_links(parsed),
        _follow_redirect_chains(pages).project("page AS dst", "next"),
        "dst",
        "left",
    )
    # A cyclic chain stops at a redirect and a broken chain at a missing page. Neither is a vertex.
    links = checkpoint(
        links_with_targets.selectExpr("src", "coalesce(next, dst) AS dst")
    )
    return Graph.build(pages.frame.filter("next IS NULL"), links, ordered=False)


def _get_redirect_targets(parsed: DataFrame) -> SizedFrame:
    """Deduplicate pages by lowest record id and return (page, next), where `next` is the redirect target or null."""
    first_records = top_n_per_group(
        parsed.select("page", "record_id", "next"), ["page"], ["record_id"], 1
    )
    return materialize_with_size(first_records.select("page", "next"))


def _follow_redirect_chains(pages: SizedFrame) -> SizedFrame:
    """Return (page, next, hops, ended) for each redirect, using pointer doubling.

    A chain of length n takes log2(n) passes. While any acyclic chain is unresolved, each pass resolves at
    least one more redirect. If a pass makes no progress, all remaining redirects lead into cycles.
    """
    chains = materialize_with_size(
        pages.frame.filter("next IS NOT NULL").selectExpr(
            "page", "next", "1L AS hops", "false AS ended"
        )
    )
    unresolved_count = chains.rows
    while unresolved_count:
        successors = chains.project(
            "page AS next", "next AS beyond", "hops AS more_hops", "ended AS ends"
        )
        chains = materialize_with_size(
            lookup_join(chains.frame, successors, "next", "left").selectExpr(
                "page",
                "coalesce(beyond, next) AS next",
                "hops + coalesce(more_hops, 0) AS hops",
                "coalesce(ends, true) AS ended",
            ),
            cut=write_through,
        )
        previous_count = unresolved_count
        unresolved_count = chains.frame.filter("NOT ended").count()
        if unresolved_count == previous_count:
            break
    return chains
