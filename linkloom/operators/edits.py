"""Process page edits (saves and deletes) and compute their effect on a dump's links and ranks.

Edits to a page are applied by `edited_at`, then `edit_id`, regardless of arrival order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions import markup
from linkloom.functions.lines import TAB
from linkloom.functions.names import normalize_title
from linkloom.operators.extraction import explode_links, extract_link_targets
from linkloom.operators.graph import Graph, distinct_pages
from linkloom.operators.ranking import Lane, rank_lanes
from linkloom.plans.lineage import SizedFrame, checkpoint, materialize_with_size
from linkloom.plans.ordering import (
    PARTITION_COL,
    forward_fill_across_partitions,
    concat_sorted,
    with_lag,
)
from linkloom.plans.skew import lookup_join, top_n_per_group

EDIT_ORDER = ("edited_at", "edit_id")
BURST_GAP = timedelta(minutes=30)


def parse_edits(edits: DataFrame) -> DataFrame:
    """Parse title, edit_kind and body into `page`, `deleted` and sorted distinct `targets` (none if deleted)."""
    is_deleted = F.col("edit_kind") == "delete"
    targets = F.sort_array(markup.distinct_targets(F.when(~is_deleted, F.col("body"))))
    return (
        edits.filter("title != ''")
        .withColumns(
            {
                "page": normalize_title("title"),
                "deleted": is_deleted,
                "targets": targets,
            }
        )
        .drop("title", "edit_kind", "body")
    )


def get_untitled_edits(edits: DataFrame) -> DataFrame:
    """Return edits with a null or empty title, deduplicated by `edit_id`."""
    return edits.filter("title IS NULL OR title = ''").dropDuplicates(["edit_id"])


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each page."""
    return top_n_per_group(
        edits, ["page"], [F.desc(name) for name in EDIT_ORDER], 1
    ).drop("position")


def collect_page_targets(records: DataFrame) -> DataFrame:
    """Return (page, targets) with each page's sorted distinct link targets across all its dump records."""
    parsed = extract_link_targets(records)
    entries = materialize_with_size(
        explode_links(parsed)
        .distinct()
        .selectExpr("src AS owner", "dst AS item", "1L AS copies")
    )
    target_lists = concat_sorted(
        entries, distinct_pages(parsed).toDF("owner"), TAB
    ).whole()
    return target_lists.select(
        F.col("owner").alias("page"),
        F.array_remove(F.split("text", TAB), "").alias("targets"),
    )


def _build_before_after_snapshots(
    records: DataFrame, edits: DataFrame
) -> tuple[SizedFrame, DataFrame]:
    """Return a dump's pages and links, flagged by their presence before and after the edits.

    Pages are (page, before, after). Links are (src, dst, before, after), where the flags indicate whether the
    source links to the target, plus `dst_before` and `dst_after`, which indicate whether the target exists.
    """
    latest_edits = materialize_with_size(
        get_latest_edits(parse_edits(edits)).select("page", "deleted", "targets")
    )
    baseline = lookup_join(
        extract_link_targets(records),
        latest_edits.project("page", "true AS edited"),
        "page",
        "left",
    )
    versions = checkpoint(
        baseline.selectExpr(
            "page", "targets", "true AS before", "edited IS NULL AS after"
        ).union(
            latest_edits.frame.filter("NOT deleted").selectExpr(
                "page", "targets", "false", "true"
            )
        )
    )
    pages = materialize_with_size(
        versions.groupBy("page").agg(
            F.expr("any(before) AS before"), F.expr("any(after) AS after")
        )
    )
    target_pages = pages.project(
        "page AS dst", "before AS dst_before", "after AS dst_after"
    )
    return pages, lookup_join(
        explode_links(versions, "before", "after"), target_pages, "dst"
    )


def graph_diff(records: DataFrame, edits: DataFrame) -> DataFrame:
    """Return (src, dst, change, cause) for edges added or removed by the edits.

    `cause` is 'target' if only the existence of `dst` changed, and 'source' otherwise.
    """
    _, links = _build_before_after_snapshots(records, edits)
    # A link row present in both snapshots comes from an unedited page, so only its target can cause a change.
    return (
        links.filter("NOT (before AND after AND dst_before AND dst_after)")
        .groupBy("src", "dst", "dst_before", "dst_after")
        .agg(F.expr("any(before) AS before"), F.expr("any(after) AS after"))
        .filter("(before AND dst_before) != (after AND dst_after)")
        .selectExpr(
            "src",
            "dst",
            "if(after AND dst_after, 'added', 'removed') AS change",
            "if(before AND after, 'target', 'source') AS cause",
        )
    )


def rank_before_and_after_edits(records: DataFrame, edits: DataFrame) -> DataFrame:
    """Rank both snapshots in one run and return (page, rank_before, rank_after).

    A rank is null if the page does not exist in that snapshot.
    """
    pages, links = _build_before_after_snapshots(records, edits)
    snapshots = ("before", "after")
    page_counts = pages.frame.selectExpr(
        *(f"count_if({snapshot}) AS {snapshot}" for snapshot in snapshots)
    ).first()
    flagged_links = links.selectExpr(
        "src",
        "dst",
        *(f"{snapshot} AND dst_{snapshot} AS {snapshot}" for snapshot in snapshots),
    )
    graph = Graph.build(pages.frame, checkpoint(flagged_links), ordered=False)
    edges = graph.weighted(
        **{f"links_{snapshot}": F.count_if(snapshot) for snapshot in snapshots}
    )
    lanes = {
        f"rank_{snapshot}": Lane.uniform(
            page_counts[snapshot], weight=f"links_{snapshot}", only=F.col(snapshot)
        )
        for snapshot in snapshots
    }
    ranks = rank_lanes(graph, lanes, edges=edges, attributes=pages.frame)
    return ranks.selectExpr(
        "page",
        *(
            f"if({snapshot}, rank_{snapshot}, NULL) AS rank_{snapshot}"
            for snapshot in snapshots
        ),
    )


def compute_link_changes(edits: DataFrame, baseline_links: DataFrame) -> DataFrame:
    """Return (page, edit_id, edited_at, target, change) for each target that an edit 'added' or 'removed'.

    `edits` must be deduplicated and have titles. `baseline_links` holds the distinct (page, target) rows from
    before the edits. Each edit is diffed against the previous one within a single row. A page's baseline
    can come from any number of records, so its first edit is diffed with one row per link instead.
    """
    edit_cols = ["page", "edit_id", "edited_at"]
    with_previous = with_lag(edits, "page", EDIT_ORDER, "targets", "previous")
    diff_sql = "'added', array_except(targets, previous), 'removed', array_except(previous, targets)"
    later_changes = with_previous.selectExpr(
        *edit_cols, f"stack(2, {diff_sql}) AS (change, changed)"
    ).selectExpr(*edit_cols, "explode(changed) AS target", "change")

    first_edits = with_previous.filter("previous IS NULL")
    previous_links = lookup_join(
        baseline_links, materialize_with_size(first_edits.select(*edit_cols)), "page"
    )
    first_changes = (
        previous_links.selectExpr(*edit_cols, "target", "'removed' AS change")
        .union(first_edits.selectExpr(*edit_cols, "explode(targets)", "'added'"))
        .groupBy(*edit_cols, "target")
        .agg(F.expr("if(count(*) = 1, max(change), NULL) AS change"))
        .filter("change IS NOT NULL")
    )
    return first_changes.union(later_changes)


def sessionize_edits(edits: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Sessionize each page's edits into bursts, starting a new one after inactivity longer than `gap`.

    `edits` must be deduplicated and have titles.
    """
    with_previous = with_lag(edits, "page", EDIT_ORDER, "edited_at", "previous")
    is_burst_start = F.col("previous").isNull() | (
        F.unix_micros("edited_at") - F.unix_micros("previous") > microseconds(gap)
    )
    partition_window = Window.partitionBy(PARTITION_COL, "page").orderBy(*EDIT_ORDER)
    with_burst_start = checkpoint(
        with_previous.withColumn(
            "burst_start",
            F.max(F.when(is_burst_start, F.col("edited_at"))).over(partition_window),
        )
    )
    return (
        forward_fill_across_partitions(
            with_burst_start, "page", F.max("burst_start"), "burst_start"
        )
        .groupBy("page", "burst_start")
        .agg(
            F.max("edited_at").alias("burst_end"),
            F.count("*").alias("edits"),
            F.count_distinct("editor").alias("editors"),
            F.max(F.struct(*EDIT_ORDER)).edit_id.alias("last_edit_id"),
        )
    )


def microseconds(span: timedelta) -> int:
    """Convert a duration to microseconds so comparisons do not depend on the session time zone."""
    return span // timedelta(microseconds=1)
