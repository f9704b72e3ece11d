"""Ranking, distribution and contribution reports on stored scores (page, old_rank)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.functions.names import extract_namespace
from linkloom.operators.graph import filter_links_between_pages
from linkloom.plans.lineage import SizedFrame, checkpoint, materialize_with_size
from linkloom.plans.ordering import number_rows, compute_running_totals
from linkloom.plans.skew import lookup_join, top_n_per_group


def with_rank_positions(scores: DataFrame) -> DataFrame:
    """Add each page's `position` and cumulative rank share (`running_share`). Rows are materialized in position order."""
    ranked, totals = compute_running_totals(
        scores,
        [F.desc("old_rank"), "page"],
        position=F.lit(1),
        running=F.col("old_rank"),
    )
    running_share = (F.col("running") / (totals["running"] or 1)).alias("running_share")
    return ranked.select("page", "old_rank", "position", running_share)


def with_tied_positions(ranked: DataFrame) -> DataFrame:
    """Add `tied_position`, the minimum position among equal scores, to the output of `with_rank_positions`."""
    tied_positions = materialize_with_size(
        ranked.groupBy("old_rank").agg(F.min("position").alias("tied_position"))
    )
    return lookup_join(ranked, tied_positions, "old_rank").select(
        "page", "old_rank", "position", "tied_position", "running_share"
    )


def compute_position_changes(
    scores: DataFrame, ranks: DataFrame, tie_tolerance: float = 1e-9
) -> DataFrame:
    """Return the position change (`moved`) of each page that has both a stored score and a new `rank`.

    `mover_no` numbers the pages by descending absolute change. A page's position is 1 plus the number of
    pages whose score exceeds its own by more than the relative `tie_tolerance`.
    """
    joined = checkpoint(scores.join(ranks, "page"))
    # Emit each value twice: once to be counted, and once raised by the tolerance to probe the count of higher values.
    entries = joined.selectExpr(
        "page", "stack(2, true, old_rank, false, rank) AS (is_old, value)"
    ).selectExpr(
        "page",
        "is_old",
        f"stack(2, value, 1L, value * {1 + tie_tolerance!r}D, 0L) AS (value, counted)",
    )
    sort_keys = ["is_old", F.desc("value"), "counted", "page"]
    running_counts, totals = compute_running_totals(
        entries, sort_keys, ahead=F.col("counted")
    )
    positions = (
        running_counts.filter("counted = 0")
        .groupBy("page")
        .agg(
            F.expr(
                f"max(if(is_old, ahead, NULL)) - {totals['ahead'] // 2} + 1 AS old_position"
            ),
            F.expr("max(if(is_old, NULL, ahead)) + 1 AS new_position"),
        )
    )
    position_changes = joined.join(positions, "page").withColumn(
        "moved", F.expr("old_position - new_position")
    )
    numbered = number_rows(
        position_changes, [F.abs("moved").desc(), "page"], "mover_no"
    ).frame
    return numbered.withColumn("mover_no", F.col("mover_no") + 1)


def top_pages_per_namespace(
    pages: SizedFrame, scores: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` existing pages by score in each namespace, with their share of its total rank."""
    existing_scores = scores.join(pages.for_join(), "page", "left_semi").withColumn(
        "namespace", extract_namespace("page")
    )
    totals = existing_scores.groupBy("namespace").agg(F.sum("old_rank").alias("total"))
    top_pages = top_n_per_group(
        existing_scores, ["namespace"], [F.desc("old_rank"), "page"], top_n
    )
    return top_pages.join(totals, "namespace").selectExpr(
        "namespace", "position", "page", "old_rank", "old_rank / total AS share"
    )


def compute_rank_concentration(scores: DataFrame) -> DataFrame:
    """Return a single row with the Gini coefficient of the scores and the rank shares of the top 1% and 10% of pages."""
    numbered = number_rows(scores, [F.desc("old_rank"), "page"], "above")
    page_count = numbered.rows
    return numbered.frame.selectExpr(
        "count(*) AS pages",
        "sum(old_rank) AS total_rank",
        f"sum(({page_count} - 1 - 2 * above) * old_rank) / (count(*) * sum(old_rank)) AS gini",
        f"sum(if(above * 100 < {page_count}, old_rank, 0)) / sum(old_rank) AS top_percent_share",
        f"sum(if(above * 10 < {page_count}, old_rank, 0)) / sum(old_rank) AS top_decile_share",
    )


def compute_indegree_correlation(
    pages: SizedFrame, links: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return a single row with the Pearson and Spearman correlations between page score and in-degree."""
    valid_source_links = lookup_join(
        links.select("src", "dst"), pages.project("page AS src"), "src", "left_semi"
    )
    in_degrees = valid_source_links.groupBy(F.col("dst").alias("page")).agg(
        F.count("*").alias("in_degree")
    )
    existing_scores = scores.join(pages.for_join(), "page", "left_semi")
    observations = checkpoint(
        existing_scores.join(in_degrees, "page", "left")
        .fillna(0)
        .select("old_rank", "in_degree")
    )
    ranked = observations
    for column_name in observations.columns:
        ranked = lookup_join(
            ranked,
            _compute_fractional_ranks(observations, column_name),
            column_name,
            keys_like=observations,
        )

    def build_correlation_expr(x: str, y: str) -> str:
        has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
        return f"if({has_variance}, try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"

    return ranked.selectExpr(
        "count(*) AS pages",
        f"{build_correlation_expr('old_rank', 'in_degree')} AS pearson",
        f"{build_correlation_expr('old_rank_place', 'in_degree_place')} AS spearman",
    )


def _compute_fractional_ranks(df: DataFrame, column_name: str) -> SizedFrame:
    """Return each distinct value of a column with its ascending rank, averaged over ties."""
    running_counts, _ = compute_running_totals(
        df.groupBy(column_name).count(), [column_name], last_place=F.col("count")
    )
    return materialize_with_size(
        running_counts.selectExpr(
            column_name, f"last_place - (count - 1) / 2 AS {column_name}_place"
        )
    )


def compute_contributions(
    pages: SizedFrame, links: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return (src, dst, contribution): the undamped rank that each scored source contributes to each target."""
    edge_counts = checkpoint(
        filter_links_between_pages(links.select("src", "dst"), pages)
        .groupBy("src", "dst")
        .count()
    )
    out_degrees = edge_counts.groupBy("src").agg(F.sum("count").alias("out_degree"))
    sources = materialize_with_size(
        out_degrees.join(scores.withColumnRenamed("page", "src"), "src")
    )
    return lookup_join(edge_counts, sources, "src").selectExpr(
        "src", "dst", "old_rank * (count / out_degree) AS contribution"
    )


def find_top_contributors(
    pages: SizedFrame, links: DataFrame, scores: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each page's `top_n` sources by contribution, with the total `received` from all sources."""
    contributions = compute_contributions(pages, links, scores).toDF(
        "source", "page", "contribution"
    )
    totals = contributions.groupBy("page").agg(F.sum("contribution").alias("received"))
    top_contributors = top_n_per_group(
        contributions, ["page"], [F.desc("contribution"), "source"], top_n
    )
    return top_contributors.join(totals, "page").select(
        "page", "position", "source", "contribution", "received"
    )


def compute_namespace_flow(
    pages: SizedFrame, links: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return the edge count and undamped rank flow for each (src_namespace, dst_namespace) pair."""
    edges = filter_links_between_pages(links.select("src", "dst"), pages)
    # Pre-aggregate so that each source has at most one row per namespace, regardless of its out-degree.
    outlink_counts = edges.groupBy(
        F.col("src").alias("page"), extract_namespace("dst").alias("dst_namespace")
    ).count()
    return (
        outlink_counts.withColumn(
            "out_degree", F.sum("count").over(Window.partitionBy("page"))
        )
        .join(scores, "page", "left")
        .groupBy(extract_namespace("page").alias("src_namespace"), "dst_namespace")
        .agg(
            F.expr("sum(count) AS edges"),
            F.expr("sum(coalesce(old_rank, 0) * count / out_degree) AS flow"),
        )
    )
