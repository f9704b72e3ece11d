"""PageRank and related ranking queries over the `page_titles` and `page_links` tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.jobs.maintained_tables import ScoreTable
from linkloom.operators import rank_variants, ranking
from linkloom.operators.graph import Graph
from linkloom.plans.lineage import scratch_path
from linkloom.queries.inputs import load_wiki_graph
from linkloom.sources.tables import read_table


def _graph(spark: SparkSession, folder: str) -> Graph:
    return load_wiki_graph(spark, folder, ordered=False)


def rank_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's PageRank after eight iterations."""
    return ranking.rank_pages(_graph(spark, folder))


def rank_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return pages with a rank of at least 5/N after eight iterations, in descending rank order."""
    graph = _graph(spark, folder)
    return ranking.top_pages(ranking.rank_pages(graph), graph.page_count).orderBy(
        F.desc("rank"), "page"
    )


def rank_step(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's stored score and its rank after one more iteration, to show how stale the scores are."""
    scores_df = read_table(spark, folder, "prior_ranks")
    return rank_variants.rank_from_scores(
        _graph(spark, folder), scores_df, iterations=1
    )


def rank_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pages that stay in, enter or leave the report between iterations 1 and 8."""
    return rank_variants.compare_reports(_graph(spark, folder))


def rank_mass_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total rank mass, dangling mass and L1 delta for each iteration."""
    return rank_variants.track_rank_mass(_graph(spark, folder))


def rank_until_converged(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's rank at convergence and the number of iterations required."""
    return rank_variants.rank_until_converged(_graph(spark, folder))


def rank_redistributing_dangling(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ranks that sum to 1 by redistributing the rank of dangling pages across all pages."""
    return rank_variants.rank_redistributing_dangling(_graph(spark, folder))


def rank_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Compute personalized PageRank for each topic, seeded from its pages in `topic_portals`."""
    return rank_variants.rank_by_topic(
        _graph(spark, folder), read_table(spark, folder, "topic_portals")
    )


def rank_damping_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ranks for four damping factors to show their sensitivity to that parameter."""
    return rank_variants.sweep_damping_factors(_graph(spark, folder))


def rank_reversed_links(spark: SparkSession, folder: str) -> DataFrame:
    """Compute forward and reverse PageRank to identify list and overview pages."""
    return rank_variants.rank_forward_and_reverse(_graph(spark, folder))


def trusted_rank_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each page's rank that comes from pages labelled non-spam. Link farms score low."""
    trusted_df = read_table(spark, folder, "page_labels").filter("NOT is_spam")
    return rank_variants.compute_trusted_share(_graph(spark, folder), trusted_df)


def hubs_and_authorities(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each page's HITS hub and authority scores."""
    return rank_variants.compute_hits_scores(_graph(spark, folder))


def rank_history(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """Compute the rank report as of each quarter end in `year`, using the links that existed at that time."""
    quarter_ends = {
        quarter: datetime(year + quarter // 4, quarter % 4 * 3 + 1, 1, tzinfo=UTC)
        for quarter in (1, 2, 3, 4)
    }
    return rank_variants.compute_rank_history(
        _graph(spark, folder), quarter_ends, "quarter"
    )


def refresh_rank_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Load `prior_ranks` into a `ScoreTable` at `output`, refresh it from the current graph, and return the changes."""
    table = ScoreTable(spark, output or scratch_path(spark, "scores"))
    table.load(read_table(spark, folder, "prior_ranks"))
    return table.refresh(_graph(spark, folder))
