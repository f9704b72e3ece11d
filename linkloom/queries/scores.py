"""Queries over ranks from previous runs, stored in the `prior_ranks` and `state_lines` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.jobs import rank_states
from linkloom.jobs.graph_tables import write_sorted_scores
from linkloom.operators import rank_statistics
from linkloom.operators.graph import materialize_pages
from linkloom.operators.ranking import rank_pages
from linkloom.plans.lineage import scratch_path
from linkloom.queries.inputs import load_pages_and_links, load_wiki_graph
from linkloom.sources.tables import read_table


def _read_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "prior_ranks")


def sort_by_rank(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write globally sorted scores to `output` and return each page's position and cumulative share."""
    sorted_scores = write_sorted_scores(
        _read_scores(spark, folder), output or scratch_path(spark, "sorted-scores")
    )
    return rank_statistics.with_tied_positions(sorted_scores)


def rank_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute ranks on the current graph and list pages by position change relative to the stored scores."""
    return rank_statistics.compute_position_changes(
        _read_scores(spark, folder),
        rank_pages(load_wiki_graph(spark, folder, ordered=False)),
    )


def rank_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each page's rank contribution to each of its targets, to trace where a score comes from."""
    return rank_statistics.compute_contributions(
        *load_pages_and_links(spark, folder), _read_scores(spark, folder)
    )


def top_rank_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three rank contributors for each page."""
    return rank_statistics.find_top_contributors(
        *load_pages_and_links(spark, folder), _read_scores(spark, folder)
    )


def namespace_rank_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rank flow between articles, categories, files, templates, talk pages and user pages."""
    return rank_statistics.compute_namespace_flow(
        *load_pages_and_links(spark, folder), _read_scores(spark, folder)
    )


def top_pages_per_namespace(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-ranked existing pages in each namespace."""
    pages = materialize_pages(read_table(spark, folder, "page_titles"))
    return rank_statistics.top_pages_per_namespace(pages, _read_scores(spark, folder))


def rank_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Gini coefficient of the ranks and the shares held by the top pages."""
    return rank_statistics.compute_rank_concentration(_read_scores(spark, folder))


def rank_indegree_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Pearson and Spearman correlations between rank and in-degree."""
    return rank_statistics.compute_indegree_correlation(
        *load_pages_and_links(spark, folder), _read_scores(spark, folder)
    )


def validate_rank_state(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate each line of a saved rank state, writing the valid `state` and the `quarantine` to `output`."""
    state_lines = read_table(spark, folder, "state_lines")
    return rank_states.validate_rank_state(
        state_lines, output or scratch_path(spark, "state")
    )
