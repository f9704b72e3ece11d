"""Compute PageRank as a chain of jobs that exchange rank states through text files.

Single-step jobs take their paths as arguments. A full run stores `count`, `iteration-<i>` and `report-<i>`
in one directory, and can be stopped and resumed at any point.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from linkloom.functions import lines
from linkloom.jobs.link_lists import MALFORMED_DIR, quarantine_malformed_lines
from linkloom.operators import link_lists, ranking
from linkloom.operators.ranking import DAMPING, ITERATIONS, REPORT_FACTOR
from linkloom.plans.lineage import checkpoint, materialize_with_size
from linkloom.sources import text_files
from linkloom.sources.folders import (
    Stages,
    qualify_path,
    exists,
    write_marker,
    publishing,
)
from linkloom.sources.tables import publish_tables

# Marks a state written by this library: it has one valid line per page and needs no cleaning.
_CLEAN_MARKER = "_CLEAN"


def init_rank_state(
    spark: SparkSession, outlinks: str, output: str, count: str
) -> None:
    """Build the initial state from out-link lists, giving every page a rank of 1/N."""
    page_count = text_files.read_page_count(spark, count)
    raw_lines = text_files.read_lines(spark, outlinks)
    with publishing(spark, output):
        adjacency = _check_page_count(
            link_lists.deduplicate_link_lists(raw_lines), page_count
        )
        _write_clean_state(ranking.initial_state(adjacency, page_count), output)
        quarantine_malformed_lines(raw_lines, lines.list_page, output)


def advance_rank_state(
    spark: SparkSession, state: str, output: str, count: str, damping: float = DAMPING
) -> None:
    """Run one PageRank iteration on a saved state and write the result."""
    page_count = text_files.read_page_count(spark, count)
    with publishing(spark, output), _open_clean_state(
        spark, state, f"{output}/{MALFORMED_DIR}"
    ) as state_df:
        _write_clean_state(
            ranking.advance_state(
                _check_page_count(state_df, page_count), page_count, damping
            ),
            output,
        )


def report_rank_state(
    spark: SparkSession,
    state: str,
    output: str,
    count: str,
    report_factor: float = REPORT_FACTOR,
) -> None:
    """Write the pages of a saved state whose rank is at least `report_factor`/N to a single sorted file."""
    page_count = text_files.read_page_count(spark, count)
    with publishing(spark, output), _open_clean_state(
        spark, state, f"{output}/{MALFORMED_DIR}", with_links=False
    ) as state_df:
        ranks = _check_page_count(state_df.drop("links"), page_count)
        text_files.write_report(
            ranking.top_pages(ranks, page_count, report_factor), output
        )


@contextmanager
def _open_clean_state(
    spark: SparkSession, state: str, aside: str, with_links: bool = True
) -> Iterator[DataFrame]:
    """Yield a saved state with one row per page, then quarantine its malformed lines at the path `aside`."""
    if exists(spark, f"{state}/{_CLEAN_MARKER}"):
        yield text_files.read_rank_state(spark, state)
        return
    state_df, malformed = link_lists.parse_state_lines(
        text_files.read_lines(spark, state), with_links
    )
    yield state_df
    malformed.write.text(aside)


def _check_page_count(pages: DataFrame, page_count: int) -> DataFrame:
    if page_count == 0 and not pages.isEmpty():
        raise ValueError(
            "the count file says there are no pages, but the input has some"
        )
    return pages


def start_rank_run(
    spark: SparkSession,
    outlinks: str,
    run: str,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> dict[int, str]:
    """Count pages, initialise ranks from out-link lists and run the iterations, saving every state.

    Returns the directory of each iteration's state.
    """
    stages = Stages(spark, run)
    raw_lines = text_files.read_lines(spark, outlinks)
    stages.claim(outlinks=qualify_path(spark, outlinks))
    if not list_saved_states(spark, run):
        adjacency = materialize_with_size(link_lists.deduplicate_link_lists(raw_lines))
        if "count" not in stages.finished():
            with stages.writing("count") as stage_dir:
                text_files.write_page_count(spark, adjacency.rows, stage_dir)
        with stages.writing("iteration-0") as stage_dir:
            _write_clean_state(
                ranking.initial_state(adjacency.frame, adjacency.rows), stage_dir
            )
            quarantine_malformed_lines(raw_lines, lines.list_page, stage_dir)
    return _run_iterations(stages, iterations, damping)


def resume_rank_run(
    spark: SparkSession,
    run: str,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    report_factor: float = REPORT_FACTOR,
) -> DataFrame:
    """Resume a run from its last completed state and write its report.

    Returns the final (page, rank, reported).
    """
    stages = Stages(spark, run)
    state_dirs = _run_iterations(stages, iterations, damping)
    if iterations not in state_dirs:
        raise ValueError(f"{run} is past iteration {iterations} and has not kept it")
    final_ranks = _read_state(stages, iterations).select(
        "page",
        "rank",
        ranking.is_reported("rank", _read_page_count(stages), report_factor).alias(
            "reported"
        ),
    )
    if f"report-{iterations}" not in stages.finished():
        with stages.writing(f"report-{iterations}") as stage_dir:
            text_files.write_report(final_ranks.filter("reported"), stage_dir)
    return final_ranks


def list_saved_states(spark: SparkSession, run: str) -> dict[int, str]:
    """Return the directory of each completed iteration of a run, ignoring partial writes."""
    stage_dirs = Stages(spark, run).finished()
    matches = (re.fullmatch(r"iteration-(\d+)", name) for name in stage_dirs)
    return {
        int(match.group(1)): stage_dirs[match.group(0)] for match in matches if match
    }


def _run_iterations(stages: Stages, iterations: int, damping: float) -> dict[int, str]:
    last_saved = max(list_saved_states(stages.spark, stages.path), default=None)
    if last_saved is None:
        raise FileNotFoundError(f"no complete iteration in {stages.path}")
    stages.claim(damping=ranking.teleport_probability(damping))
    if last_saved < iterations:
        page_count = _read_page_count(stages)
        with ranking.later_states(
            _check_page_count(_read_state(stages, last_saved), page_count),
            page_count,
            damping,
        ) as states:
            for iteration in range(last_saved + 1, iterations + 1):
                with stages.writing(f"iteration-{iteration}") as stage_dir:
                    _write_clean_state(next(states), stage_dir)
    return list_saved_states(stages.spark, stages.path)


def _read_page_count(stages: Stages) -> int:
    return text_files.read_page_count(
        stages.spark, stages.finished().get("count", f"{stages.path}/count")
    )


def _read_state(stages: Stages, iteration: int) -> DataFrame:
    spark = stages.spark
    state_dir = list_saved_states(spark, stages.path)[iteration]
    if exists(spark, f"{state_dir}/{_CLEAN_MARKER}"):
        return text_files.read_rank_state(spark, state_dir)
    state_df, malformed = link_lists.parse_state_lines(
        text_files.read_lines(spark, state_dir)
    )
    if f"malformed-{iteration}" not in stages.finished():
        with stages.writing(f"malformed-{iteration}") as stage_dir:
            malformed.write.text(stage_dir)
    return state_df


def _write_clean_state(state: DataFrame, path: str) -> None:
    text_files.write_rank_state(state, path)
    write_marker(state.sparkSession, path, _CLEAN_MARKER)


def validate_rank_state(state_lines: DataFrame, output: str) -> DataFrame:
    """Validate (line_id, line_text) rows, publishing valid rows as `state` and the rest as `quarantine`."""
    validated = checkpoint(link_lists.validate_state_lines(state_lines))
    publish_tables(
        output,
        state=validated.filter("status = 'ok'").select(
            "page", "rank", lines.links("line_text").alias("links")
        ),
        quarantine=validated.filter("status != 'ok'").select(
            "line_id", "status", "line_text"
        ),
    )
    return validated.drop("line_text")
