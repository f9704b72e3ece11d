"""Tests that streaming jobs produce the same tables regardless of arrival order and recover from mid-batch failures."""

import itertools
import os
import random
import re
from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from linkloom.operators.edits import collect_page_targets, parse_edits
from linkloom.queries.inputs_sql import DUMP_CTES
from linkloom.sources.tables import read_table
from linkloom.sources.versioned import VersionedTable
from linkloom.streaming.edits import (
    CurrentOutlinkStream,
    EditBurstStream,
    LinkChangeStream,
    TrendingTargetStream,
)
from linkloom.streaming.links import (
    InlinkCountStream,
    LinkGraphStream,
    RankRefreshStream,
)
from tests.brute_force import BruteForceWiki
from tests.helpers import assert_matches_sql, collect_by_key, collect_sorted_rows


@pytest.fixture
def replay(spark, odd_tables, tmp_path, monkeypatch):
    """Replay a job's input table as three shuffled files, injecting one failure partway through the second batch.

    The third file arrives with a modification time far in the past.
    """

    def run(job_class, *static_tables):
        def create_job():
            return job_class(
                spark,
                f"{tmp_path}/store",
                *(read_table(spark, odd_tables, name) for name in static_tables),
            )

        input_rows = pq.read_table(f"{odd_tables}/{job_class.input_table}.parquet")
        shuffled_indices = random.Random(4).sample(
            range(len(input_rows)), len(input_rows)
        )
        input_dir = tmp_path / "arrivals"
        input_dir.mkdir()
        for file_index in (0, 1):
            pq.write_table(
                input_rows.take(shuffled_indices[file_index::3]),
                input_dir / f"{file_index}.parquet",
            )

        original_write = VersionedTable.write

        def write_then_fail(table, version, rows, deleted_keys=None):
            original_write(table, version, rows, deleted_keys)
            if version == 1:
                raise InterruptedError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patch.setattr(VersionedTable, "write", write_then_fail)
            create_job().catch_up(str(input_dir), files_per_batch=1)

        pq.write_table(input_rows.take(shuffled_indices[2::3]), input_dir / "2.parquet")
        os.utime(input_dir / "2.parquet", (1, 1))
        job = create_job()
        job.catch_up(str(input_dir), files_per_batch=1)
        return job

    return run


@pytest.fixture(scope="module")
def raw_edits(odd_tables):
    return {
        edit["edit_id"]: edit
        for edit in pq.read_table(f"{odd_tables}/page_edits.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def histories(spark, odd_tables, raw_edits):
    """Return each page's edits in chronological order, with their link targets."""
    targets = dict(
        collect_sorted_rows(
            parse_edits(read_table(spark, odd_tables, "page_edits")).select(
                "edit_id", "targets"
            )
        )
    )
    edits_by_page = defaultdict(list)
    for edit in sorted(
        raw_edits.values(), key=lambda edit: (edit["edited_at"], edit["edit_id"])
    ):
        if edit["title"]:
            page = re.sub(r"\s", "_", edit["title"], flags=re.ASCII)
            edits_by_page[page].append({**edit, "targets": targets[edit["edit_id"]]})
    return edits_by_page


def test_red_links_become_edges_when_their_target_arrives(replay, odd_tables):
    job = replay(LinkGraphStream)
    assert_matches_sql(job.result(), f"WITH {DUMP_CTES} FROM edges", odd_tables)
    assert collect_sorted_rows(job.quarantine.read().select("reason")) == [
        ("null",),
        ("untitled",),
        ("untitled",),
    ]
    pending_targets, pages = (
        set(collect_sorted_rows(df))
        for df in (job.waiting.read().select("dst"), job.pages.read())
    )
    assert pending_targets and not pending_targets & pages


@pytest.mark.usefixtures("as_if_huge")
def test_inlink_counts(replay, odd_tables):
    pages = BruteForceWiki.load(odd_tables).pages
    inlinks = defaultdict(list)
    for src, dst, added_at in collect_sorted_rows(
        pq.read_table(f"{odd_tables}/page_links.parquet")
    ):
        if src in pages and dst in pages:
            inlinks[dst].append((src, added_at))
    assert collect_by_key(replay(InlinkCountStream, "page_titles").result()) == {
        page: (
            len(links),
            len(dict(links)),
            max((timestamp for _, timestamp in links if timestamp), default=None),
        )
        for page, links in inlinks.items()
    }


def test_ranks_converge_and_every_batch_covers_all_pages(replay, odd_tables):
    job = replay(RankRefreshStream, "page_titles")
    expected = BruteForceWiki.load(odd_tables).settled_ranks()
    assert collect_by_key(job.result()) == pytest.approx(expected, rel=0.01)
    assert [job.ranks.read(before=version).count() for version in (1, 2, 3)] == [
        len(expected)
    ] * 3


def test_current_outlinks(replay, histories, raw_edits):
    job = replay(CurrentOutlinkStream)
    assert collect_by_key(job.result()) == {
        page: (
            latest["edit_id"],
            latest["edited_at"],
            latest["edit_kind"] == "delete",
            "\t".join(latest["targets"]),
        )
        for page, (*_, latest) in histories.items()
    }
    assert set(collect_by_key(job.targets.quarantine.read())) == {
        key for key, edit in raw_edits.items() if not edit["title"]
    }


def test_late_edits_correct_link_change_log(spark, replay, histories, odd_tables):
    initial_targets = collect_by_key(
        collect_page_targets(read_table(spark, odd_tables, "dump_records"))
    )
    expected = []
    for page, edits in histories.items():
        transitions = itertools.pairwise(
            map(
                set,
                [initial_targets.get(page, []), *(edit["targets"] for edit in edits)],
            )
        )
        for edit, (before, after) in zip(edits, transitions, strict=True):
            expected += [
                (edit["edit_id"], link, page, "added") for link in after - before
            ]
            expected += [
                (edit["edit_id"], link, page, "removed") for link in before - after
            ]
    assert collect_sorted_rows(
        replay(LinkChangeStream, "dump_records").result()
    ) == sorted(expected)


def test_trending_targets(replay, histories):
    late_edit_ids = set()
    pages_by_window_target = defaultdict(list)
    for page, edits in histories.items():
        for edit in (edit for edit in edits if edit["edit_kind"] != "delete"):
            edited_at = edit["edited_at"]
            if edit["received_at"] - edited_at > timedelta(hours=24):
                late_edit_ids.add(edit["edit_id"])
                continue
            latest_window_start = edited_at.replace(
                hour=edited_at.hour // 6 * 6, minute=0, second=0, microsecond=0
            )
            for window_offset, target in itertools.product(range(4), edit["targets"]):
                pages_by_window_target[
                    latest_window_start - timedelta(hours=6 * window_offset), target
                ].append(page)
    job = replay(TrendingTargetStream)
    counts = (
        (*key, len(set(pages)), len(pages))
        for key, pages in pages_by_window_target.items()
        if len(set(pages)) > 1
    )
    assert collect_sorted_rows(job.result()) == sorted(counts)
    assert set(collect_by_key(job.late.read())) == late_edit_ids


def test_late_edits_merge_bursts(replay, histories):
    expected = []
    for page, edits in histories.items():
        bursts = [edits[:1]]
        for previous_edit, edit in itertools.pairwise(edits):
            if edit["edited_at"] - previous_edit["edited_at"] > timedelta(minutes=30):
                bursts.append([])
            bursts[-1].append(edit)
        for burst in bursts:
            first = burst[0]
            last = burst[-1]
            editors = {edit["editor"] for edit in burst} - {None}
            expected.append(
                (
                    page,
                    first["edited_at"],
                    last["edited_at"],
                    len(burst),
                    len(editors),
                    last["edit_id"],
                )
            )
    assert collect_sorted_rows(replay(EditBurstStream).result()) == sorted(expected)
