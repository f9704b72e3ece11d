"""Tests for versioned tables and the jobs that write or maintain tables."""

import hashlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from linkloom.jobs.graph_tables import write_clean_edges, write_link_graph
from linkloom.jobs.maintained_tables import ScoreTable, TargetTable
from linkloom.jobs.rank_states import validate_rank_state
from linkloom.plans.lineage import materialize_with_size
from linkloom.sources.folders import writer_without_success_marker
from linkloom.sources.tables import SCHEMAS
from linkloom.sources.versioned import VersionedTable
from tests.helpers import collect_by_key, frame, make_graph, collect_sorted_rows

NAME_VALUE_SCHEMA = "name string, value bigint"


def make_edit(edit_id, title, kind, body, hour):
    timestamp = datetime(2025, 1, 1, hour, tzinfo=UTC)
    return edit_id, title, kind, body, None, timestamp, timestamp


def test_versioned_table_upserts_deletes_and_compacts(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), NAME_VALUE_SCHEMA, key=("name",), merge_width=3
    )
    assert collect_sorted_rows(table.read()) == []
    table.write(0, frame(spark, [("a", 1), ("b", 1), ("c", 1)], NAME_VALUE_SCHEMA))
    table.write(
        1,
        frame(spark, [("a", 2)], NAME_VALUE_SCHEMA),
        deleted_keys=frame(spark, [("b",)], "name string"),
    )
    table.write(1, frame(spark, [("replayed", 0)], NAME_VALUE_SCHEMA))
    table.write(2, frame(spark, [("d", 3)], NAME_VALUE_SCHEMA))
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "0000000000-0000000002.buckets-1"
    }
    assert collect_by_key(table.read()) == {"a": 2, "c": 1, "d": 3}
    assert collect_by_key(table.read(before=2)) == {"a": 2, "c": 1}


def test_version_without_success_marker_is_ignored_and_rewritten(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), NAME_VALUE_SCHEMA)
    table.write(0, frame(spark, [("a", 1)], NAME_VALUE_SCHEMA))
    partial_df = frame(
        spark,
        [("half", 0, 1, False)],
        f"{NAME_VALUE_SCHEMA}, _version bigint, _deleted boolean",
    )
    writer_without_success_marker(partial_df).parquet(
        f"{tmp_path}/0000000001-0000000001.buckets-1"
    )
    assert (table.next_version(), collect_by_key(table.read())) == (1, {"a": 1})
    table.write(1, frame(spark, [("b", 2)], NAME_VALUE_SCHEMA))
    assert collect_by_key(table.read()) == {"a": 1, "b": 2}


def test_small_batches_avoid_full_table_rewrite_and_scan(spark, tmp_path):
    table = VersionedTable(
        spark,
        str(tmp_path),
        NAME_VALUE_SCHEMA,
        cluster_by="name",
        merge_width=4,
        bucket_bytes=100_000,
    )
    table.write(
        0, spark.range(30_000).selectExpr("md5(string(id)) AS name", "id AS value")
    )
    base_files = set(table.read().inputFiles())
    for version in range(1, 14):
        table.write(
            version, frame(spark, [("new", version)], NAME_VALUE_SCHEMA).coalesce(1)
        )
    current_files = set(table.read().inputFiles())
    assert (
        len(base_files) >= 8
        and base_files < current_files
        and len(current_files - base_files) <= 5
    )

    keys_df = frame(spark, zip(["new", hashlib.md5(b"7").hexdigest()]), "name string")
    matched_df = table.read(matching=materialize_with_size(keys_df))
    assert len(base_files & set(matched_df.inputFiles())) == keys_df.count()
    assert sorted(value for _, value in collect_sorted_rows(matched_df)) == sorted(
        [7, *range(1, 14)]
    )


def test_stale_and_duplicate_edits_are_ignored(spark, tmp_path):
    records = [
        (record_id, f"<page><title>{page}</title><text>[[Old]]</text></page>")
        for record_id, page in enumerate("ABC")
    ]
    table = TargetTable(spark, str(tmp_path))
    table.load_dump(frame(spark, records, SCHEMAS["dump_records"]))
    newer = [
        make_edit(5, "A", "save", "[[Y]] [[X]]", 9),
        make_edit(6, "B", "delete", None, 9),
        make_edit(7, None, "save", "", 9),
    ]
    older = [
        make_edit(4, "A", "save", "[[Stale]]", 9),
        make_edit(8, "B", "save", "[[Back]]", 8),
        make_edit(9, "D", "save", None, 1),
    ]
    for edits in (newer, older, newer):
        table.apply(frame(spark, edits, SCHEMAS["page_edits"]))
    current_df = (
        table.pages.read().filter("NOT deleted").select("page", "targets", "edit_id")
    )
    assert collect_by_key(current_df) == {
        "A": (["X", "Y"], 5),
        "C": (["Old"], None),
        "D": ([], 9),
    }
    assert collect_sorted_rows(table.quarantine.read()) == newer[2:]


def test_score_table_updates_are_atomic(spark, tmp_path):
    table = ScoreTable(spark, str(tmp_path))
    table.load(frame(spark, [("a", 0.5), ("gone", 0.5)], SCHEMAS["prior_ranks"]))
    failing_df = spark.range(8).selectExpr(
        "string(id) AS page", "if(id < 7, 1, raise_error('stop')) AS old_rank"
    )
    with pytest.raises(PySparkException, match="stop"):
        table.load(failing_df)
    assert collect_by_key(table.scores.read()) == {"a": 0.5, "gone": 0.5}

    changes_df = table.refresh(make_graph(spark, "ab", ["ab"]))
    assert collect_by_key(changes_df.select("page", "change")) == {
        "a": "update",
        "b": "insert",
        "gone": "delete",
    }
    assert collect_by_key(table.scores.read()) == pytest.approx(
        {"a": 0.075, "b": 0.075 * 1.85}
    )


def test_rejected_records_are_quarantined_or_counted(spark, tmp_path):
    write_link_graph(
        frame(spark, [(1, None), (2, "<page/>")], SCHEMAS["dump_records"]),
        f"{tmp_path}/graph",
    )
    quarantined = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/graph/quarantine")
    )
    assert quarantined == [(1, None, "null"), (2, "<page/>", "untitled")]

    links_df = frame(
        spark,
        [("a", dst, None) for dst in ("a", "a", "A", None)],
        SCHEMAS["page_links"],
    )
    assert (
        write_clean_edges(
            frame(spark, zip("aa"), "page string"), links_df, f"{tmp_path}/edges"
        )
        == 2
    )

    state_df = frame(
        spark, enumerate(["a, 0.5\tb", "a, 0.5\t", "a"]), SCHEMAS["state_lines"]
    )
    validate_rank_state(state_df, f"{tmp_path}/checked")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/checked/state")) == [
        ("a", 0.5, ["b"])
    ]
    quarantined = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/checked/quarantine")
    )
    assert quarantined == [(1, "superseded", "a, 0.5\t"), (2, "malformed", "a")]
