"""Tests for sharding with the largest differencing method (Karmarkar-Karp)."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import queries
from linkloom.llm.sharding import assign_shards, largest_differencing, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df


def sum_weights_by_partition(weights, num_partitions):
    totals = [0] * num_partitions
    for weight, partition in zip(
        weights, largest_differencing(weights, num_partitions), strict=True
    ):
        totals[partition] += weight
    return totals


def get_shard_sizes(rows):
    """Return the sorted shard sizes, asserting that each shard's slots are consecutive from 0."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in shards.values()
    )
    return sorted(sum(row.size for row in shard) for shard in shards.values())


@settings(deadline=None)
@given(st.lists(st.integers(1, 10**6), max_size=40))
def test_two_way_partition_imbalance_matches_repeated_differencing(weights):
    remaining = sorted([0, *weights])
    while len(remaining) > 1:
        remaining = sorted([*remaining[:-2], remaining[-1] - remaining[-2]])
    larger_total, smaller_total = sum_weights_by_partition(weights, 2)
    assert larger_total - smaller_total == remaining[0]


def test_differencing_balances_better_than_greedy_partitioning():
    weights = random.Random(1).sample(range(10**6), 400)
    greedy_totals = [0] * 8
    for weight in sorted(weights, reverse=True):
        greedy_totals[greedy_totals.index(min(greedy_totals))] += weight
    totals = sum_weights_by_partition(weights, 8)
    assert 10 * (max(totals) - min(totals)) < max(greedy_totals) - min(greedy_totals)


@pytest.mark.usefixtures("as_if_huge")
def test_two_level_sharding_balances_large_documents_and_hot_keys(spark):
    rng = random.Random(2)
    texts = [f"{i} {'x' * rng.randrange(200)}" for i in range(3000)]
    texts += ["hot" * 100] * 1500 + ["long" * 20_000, *EDGE_CASE_TEXTS * 2]
    rows = [*enumerate(texts), (7, texts[7]), (None, "no id")]
    assigned = assign_shards(
        make_documents_df(spark, rows, "shard", "item", "row"), 4, lot_size=32
    ).collect()

    assert Counter(
        (row.doc_id, row.text, row.item, row.row) for row in assigned
    ) == Counter((*row, "mine", "mine") for row in rows)
    assert all(row.size == len((row.text or "").encode()) + 16 for row in assigned)
    assert len({(row.text or "", row.shard) for row in assigned}) == len(
        {text or "" for _, text in rows}
    )
    *other_sizes, hot_shard_size = get_shard_sizes(assigned)
    assert hot_shard_size == 1500 * 316 and other_sizes[-1] - other_sizes[0] < 50


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(
            make_documents_df(spark, ((doc_id, str(doc_id)) for doc_id in range(30))), 3
        ),
        f"{tmp_path}/shards",
    )
    for shard in range(3):
        files = sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(10))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), 3).collect() == []


def test_balanced_shards_match_reference_on_sample_table(
    spark, sample_tables, sample_texts
):
    rows = queries.balanced_shards(spark, sample_tables).collect()
    checksums = {
        doc_id: zlib.crc32(text.encode()) for doc_id, text in sample_texts.items()
    }
    assert {row.doc_id: row.text_crc32 for row in rows} == checksums
    group_sizes = [
        count * (len(text.encode()) + 16)
        for text, count in Counter(sample_texts.values()).items()
    ]
    assert get_shard_sizes(rows) == sorted(sum_weights_by_partition(group_sizes, 40))
