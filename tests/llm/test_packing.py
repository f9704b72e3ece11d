"""Tests for minimum-slack packing: each token is packed once and each sequence is optimal for the remaining pieces."""

import itertools
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import queries
from linkloom.llm.packing import assemble_sequences, pack_minimum_slack, pack_documents
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    pack_ids,
    checksum,
    make_documents_df,
    make_random_text,
)


def group_and_check_sequences(pieces, capacity):
    """Group pieces by sequence in offset order, asserting that they are contiguous and fit within `capacity`."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=11))
def test_each_sequence_starts_with_longest_piece_and_has_minimum_slack(lengths):
    remaining = Counter(lengths)
    for sequence in pack_minimum_slack(lengths, 20):
        longest, *others = sorted(remaining.elements(), reverse=True)
        subsets = (
            subset
            for size in range(len(others) + 1)
            for subset in itertools.combinations(others, size)
        )
        assert sum(sequence) == max(
            total for subset in subsets if (total := longest + sum(subset)) <= 20
        )
        assert sequence[0] == longest and Counter(sequence) <= remaining
        remaining -= Counter(sequence)
    assert not remaining


def test_packing_edge_cases_is_lossless_and_independent_of_partitioning(
    spark, vocabulary, ids_of
):
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(1, 20_000),
        *(make_random_text(seed, seed % 40) for seed in range(200)),
    ]
    rows = [*enumerate(texts), (5, texts[5]), (5, "another text under that id")]
    docs_df = make_documents_df(
        spark, [*rows, (None, "no id")], "ids", "pool", "offset"
    )
    packed_df = pack_documents(docs_df, vocabulary, capacity=100, pool_bytes=50_000)
    pieces = packed_df.collect()
    assert Counter(
        (piece.doc_id, piece.start, piece.doc_tokens, piece.ids) for piece in pieces
    ) == Counter(
        (doc_id, start, len(token_ids), pack_ids(token_ids[start : start + 100]))
        for doc_id, token_ids in ((doc_id, ids_of(text)) for doc_id, text in rows)
        for start in range(0, len(token_ids), 100)
    )
    assert collect_sorted_rows(
        pack_documents(docs_df.repartition(3), vocabulary, 100, 50_000)
    ) == sorted(map(tuple, pieces))

    sequences = group_and_check_sequences(pieces, 100)
    for row in assemble_sequences(packed_df, capacity=100, pad_id=7).collect():
        sequence_pieces = sequences.pop(row.sequence_id)
        padding = 0 if sum(row.lengths).bit_count() == 1 else 100 - sum(row.lengths)
        assert row.ids == b"".join(piece.ids for piece in sequence_pieces) + pack_ids(
            [7] * padding
        )
        assert row.doc_ids == [piece.doc_id for piece in sequence_pieces]
    assert not sequences


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(make_documents_df(spark, []), vocabulary).collect() == []


def test_packs_sample_data_with_low_padding_overhead(
    spark, sample_tables, sample_texts, ids_of
):
    token_ids = {doc_id: ids_of(text) for doc_id, text in sample_texts.items()}
    pieces = queries.packed_pieces(spark, sample_tables).collect()
    assert all(
        piece.ids_crc32
        == checksum(token_ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    num_tokens = sum(piece.length for piece in pieces)
    assert num_tokens == sum(map(len, token_ids.values()))
    assert num_tokens >= 0.97 * 1024 * len(group_and_check_sequences(pieces, 1024))
