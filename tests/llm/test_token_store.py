"""Round-trip tests for directly addressable codes and the token store, with sequential and random access."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from linkloom.llm import queries
from linkloom.llm.addressable_codes import DirectlyAddressableCodes, encode
from linkloom.llm.token_store import (
    TokenFile,
    read_token_index,
    read_token_store,
    write_token_store,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    pack_ids,
    checksum,
    make_documents_df,
    make_random_text,
)


def generate_skewed_integers(seed, count, bits):
    rng = np.random.default_rng(seed)
    return (
        rng.integers(0, 1 << bits, count) >> rng.integers(0, bits + 1, count)
    ).astype(np.uint32)


@settings(deadline=None)
@given(
    st.integers(0, 99),
    st.sampled_from([0, 1, 63, 64, 65, 511, 512, 513, 5000]),
    st.integers(0, 32),
)
def test_values_round_trip_with_random_access_and_range_reads(seed, count, bits):
    values = generate_skewed_integers(seed, count, bits).astype(
        np.min_scalar_type((1 << bits) - 1)
    )
    codes = DirectlyAddressableCodes(encode(values))
    indices = np.random.default_rng(seed).permutation(count)
    assert len(codes) == count
    assert codes.at(indices).tolist() == values[indices].tolist()
    assert codes.between(count // 3, count).tolist() == values[count // 3 :].tolist()


def test_small_values_are_compressed_and_bounds_are_checked():
    encoded = encode(generate_skewed_integers(1, 100_000, 16))
    assert encoded.nbytes < 0.75 * 2 * 100_000
    with pytest.raises(IndexError):
        DirectlyAddressableCodes(encoded).at([100_000])


def test_range_reads_support_arbitrary_offsets_in_long_sequence():
    values = generate_skewed_integers(2, 600_001, 20)
    codes = DirectlyAddressableCodes(encode(values))
    assert np.array_equal(codes.between(0, len(values)), values)
    for start, length in itertools.product(
        [*range(9), 511, len(values) - 17], range(18)
    ):
        assert (
            codes.between(start, start + length).tolist()
            == values[start : start + length].tolist()
        )
    for start, end in (-1, 5), (5, len(values) + 1):
        with pytest.raises(IndexError):
            codes.between(start, end)


def test_edge_case_rows_round_trip_in_order_across_files(
    spark, vocabulary, ids_of, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(1, 40_000),
        *(make_random_text(seed, seed) for seed in range(100)),
    ]
    rows = [
        (-(2**63), "first"),
        *enumerate(texts, -3),
        (2**63 - 1, "twice"),
        (2**63 - 1, "twice"),
    ]
    docs_df = make_documents_df(
        spark,
        [*random.Random(1).sample(rows, len(rows)), (None, "no id")],
        "content",
        "start",
    )
    store_path = f"{tmp_path}/store"
    write_token_store(docs_df, vocabulary, store_path, file_tokens=2000)

    id_lists = [ids_of(text) for _, text in rows]
    offsets = itertools.accumulate(map(len, id_lists), initial=0)
    expected = [
        (row[0], next(offsets), len(ids), pack_ids(ids))
        for row, ids in zip(rows, id_lists, strict=True)
    ]
    assert collect_sorted_rows(read_token_store(spark, store_path)) == expected

    corpus = np.concatenate(id_lists)
    index = read_token_index(spark, store_path).collect()
    assert len(index) > 5 and min(entry.first_doc_id for entry in index) == -(2**63)
    for entry in index:
        token_file = TokenFile(np.memmap(f"{store_path}/files/{entry.file}", mode="r"))
        positions = np.random.default_rng(0).integers(0, entry.n_tokens, 50)
        assert (
            token_file.tokens.at(positions).tolist()
            == corpus[entry.first_token + positions].tolist()
        )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(docs_df, vocabulary, store_path)


def test_empty_input_writes_empty_store(spark, vocabulary, tmp_path):
    write_token_store(make_documents_df(spark, []), vocabulary, f"{tmp_path}/store")
    assert read_token_store(spark, f"{tmp_path}/store").collect() == []


def test_rejects_non_token_files():
    with pytest.raises(ValueError, match="not a token file"):
        TokenFile(b"PAR1" * 20)


def test_stored_token_checksums_match_reference_on_sample_table(
    spark, sample_tables, sample_texts, ids_of
):
    ids_by_doc = {doc_id: ids_of(text) for doc_id, text in sorted(sample_texts.items())}
    offsets = itertools.accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, next(offsets), len(ids), checksum(ids))
        for doc_id, ids in ids_by_doc.items()
    ]
    assert collect_sorted_rows(queries.stored_tokens(spark, sample_tables)) == expected
