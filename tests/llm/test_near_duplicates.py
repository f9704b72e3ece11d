"""Tests for the PartEnum similarity join against a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import partenum, queries
from linkloom.llm.components import find_component_roots
from linkloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.helpers import collect_by_key, frame, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    jaccard_groups,
    make_random_text,
)


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(["", "x", make_random_text(rng.random(), 1)])
    return " ".join(words)


@settings(deadline=None, max_examples=300)
@given(
    st.sampled_from(["0.5", "0.8", "0.9", "1"]),
    st.integers(1, 900),
    st.floats(0, 1),
    st.integers(0, 99),
)
def test_sets_at_threshold_share_a_signature_after_pruning(
    similarity, union_size, split_ratio, seed
):
    threshold = Fraction(similarity)
    num_differences = int(union_size * (1 - threshold))
    elements = np.random.default_rng(seed).integers(1, 1 << 64, union_size, np.uint64)
    num_first_only = round(num_differences * split_ratio)
    sets = np.sort(
        np.delete(elements, range(num_first_only, num_differences))
    ), np.sort(elements[num_first_only:])
    scheme = partenum.PartEnum(threshold)
    first_signatures, second_signatures = (
        {
            signature
            for _, signatures, num_pruned in scheme.sign(elements)
            for signature in sorted(signatures)[num_pruned:]
        }
        for elements in sets
    )
    assert first_signatures & second_signatures


@pytest.mark.usefixtures("as_if_huge")
def test_groups_match_brute_force_with_skew_chains_and_boilerplate(spark, monkeypatch):
    rng = random.Random(1)
    original = make_random_text(1, 120)
    boilerplate = make_random_text(2, 60)
    edit_chain = itertools.accumulate(
        range(25),
        lambda text, _: apply_random_edits(text, 2, rng),
        initial=make_random_text(3, 150),
    )
    long_text = make_random_text(4, 30_000)
    texts = [
        *(apply_random_edits(original, rng.randrange(7), rng) for _ in range(130)),
        *[original.upper()] * 40,
        *edit_chain,
        *(
            f"{make_random_text(seed, rng.randrange(25))} {boilerplate}"
            for seed in range(10, 60)
        ),
        *(make_random_text(5, num_words) for num_words in (44, 54, 68)),
        long_text,
        apply_random_edits(long_text, 300, rng),
        *EDGE_CASE_TEXTS * 2,
    ]
    texts_by_id = dict(
        zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    monkeypatch.setattr(partenum, "_POSTINGS_PER_RANGE", 2000)
    monkeypatch.setattr(partenum, "_SIGN_RUN_BYTES", 3000)
    docs_df = make_documents_df(
        spark, texts_by_id.items(), "size", "component_id", "version"
    )
    assert collect_by_key(
        near_duplicate_groups(docs_df, block_sets=20)
    ) == jaccard_groups(texts_by_id, 5, "0.8")


def test_deduplication_keeps_one_row_per_group(spark):
    text = make_random_text(1, 100)
    rows = [
        (4, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (3, "other"),
        (5, None),
        (6, None),
        (None, "no id"),
    ]
    deduped_df = drop_near_duplicates(make_documents_df(spark, rows, "component_id"))
    assert collect_sorted_rows(deduped_df) == [
        (2, f"{text} more", "mine"),
        (3, "other", "mine"),
        (5, None, "mine"),
        (6, None, "mine"),
    ]


def test_long_path_with_shuffled_ids_forms_one_component(spark):
    path = random.Random(2).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in [*itertools.pairwise(path), (101, 100)]]
    roots = collect_by_key(
        find_component_roots(frame(spark, edges, "node bigint, parent bigint"))
    )
    assert roots == {**dict.fromkeys(range(1, 40), 0), 101: 100}


def test_groups_match_brute_force_on_sample_data(spark, sample_tables, sample_texts):
    assert collect_by_key(
        queries.jaccard_components(spark, sample_tables)
    ) == jaccard_groups(sample_texts, 3, "0.9")
