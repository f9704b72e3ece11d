"""Tests for the suffix-array repetition filters against brute-force implementations."""

import os
import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import queries
from linkloom.llm.repetition import (
    drop_repetitive,
    evaluate_repetition,
    build_suffix_array,
)
from tests.helpers import collect_by_key, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    ngrams,
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_repeated_ngram_positions(words, ngram_size):
    counts = Counter(ngrams(words, ngram_size))
    starts = (
        start
        for start, ngram in enumerate(ngrams(words, ngram_size))
        if counts[ngram] > 1
    )
    return {start + offset for start in starts for offset in range(ngram_size)}


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    num_repeated = len(find_repeated_ngram_positions(words, 3))
    failed = len(words) < 50 or 2 * num_repeated > len(words)
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def find_maximal_repeats(words, min_length):
    """Return repeated n-grams with an occurrence that cannot be extended left or right into a longer repeat."""
    counts = Counter(
        ngram
        for ngram_size in range(min_length, len(words))
        for ngram in ngrams(words, ngram_size)
    )
    spans = {
        (a, b)
        for a in range(len(words))
        for b in range(a, len(words) + 1)
        if counts[tuple(words[a:b])] > 1
    }
    return {tuple(words[a:b]) for a, b in spans if not {(a - 1, b), (a, b + 1)} & spans}


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=70))
def test_suffix_array_matches_naive_suffix_sort(symbols):
    symbols = [*symbols, 9]
    suffix_array, lcp = build_suffix_array(np.array(symbols))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    adjacent_suffixes = ngrams([symbols[start:] for start in suffix_array], 2)
    assert lcp.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in adjacent_suffixes),
    ]


def test_metrics_match_brute_force_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "bé\n", "#|\t", "a bé\n"]
    texts = EDGE_CASE_TEXTS * 2 + [
        "".join(rng.choices(fragments, k=rng.randrange(45))) for _ in range(150)
    ]
    results = evaluate_repetition(
        make_documents_df(spark, enumerate(texts), "kept", "N_WORDS", "other")
    ).collect()
    assert len(results) == len(texts)
    for row in results:
        words = split_words(texts[row.doc_id])
        covered_positions, repeats = find_repeated_ngram_positions(
            words, 5
        ), find_maximal_repeats(words, 5)
        base_metrics = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
            row.base_failed,
        )
        assert base_metrics == compute_base_metrics(row.text)
        assert [
            position for span in row.repeat_spans for position in range(*span)
        ] == sorted(covered_positions)
        assert row.covered_chars == sum(
            len(words[position]) for position in covered_positions
        )
        assert (row.n_repeats, row.longest_repeat) == (
            len(repeats),
            max(map(len, repeats), default=0),
        )
        assert (row.text, row.other) == (texts[row.doc_id], "mine")


def test_each_threshold_filters_independently_and_preserves_passing_rows(spark):
    clean_text = make_random_text(1, 50)
    long_clean_text = make_random_text(2, 200_000)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, long_clean_text),
        (3, make_random_text(3, 49)),
        (
            4,
            f"{make_random_text(4, 20)} {make_random_text(5, 60)} {make_random_text(4, 20)}",
        ),
        (
            5,
            f"{make_random_text(6, 201)} {make_random_text(7, 5000)} {make_random_text(6, 201)}",
        ),
        (6, "again " * 100_000),
        (7, None),
    ]
    filtered_df = drop_repetitive(make_documents_df(spark, rows, "kept", "row"))
    assert filtered_df.columns == ["doc_id", "text", "kept", "row"]
    assert Counter(collect_sorted_rows(filtered_df)) == Counter(
        (*row, "mine", "mine") for row in rows[:4]
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_repetition(make_documents_df(spark, [])).collect() == []


def test_repetition_results_match_brute_force_on_sample_data(
    spark, sample_tables, sample_texts
):
    results = collect_by_key(queries.repetition_verdicts(spark, sample_tables))
    assert {key: row[:6] for key, row in results.items()} == {
        k: compute_base_metrics(t) for k, t in sample_texts.items()
    }
    assert not any(row[5] and row[6] for row in results.values())
