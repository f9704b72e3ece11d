"""Tests for containment search against a brute-force comparison of all document and benchmark item pairs."""

import random
import re
from collections import Counter

import pytest

from linkloom.llm import queries
from linkloom.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import frame, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    ngrams,
)


def make_benchmark_df(spark, items):
    return frame(spark, items, queries.SCHEMAS["benchmark"])


def expected_containment(texts, items):
    doc_ngrams, item_ngrams = (
        {
            key: set(ngrams(re.findall(r"[^\W_]+", (text or "").lower()), 5))
            for key, text in rows
        }
        for rows in (texts, items)
    )
    return sorted(
        (doc_id, item_id, len(item & doc), len(item), len(item & doc) / len(item))
        for doc_id, doc in doc_ngrams.items()
        for item_id, item in item_ngrams.items()
        if item and 5 * len(item & doc) >= 4 * len(item)
    )


@pytest.mark.usefixtures("as_if_huge")
def test_containment_threshold_is_exact_for_all_item_sizes(spark):
    rng = random.Random(1)
    items = [
        make_random_text(size, size)
        for size in (4, 5, 6, 9, 14, 19, 20, 35, 36, 80, 400)
    ]
    items += [
        f"which of the following is true {make_random_text(seed, 12)}"
        for seed in range(500, 510)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{make_random_text(1000, 60_000)} {items[4].upper().replace(' ', '!!  ')}",
        " ".join(items),
    ]
    for seed in range(2000, 2300):
        words = rng.choice(items).split()
        prefix = " ".join(words[: round(len(words) * rng.uniform(0.7, 1.1))])
        texts.append(
            f"which of the following is true {make_random_text(seed, seed % 50)} {prefix} {prefix}"
        )
    texts = list(enumerate([*texts, *items]))
    items = list(enumerate([*items, items[4], None, ""]))

    docs_df = make_documents_df(
        spark, [*texts, *texts[:20]], "hash", "item_id", "words"
    )
    expected = expected_containment(texts, items)
    assert len(expected) > 150 and min(row[-1] for row in expected) == 0.8
    assert (
        collect_sorted_rows(
            find_contamination(docs_df, make_benchmark_df(spark, [*items, *items[:5]]))
        )
        == expected
    )


def test_drops_contaminated_rows_and_preserves_clean_rows(spark):
    item = make_random_text(1, 20)
    clean_rows = [
        (1, make_random_text(2, 50)),
        (1, make_random_text(2, 50)),
        (2, None),
        (3, ""),
    ]
    docs_df = make_documents_df(
        spark, [*clean_rows, (4, f"see {item}."), (None, item)], "containment"
    )
    filtered_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, item), (None, make_random_text(2, 50))])
    )
    assert Counter(collect_sorted_rows(filtered_df)) == Counter(
        (*row, "mine") for row in clean_rows
    )


def test_empty_benchmark_returns_no_matches(spark):
    assert (
        find_contamination(
            make_documents_df(spark, [(1, make_random_text(1, 9))]),
            make_benchmark_df(spark, []),
        ).collect()
        == []
    )


def test_benchmark_leaks_match_brute_force_on_sample_data(
    spark, sample_tables, sample_texts
):
    items = collect_sorted_rows(
        queries.read_corpus_table(spark, sample_tables, "benchmark")
    )
    assert collect_sorted_rows(
        queries.benchmark_leaks(spark, sample_tables)
    ) == expected_containment(sample_texts.items(), items)
