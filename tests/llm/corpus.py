"""Synthetic test data and reference implementations for the corpus operators."""

from __future__ import annotations

import itertools
import random
import struct
import zlib
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two  words ",
    "Ünï cödé 😀 文字\x00 \x1cmixed IN\r\nÜnï cödé 😀 文字\x00",
    "it's  <|endoftext|> after\n\n  all ",
]


def make_random_text(seed: int, num_words: int) -> str:
    """Generate a text of random words with a negligible probability of duplicates."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7))
        for _ in range(num_words)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]], *extra_cols: str
) -> DataFrame:
    """Build a (doc_id, text) DataFrame, adding `extra_cols` as constant columns to test name collisions."""
    return frame(spark, rows, "doc_id bigint, text string").withColumns(
        {name: F.lit("mine") for name in extra_cols}
    )


def pack_ids(token_ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def checksum(token_ids: Sequence[int]) -> int:
    return zlib.crc32(pack_ids(token_ids))


def ngrams(words: Sequence, ngram_size: int) -> list[tuple]:
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return set(ngrams(words, min(shingle_size, len(words)))) if words else set()


def jaccard_groups(
    texts: Mapping[int, str | None], shingle_size: int, similarity: str
) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and the minimum id in its connected component, using all-pairs Jaccard."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    components, threshold = {doc_id: {doc_id} for doc_id in shingle_sets}, Fraction(
        similarity
    )
    for left_id, right_id in itertools.combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
        if overlap and overlap >= threshold * (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - overlap
        ):
            merged = components[left_id] | components[right_id]
            components |= dict.fromkeys(merged, merged)
    return {
        doc_id: (len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    }
