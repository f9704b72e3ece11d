"""Quality rules that detect repetition within a document using a suffix array.

A text's word-level suffixes are sorted by prefix doubling (Manber and Myers, 1993). Suffixes with a
common prefix then form one interval of the longest-common-prefix (LCP) array, and each such interval
is a repeated passage (Abouelhoda, Kurtz and Ohlebusch, 2004). The job is a single pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.batches import (
    dictionary_encode_words,
    lengths_to_offsets,
    with_text_columns,
)

# Characters that are rare in prose and frequent in markup and spam.
_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 3

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_repeats long, "
    "covered_chars long, longest_repeat long, repeat_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a document must meet to pass the repetition filter. Lengths are in words."""

    min_words: int = 50
    max_window_percent: int = 50
    min_repeat: int = 5
    max_covered_fraction: float = 0.3
    max_longest_repeat: int = 200


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics for `text` and pass/fail flags to every row. Words are split on ASCII whitespace.

    - `n_words`, `word_chars` (total code points in words) and `n_symbols`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words in three-word windows that occur more than once.
    - `base_failed`: too few words, or too many of them in such windows.
    - `n_repeats`: maximal repeats of `min_repeat` words or more that occur outside any longer repeat.
    - `repeat_spans`: the union of their occurrences, as zero-based, end-exclusive word positions.
    - `covered_chars` and `covered_fraction`: the count and fraction of `word_chars` in those spans.
    - `longest_repeat`: the length of the longest such repeat, or 0 if there is none. Occurrences may overlap.
    - `kept`: not `base_failed`, and the covered fraction and the longest repeat are within their limits.

    Rows are evaluated independently, so duplicate rows get identical results. All metrics are 0 for a
    null or empty text. A text of n words uses O(n log n) memory.
    """
    with_metrics = with_text_columns(
        docs,
        "text",
        _METRICS_SCHEMA,
        partial(_compute_metrics, min_repeat=rules.min_repeat),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_window_percent * n_words
    )
    coverage = F.col("covered_chars") / F.greatest("word_chars", F.lit(1))
    within_limits = (coverage <= rules.max_covered_fraction) & (
        F.col("longest_repeat") <= rules.max_longest_repeat
    )
    return with_metrics.withColumns(
        {
            "covered_fraction": coverage,
            "base_failed": base_failed,
            "kept": ~base_failed & within_limits,
        }
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_repetition`, with all their columns unchanged."""
    wrapped = docs.select("text", F.struct("*").alias("row"))
    return evaluate_repetition(wrapped, rules).filter("kept").select("row.*")


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP length with its predecessor. The last symbol must be unique."""
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    keys = symbols
    # Two suffixes have equal `ranks[k]` if and only if their first 2^k symbols match. Only ties are re-sorted.
    ranks: list[np.ndarray] = []
    while len(tied):
        key_order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied][key_order]
        is_group_start = np.concatenate([[True], np.diff(keys[key_order]) != 0, [True]])
        rank = ranks[-1].copy() if ranks else np.empty(size, np.int32)
        rank[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_group_start[:-1], tied, 0)
        )
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        keys = (
            rank[suffix_array[tied]].astype(np.int64) * size
            + rank[suffix_array[tied] + (1 << len(ranks))]
        )
        ranks.append(rank)

    match_indices = np.flatnonzero(np.diff(symbols[suffix_array]) == 0)
    left = suffix_array[match_indices]
    right = suffix_array[match_indices + 1]
    prefix_lengths = np.zeros(len(match_indices), np.int64)
    for level in reversed(range(len(ranks))):
        prefix_lengths += (
            ranks[level][left + prefix_lengths] == ranks[level][right + prefix_lengths]
        ) << level
    lcp = np.zeros(size, np.int32)
    lcp[match_indices + 1] = prefix_lengths
    return suffix_array, lcp


def find_maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (start, length, interval) arrays for repeat occurrences not contained in a longer repeat's occurrence.

    The innermost LCP interval around a suffix is the longest repeat that starts there. It is maximal
    unless the preceding suffix in the text extends it. `interval` is the interval's start index in the
    suffix array; occurrences with the same length and `interval` are the same passage.
    """
    suffix_array, lcp = build_suffix_array(symbols)
    rank = np.empty_like(suffix_array)
    rank[suffix_array] = np.arange(len(suffix_array))
    repeat_lengths = np.maximum(lcp, np.append(lcp[1:], 0))[rank]
    starts = np.flatnonzero(
        (repeat_lengths >= min_length) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    return (
        starts,
        repeat_lengths[starts],
        _find_lcp_interval_starts(lcp, rank[starts], repeat_lengths[starts]),
    )


def _find_lcp_interval_starts(
    lcp: np.ndarray, indices: np.ndarray, depths: np.ndarray
) -> np.ndarray:
    """For each index, find the nearest index at or before it whose LCP is below the corresponding depth."""
    # Sparse table for range minimum queries: `minima[k]` holds the minimum of the 2^k values ending at each index.
    minima = [lcp]
    while (minima[-1][indices] >= depths).any():
        minima.append(
            np.minimum(minima[-1], np.roll(minima[-1], 1 << (len(minima) - 1)))
        )
    for level in reversed(range(len(minima))):
        indices = indices - ((minima[level][indices] >= depths) << level)
    return indices


def _coverage_mask(size: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any span."""
    ends = np.zeros(size, np.int64)
    ends[starts] = starts + lengths
    return np.maximum.accumulate(ends) > np.arange(size)


def _compute_metrics(
    texts: pa.Array, min_repeat: int
) -> dict[str, pa.Array | np.ndarray]:
    """Compute a batch's metrics with one suffix array. Texts use disjoint alphabets, so repeats never cross texts."""
    doc_indices, word_ids, vocabulary = dictionary_encode_words(texts)
    n_words = np.bincount(doc_indices, minlength=len(texts))
    sentinel = len(vocabulary)
    word_ids = np.insert(word_ids, np.cumsum(n_words), sentinel)
    doc_indices = np.repeat(np.arange(len(texts)), n_words + 1)
    doc_starts = lengths_to_offsets(n_words + 1)[:-1]
    word_lengths = np.append(pc.utf8_length(vocabulary).to_numpy(), 0)[word_ids]

    starts, lengths, intervals = find_maximal_repeats(
        doc_indices * (sentinel + 1) + word_ids, min(min_repeat, _WINDOW_WORDS)
    )
    in_windows = _coverage_mask(
        len(doc_indices),
        starts[lengths >= _WINDOW_WORDS],
        lengths[lengths >= _WINDOW_WORDS],
    )
    starts, lengths, intervals = (
        values[lengths >= min_repeat] for values in (starts, lengths, intervals)
    )
    in_repeats = _coverage_mask(len(doc_indices), starts, lengths)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, doc_indices[starts], lengths)
    _, unique_indices = np.unique(
        intervals * len(doc_indices) + lengths, return_index=True
    )

    span_bounds = np.flatnonzero(np.diff(in_repeats, prepend=False))
    positions = span_bounds - doc_starts[doc_indices[span_bounds]]
    spans = pa.StructArray.from_arrays(
        [positions[::2], positions[1::2]], ["start", "end"]
    )
    span_counts = np.bincount(doc_indices[span_bounds[::2]], minlength=len(texts))
    text_bytes = texts.cast(pa.large_binary()).to_pylist()
    return {
        "n_words": n_words,
        "word_chars": np.add.reduceat(word_lengths, doc_starts),
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, _SYMBOLS)) for text in text_bytes]
        ),
        "n_dup_lines": np.array([_count_duplicate_lines(text) for text in text_bytes]),
        "n_repeat_words": np.add.reduceat(in_windows, doc_starts),
        "n_repeats": np.bincount(
            doc_indices[starts[unique_indices]], minlength=len(texts)
        ),
        "covered_chars": np.add.reduceat(word_lengths * in_repeats, doc_starts),
        "longest_repeat": longest_repeat,
        "repeat_spans": pa.ListArray.from_arrays(
            lengths_to_offsets(span_counts), spans
        ),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
