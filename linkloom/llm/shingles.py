"""Hashed word shingling and exact Jaccard clustering within a batch of shingle sets."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from linkloom.llm.batches import dictionary_encode_words, lengths_to_offsets

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Above this document frequency, a shingle is cheaper to count with a matrix product than pair by pair.
_RARE_SHINGLE_THRESHOLD = 16
_PRODUCT_COLUMNS = 1024


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `width` words as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words yields
    one shingle, and a text with no words yields none.
    """
    text_indices, word_ids, words = dictionary_encode_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.cast(pa.large_binary()).to_pylist()),
        np.uint64,
    )
    word_counts = np.bincount(text_indices, minlength=len(texts))
    padded = np.insert(
        word_hashes[word_ids], np.repeat(np.cumsum(word_counts), width - 1), 0
    )
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        window_hashes = (
            window_hashes * GOLDEN_GAMMA + padded[offset : offset + len(window_hashes)]
        )
    window_hashes = mix64(window_hashes)

    sets = []
    for start, count in zip(
        lengths_to_offsets(word_counts + width - 1).tolist(),
        word_counts.tolist(),
        strict=False,
    ):
        sorted_hashes = np.sort(
            window_hashes[start : start + max(count - width + 1, min(count, 1))]
        )
        is_first = np.ones(len(sorted_hashes), bool)
        is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
        sets.append(sorted_hashes[is_first])
    return sets


def cluster_by_jaccard(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Label each non-empty set with the lowest index in its connected component (Jaccard >= `threshold`)."""
    sizes = np.array([len(shingles) for shingles in sets])
    numerator = threshold.numerator
    denominator = threshold.denominator
    min_overlap = -(
        -np.arange(2 * sizes.max() + 1) * numerator // (numerator + denominator)
    ).astype(np.int32)
    overlaps = _pairwise_intersection_sizes(sets, sizes)
    cluster_ids = np.full(len(sets), -1)
    for seed in range(len(sets)):
        frontier = np.array([seed] if cluster_ids[seed] < 0 else [], int)
        while len(frontier):
            cluster_ids[frontier] = seed
            is_similar = (
                overlaps[frontier] >= min_overlap[sizes[frontier, None] + sizes]
            )
            frontier = np.flatnonzero(is_similar.any(axis=0) & (cluster_ids < 0))
    return cluster_ids


def _pairwise_intersection_sizes(
    sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are meaningful."""
    num_sets = len(sets)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(num_sets), sizes)[order]
    offsets = np.flatnonzero(
        np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
    )
    frequencies = np.diff(offsets)
    is_common = np.repeat(frequencies > _RARE_SHINGLE_THRESHOLD, frequencies)

    overlaps = np.zeros((num_sets, num_sets), np.int32)
    remaining_occurrences = np.repeat(offsets[1:] - 1, frequencies) - np.arange(
        len(shingles)
    )
    positions, gap = np.flatnonzero(~is_common), 1
    while len(positions := positions[remaining_occurrences[positions] >= gap]):
        np.add.at(
            overlaps.ravel(),
            set_ids[positions] * num_sets + set_ids[positions + gap],
            np.int32(1),
        )
        gap += 1
    overlaps += overlaps.T

    set_ids = set_ids[is_common]
    frequencies = frequencies[frequencies > _RARE_SHINGLE_THRESHOLD]
    offsets = lengths_to_offsets(frequencies)
    for start in range(0, len(frequencies), _PRODUCT_COLUMNS):
        block_freqs = frequencies[start : start + _PRODUCT_COLUMNS]
        incidence = np.zeros((num_sets, len(block_freqs)), np.float32)
        incidence[
            set_ids[offsets[start] : offsets[start + len(block_freqs)]],
            np.repeat(np.arange(len(block_freqs)), block_freqs),
        ] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps
