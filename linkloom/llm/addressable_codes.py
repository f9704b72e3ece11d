"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Level 0 stores the low-order bits of every value. Its bitmap holds continuation bits, and the number of set
bits before a value (its rank) is its index in the next level. A directory of cumulative counts gives
constant-time rank queries, so a lookup takes a few reads per level without decoding adjacent values.

The encoding is a sequence of little-endian 64-bit words: the number of levels, a (width, count) pair for each,
then each level's chunks, followed in all but the last level by its bitmap and its rank directory.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WORD_DTYPE = np.dtype("<u8")

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS

# Bit packing makes 64 passes over its rows, so size each batch to fit in the CPU cache.
_PACK_ROWS = 1 << 12


def encode(values: np.ndarray) -> np.ndarray:
    """Encode unsigned integers of up to 32 bits, using the chunk widths that minimise the encoded size."""
    widths = optimal_chunk_widths(values)
    header, body = [len(widths)], []
    for level, width in enumerate(widths, 1):
        header += [width, len(values)]
        body.append(_pack_bits(values & ((1 << width) - 1), width))
        if level < len(widths):
            values = values >> width
            bitmap_bytes = np.packbits(values != 0, bitorder="little")
            bitmap = np.pad(
                bitmap_bytes,
                (0, _count_blocks(len(values)) * _BLOCK_BITS // 8 - len(bitmap_bytes)),
            ).view(WORD_DTYPE)
            block_popcounts = (
                np.bitwise_count(bitmap)
                .reshape(-1, _BLOCK_WORDS)
                .sum(axis=1, dtype=WORD_DTYPE)
            )
            body += [bitmap, np.cumsum(block_popcounts) - block_popcounts]
            values = values.compress(values != 0)
    return np.concatenate([np.array(header, WORD_DTYPE), *body])


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Return the chunk widths that minimise the encoded size, including bitmaps and rank directories."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    count_wider_than = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, max_bits)),
    ]
    overhead_bits = 1 + 64 / _BLOCK_BITS
    best_by_start_bit = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        best_by_start_bit[low] = min(
            (
                count_wider_than[low] * (high - low + overhead_bits * (high < max_bits))
                + cost,
                [high - low, *widths],
            )
            for high, (cost, widths) in best_by_start_bit.items()
        )
    return best_by_start_bit[0][1]


@dataclass(frozen=True)
class _Level:
    width: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        word_indices = bit_offsets >> 6
        shifts = (bit_offsets & 63).view(np.uint64)
        combined = (self.chunks[word_indices] >> shifts) | (
            self.chunks[word_indices + 1] << (64 - shifts)
        )
        return combined.astype(np.uint32) & ((1 << self.width) - 1)

    def chunks_between(self, start: int, end: int) -> np.ndarray:
        """Unpack chunks in [start, end). Eight chunks fill `width` bytes, so every eighth shares a stride and shift."""
        first_row = start // 8
        num_rows = -(-end // 8) - start // 8
        chunks = np.empty((num_rows, 8), np.uint32)
        for i in range(8):
            byte_offset, shift = divmod(i * self.width, 8)
            chunks[:, i] = (
                np.ndarray(
                    num_rows,
                    WORD_DTYPE,
                    self.chunks,
                    first_row * self.width + byte_offset,
                    self.width,
                )
                >> shift
            )
        return chunks.ravel()[start - 8 * first_row : end - 8 * first_row] & (
            (1 << self.width) - 1
        )

    def goes_on_between(self, start: int, end: int) -> np.ndarray:
        continuation_bits = np.unpackbits(
            self.bitmap.view(np.uint8)[start // 8 : -(-end // 8)], bitorder="little"
        )
        return continuation_bits[start % 8 :][: end - start].view(bool)

    def goes_on(self, indices: np.ndarray) -> np.ndarray:
        return (self.bitmap[indices >> 6] >> (indices & 63).view(np.uint64)) & 1 == 1

    def rank(self, indices: np.ndarray) -> np.ndarray:
        blocks, bit_offsets = np.divmod(indices, _BLOCK_BITS)
        bits_before = np.clip(
            bit_offsets[:, None] - np.arange(0, _BLOCK_BITS, 64), 0, 64
        ).view(np.uint64)
        prefix_words = self.bitmap.reshape(-1, _BLOCK_WORDS)[blocks] << (
            64 - bits_before
        )
        return (
            self.directory[blocks] + np.bitwise_count(prefix_words).sum(axis=1)
        ).astype(np.int64)


class DirectlyAddressableCodes:
    """A zero-copy view of encoded integers. `words` may be a memory-mapped file."""

    def __init__(self, words: np.ndarray) -> None:
        level_headers = words[1 : 1 + 2 * int(words[0])].reshape(-1, 2).tolist()
        remaining = words[1 + 2 * len(level_headers) :]
        self._size = level_headers[0][1]
        self._levels = []
        for level, (width, count) in enumerate(level_headers, 1):
            num_blocks = _count_blocks(count) if level < len(level_headers) else 0
            section_sizes = [
                -(-count // 64) * width + 1,
                num_blocks * _BLOCK_WORDS,
                num_blocks,
            ]
            *sections, remaining = np.split(remaining, np.cumsum(section_sizes))
            self._levels.append(_Level(width, *sections))

    def __len__(self) -> int:
        return self._size

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Decode the values at arbitrary positions, reading each independently."""
        indices = np.asarray(positions, np.int64)
        if len(indices):
            self._require_within(indices.min(), indices.max())
        return self._read(indices)

    def between(self, start: int, end: int) -> np.ndarray:
        """Decode values in [start, end). They are contiguous in every level, so one rank query per level suffices."""
        if end <= start:
            return np.empty(0, np.uint32)
        self._require_within(start, end - 1)
        return self._read_range(int(start), int(end))

    def _require_within(self, min_index: int, max_index: int) -> None:
        if min_index < 0 or max_index >= self._size:
            raise IndexError(f"positions must lie between 0 and {self._size - 1}")

    def _read(self, indices: np.ndarray, depth: int = 0) -> np.ndarray:
        level = self._levels[depth]
        values = level.chunks_at(indices)
        if len(level.bitmap) and len(
            continued := np.flatnonzero(level.goes_on(indices))
        ):
            values[continued] |= (
                self._read(level.rank(indices[continued]), depth + 1) << level.width
            )
        return values

    def _read_range(self, start: int, end: int, depth: int = 0) -> np.ndarray:
        level = self._levels[depth]
        values = level.chunks_between(start, end)
        if len(level.bitmap) and len(
            continued := np.flatnonzero(level.goes_on_between(start, end))
        ):
            next_start = level.rank(np.array([start])).item()
            values[continued] |= (
                self._read_range(next_start, next_start + len(continued), depth + 1)
                << level.width
            )
        return values


def _count_blocks(num_bits: int) -> int:
    return -(-num_bits // _BLOCK_BITS)


def _pack_bits(chunks: np.ndarray, width: int) -> np.ndarray:
    """Pack each group of 64 chunks into `width` words. A trailing padding word keeps two-word reads in bounds."""
    rows = np.pad(chunks, (0, -len(chunks) % 64)).reshape(-1, 64)
    packed_batches = (
        _pack_rows(rows[start : start + _PACK_ROWS], width)
        for start in range(0, len(rows), _PACK_ROWS)
    )
    return np.concatenate([*packed_batches, np.zeros(1, WORD_DTYPE)])


def _pack_rows(rows: np.ndarray, width: int) -> np.ndarray:
    words = np.zeros((width + 1, len(rows)), WORD_DTYPE)
    for i, column in enumerate(rows.T):
        word_index, shift = divmod(i * width, 64)
        column_u64 = column.astype(WORD_DTYPE)
        words[word_index] |= column_u64 << shift
        words[word_index + 1] |= column_u64 >> (64 - shift)
    return words[:-1].T.ravel()
