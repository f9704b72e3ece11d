"""Encode texts as token ids using a pretrained tokenizer from the `tokenizers` library."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from linkloom.llm.batches import lengths_to_offsets, iter_text_slices

# Element type of binary `ids` columns, which a data loader can view without copying.
ID_DTYPE = np.dtype("<u4")

# Larger batches amortize the cost of appending to the word cache.
ENCODE_BATCH_BYTES = 3 << 20

_DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
_REMEMBERED_BYTES = 32 << 20
_SLOT_BITS = 22
_WORDS_PER_LOOKUP = 1 << 15
_WORDS_PER_CALL = 256
_BYTES_PER_CALL = 1 << 16

# Possible UTF-8 lead bytes of control and whitespace characters.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

# Newlines and punctuation, which never share a token with a preceding letter.
_PUNCTUATION = b"\n!\"'()*,-./:;?[]"
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer, the EOS id appended to each document, and the smallest dtype that fits all token ids."""

    shared: Broadcast
    encoder_type: type[_TextEncoder]
    end_id: int
    narrow_type: np.dtype

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, end_id: int = 0
    ) -> Vocabulary:
        """Load a tokenizer file (default: the byte-level BPE in `$TOKENIZER_DIR`). Only the driver needs the file."""
        definition = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER_FILE)
        ).read_text("utf-8")
        narrow_type = np.min_scalar_type(
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        )
        encoder_type = (
            _WordEncoder
            if _is_plain_byte_level_bpe(json.loads(definition))
            else _TextEncoder
        )
        return cls(
            spark.sparkContext.broadcast({"definition": definition}),
            encoder_type,
            end_id,
            narrow_type,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the per-text offsets."""
        # Workers cache broadcast values across tasks, so an encoder stored here is reused.
        state = self.shared.value
        if "encoder" not in state:
            state["encoder"] = self.encoder_type(state["definition"], self.narrow_type)
        ids, offsets = state["encoder"].encode(texts.cast(pa.large_string()))
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one element per slice of `values` between consecutive offsets."""
    return _sliced(
        pa.large_binary(), pa.py_buffer(values), offsets * values.itemsize
    ).cast(pa.binary())


class _TextEncoder:
    """Encoder that passes whole texts to the tokenizer."""

    def __init__(self, definition: str, narrow_type: np.dtype) -> None:
        self._definition = definition
        self._narrow_type = narrow_type

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Default to single-threaded tokenization, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunks = [np.empty(0, self._narrow_type)]
        lengths = []
        for batch_slice in iter_text_slices(texts, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            lengths += map(len, id_lists)
            chunks.append(np.fromiter(chain.from_iterable(id_lists), self._narrow_type))
        return np.concatenate(chunks), lengths_to_offsets(np.array(lengths, np.int64))


class _WordEncoder(_TextEncoder):
    """Encoder that caches token ids by word on each worker, producing the same ids several times faster."""

    def __init__(self, definition: str, narrow_type: np.dtype) -> None:
        super().__init__(definition, narrow_type)
        self._memory = _WordCache()

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token's text, indexed by token id."""
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        return np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)], np.int32
        )

    @cached_property
    def _starts_word(self) -> np.ndarray:
        """Byte lookup table: whether splitting before a space followed by this byte preserves the token ids."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return ~np.isin(
            np.arange(256),
            [
                *_WHITESPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added_tokens),
            ],
        )

    @cached_property
    def _is_mark(self) -> bytes:
        """Byte lookup table: whether the byte is in `_PUNCTUATION` and absent from all added tokens."""
        added_bytes = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ).encode()
        return bytes(
            byte in _PUNCTUATION and byte not in added_bytes for byte in range(256)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        offsets, data = _get_offsets_and_bytes(texts)
        is_boundary = self._word_starts(data)
        is_boundary[self._mark_cuts(data)] = True
        # Trailing whitespace in one text is not a prefix of the next text's first word.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _sliced(texts.type, pa.py_buffer(data), word_offsets)
        id_offsets, ids = _get_offsets_and_bytes(
            self._memory.ids_of(words, self._encode_words)
        )
        return (
            ids.view(self._narrow_type),
            id_offsets[np.searchsorted(word_offsets, offsets)]
            // self._narrow_type.itemsize,
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_word_start = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_word_start[spaces] = self._starts_word[data[spaces + 1]]
        return is_word_start

    def _mark_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return offsets that split words from adjacent punctuation, so punctuated variants share a cache entry."""
        punctuation = 1 + np.flatnonzero(
            np.frombuffer(data[1:-1].tobytes().translate(self._is_mark), bool)
        )
        # The last newline before a word is a separate token.
        newlines = punctuation[
            (data[punctuation] == ord("\n")) & self._starts_word[data[punctuation + 1]]
        ]
        return np.concatenate(
            [punctuation[_IS_LETTER[data[punctuation - 1]]], newlines, newlines + 1]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Words are tokenized together where safe, then separated by byte offset."""
        offsets, data = _get_offsets_and_bytes(words)
        is_chunk_start = ~self._word_starts(data)[offsets]
        is_chunk_start[::_WORDS_PER_CALL] = True
        is_chunk_start[:-1] |= np.diff(offsets) == 1
        ids, _ = super().encode(
            _sliced(words.type, pa.py_buffer(data), offsets[is_chunk_start])
        )
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


class _WordCache:
    """Cache of token ids for recent words, with constant-time lookup and eviction of unused entries.

    Each word hashes to a slot that points to the last entry inserted there. Lookups compare the full
    word, so a hash collision costs an extra tokenizer call but never returns incorrect ids.
    """

    def __init__(self) -> None:
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._clear()

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return each word's token ids as a `large_binary` value, calling `encode` on deduplicated cache misses."""
        entry_indices = np.empty(len(words), np.int32)
        for start in range(0, len(words), _WORDS_PER_LOOKUP):
            batch_slice = slice(start, start + _WORDS_PER_LOOKUP)
            entry_indices[batch_slice] = self._find(words[batch_slice])
        if len(misses := np.flatnonzero(entry_indices == 0)):
            new_words = words.take(misses).dictionary_encode()
            entry_indices[misses] = len(self._words) + new_words.indices.to_numpy()
            self._add(new_words.dictionary, encode(new_words.dictionary))
        ids = self._ids.take(entry_indices)
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._make_room()
        return ids

    def _clear(self) -> None:
        # Entry 0 holds the empty word and serves as the cache miss sentinel.
        self._words, self._ids = pa.array([""], pa.large_string()), pa.array(
            [b""], pa.large_binary()
        )
        self._used = np.zeros(1, bool)
        self._slots.fill(0)

    def _find(self, words: pa.Array) -> np.ndarray:
        entry_indices = self._slots.take(_hash_to_slots(words))
        entry_indices *= pc.equal(self._words.take(entry_indices), words).to_numpy(
            zero_copy_only=False
        )
        self._used[entry_indices] = True
        return entry_indices

    def _add(self, words: pa.Array, ids: pa.Array) -> None:
        self._slots[_hash_to_slots(words)] = len(self._words) + np.arange(len(words))
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, ids.cast(pa.large_binary())])
        self._used = np.pad(self._used, (0, len(words)))

    def _make_room(self) -> None:
        """Evict entries, retaining only those with a hit since insertion, up to half the cache capacity."""
        words, ids = self._words, self._ids
        hit_indices = 1 + np.flatnonzero(self._used[1:])
        sizes = sum(
            pc.binary_length(values).to_numpy()[hit_indices] + 8
            for values in (words, ids)
        )
        retained_indices = hit_indices[np.cumsum(sizes) <= _REMEMBERED_BYTES // 2]
        self._clear()
        self._add(words.take(retained_indices), ids.take(retained_indices))


def _hash_to_slots(words: pa.Array) -> np.ndarray:
    """Map each word to a cache slot by hashing its length and its first and last eight bytes."""
    offsets, data = _get_offsets_and_bytes(words)
    lengths = np.diff(offsets).view(np.uint64)
    byte_windows = np.ndarray(len(data) + 9, "<u8", np.pad(data, 8), strides=1)
    excess_bits = 64 - 8 * np.minimum(lengths, 8)
    prefixes = byte_windows[offsets[:-1] + 8] << excess_bits
    suffixes = byte_windows[offsets[1:]] >> excess_bits
    hashes = (
        prefixes * 0x9E3779B97F4A7C15
        + suffixes * 0xBF58476D1CE4E5B9
        + lengths * 0x94D049BB133111EB
    )
    return (hashes >> (64 - _SLOT_BITS)).view(np.int64)


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE, whose tokens never cross word boundaries."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    return (
        (pre_tokenizer.get("type"), model.get("type"), definition["normalizer"])
        == ("ByteLevel", "BPE", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    )


def _get_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and data bytes of a `large_string` or `large_binary` array."""
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def _sliced(kind: pa.DataType, data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        kind, len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), data]
    )
