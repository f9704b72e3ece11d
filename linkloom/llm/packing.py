"""Pack documents into training sequences by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

A document is split only if it exceeds the sequence capacity. The pieces are hash-partitioned into pools
of bounded size in the job's only shuffle. Within a pool, each sequence starts with the longest remaining
piece, and a subset-sum over the remaining lengths fills it as closely as possible.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.batches import (
    select_texts_with_id,
    lengths_to_offsets,
    release_memory,
    rebatch_by_bytes,
)
from linkloom.llm.tokens import (
    ENCODE_BATCH_BYTES,
    ID_DTYPE,
    Vocabulary,
    to_binary_array,
)
from linkloom.plans.settings import get_shuffle_partitions

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_BYTES_PER_DOCUMENT = 64


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 1024,
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `capacity` tokens.

    Returns one row per piece: (doc_id, start, length, doc_tokens, ids, sequence_id, offset).
    `doc_tokens` counts the document's tokens including the end token, and each token belongs to exactly
    one piece. `start` is the piece's token offset in its document and `offset` its offset in its sequence.
    `ids` holds the token ids as little-endian 32-bit integers. Sequence ids are unique but may have gaps.
    A task packs about `pool_bytes` of text at a time; larger pools leave less padding.

    The result is independent of row order and partitioning. A null or empty text produces only the
    end token. Duplicate rows are each packed, rows with a null id are dropped, and columns other
    than `doc_id` and `text` are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    texts = select_texts_with_id(docs)
    total_bytes = texts.agg(
        F.sum(F.octet_length("text").cast("long") + _BYTES_PER_DOCUMENT)
    ).first()[0]
    num_pools = math.ceil((total_bytes or 1) / pool_bytes)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, ENCODE_BATCH_BYTES):
            yield _split_documents(
                batch["doc_id"].to_numpy(), *vocabulary.encode(batch["text"]), capacity
            )

    def pack_pieces(pieces: pa.Table) -> pa.Table:
        release_memory()
        return _pack_pool(pieces.drop_columns("pool"), vocabulary.narrow_type, capacity)

    pool_id = F.pmod(F.xxhash64("doc_id", "start"), num_pools).cast("int")
    return (
        texts.mapInArrow(tokenize_and_split, _PIECES_SCHEMA)
        .withColumn("pool", pool_id)
        # Assign pools to partitions round-robin. Hash partitioning would give some tasks several and others none.
        .repartitionById(
            min(num_pools, get_shuffle_partitions(docs.sparkSession)), "pool"
        )
        .groupBy("pool")
        .applyInArrow(pack_pieces, f"{_PIECES_SCHEMA}, sequence_id long, offset long")
        .withColumn("sequence_id", F.col("sequence_id") * num_pools + pool_id)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into (sequence_id, doc_ids, lengths, ids) rows, with both arrays ordered by offset.

    A sequence is padded to `capacity` unless its length is a power of two, which already batches well.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("tokens")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    target_bytes = (
        F.when(F.bit_count("tokens") == 1, F.col("tokens")).otherwise(capacity)
        * ID_DTYPE.itemsize
    )
    padded_ids = F.rpad(
        token_ids,
        target_bytes.cast("int"),
        F.lit(pad_id.to_bytes(ID_DTYPE.itemsize, "little")),
    )
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        padded_ids.alias("ids"),
    )


def solve_subset_sum(
    max_total: int, lengths: Iterable[int], available: Mapping[int, int]
) -> Counter[int]:
    """Return how many `available` pieces of each length give the largest total not exceeding `max_total`.

    Bit t of `reachable` is set if some subset sums to t. Pieces of one length are added in groups of
    1, 2, 4 and so on (binary splitting), which can form every count. Ties favor earlier `lengths`.
    """
    mask = (2 << max_total) - 1
    reachable, history = 1, []
    for length in lengths:
        remaining = min(available[length], max_total // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            history.append((reachable, length, group_size))
            reachable |= (reachable << length * group_size) & mask
            remaining = remaining - group_size
            group_size = group_size * 2
        if reachable >> max_total:
            break

    total = reachable.bit_length() - 1
    counts = Counter()
    for prev_reachable, length, group_size in reversed(history):
        if not (prev_reachable >> total) & 1:
            counts[length] += group_size
            total -= length * group_size
    return counts


def pack_minimum_slack(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Pack all `lengths` by minimum bin slack, yielding the piece lengths of each sequence."""
    available = Counter(lengths)
    sorted_lengths = sorted(available)
    while sorted_lengths:
        longest = sorted_lengths[-1]
        slack = capacity - longest
        available[longest] -= 1
        counts = solve_subset_sum(
            slack,
            reversed(sorted_lengths[: bisect_right(sorted_lengths, slack)]),
            available,
        )
        available[longest] += 1
        counts[longest] += 1
        # This packing pattern stays optimal as long as enough pieces remain to repeat it.
        num_repeats = min(
            available[length] // count for length, count in counts.items()
        )
        for length, count in counts.items():
            available[length] -= count * num_repeats
            if not available[length]:
                del sorted_lengths[bisect_right(sorted_lengths, length) - 1]
        yield from [sorted(counts.elements(), reverse=True)] * num_repeats


def _split_documents(
    doc_ids: np.ndarray, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    """Split each document into full sequences and a remainder. Token ids keep their narrow dtype for the shuffle."""
    doc_tokens = np.diff(offsets)
    piece_counts = -(-doc_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(doc_ids)), piece_counts)
    starts = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    ) * capacity
    return pa.record_batch(
        {
            "doc_id": doc_ids[doc_indices],
            "start": starts,
            "length": np.minimum(doc_tokens[doc_indices] - starts, capacity),
            "doc_tokens": doc_tokens[doc_indices],
            "ids": to_binary_array(
                token_ids, np.append(offsets[doc_indices] + starts, len(token_ids))
            ),
        }
    )


def _pack_pool(pool: pa.Table, narrow_dtype: np.dtype, capacity: int) -> pa.Table:
    """Pack one pool and return its pieces in packed order, with sequence ids starting at 0."""
    pool = pool.sort_by([(name, "descending") for name in pool.column_names])
    lengths = pool["length"].to_pylist()
    rows_by_length = defaultdict(list)
    for row_index, length in enumerate(lengths):
        rows_by_length[length].append(row_index)
    sequences = list(pack_minimum_slack(lengths, capacity))
    packed = pool.take(
        [rows_by_length[length].pop() for sequence in sequences for length in sequence]
    )

    piece_counts = np.array([len(sequence) for sequence in sequences])
    sequence_ids = np.repeat(np.arange(len(sequences)), piece_counts)
    offsets = lengths_to_offsets(packed["length"].to_numpy())
    token_ids = np.frombuffer(b"".join(packed["ids"].to_pylist()), narrow_dtype).astype(
        ID_DTYPE
    )
    return (
        packed.drop_columns("ids")
        .append_column("ids", to_binary_array(token_ids, offsets))
        .append_column("sequence_id", pa.array(sequence_ids))
        .append_column(
            "offset",
            pa.array(
                offsets[:-1] - offsets[lengths_to_offsets(piece_counts)[sequence_ids]]
            ),
        )
    )
