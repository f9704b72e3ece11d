"""Store a corpus as binary token id files that allow random access to any token without decoding others.

A store is a directory. `files` holds the token files, and `index`, written last, is a Parquet table that
records each file's position in the corpus. Each file is a sequence of little-endian 64-bit words:

    magic, serial number, document count, token count
    document ids, in ascending order
    the offset of each document's first token, followed by the token count
    the tokens, encoded as directly addressable codes

Spark's text writer appends a newline to each file and gives it a `.txt` extension. It is used because it
writes to any file system through Spark's commit protocol, so task retries do not duplicate output.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.addressable_codes import WORD_DTYPE, DirectlyAddressableCodes, encode
from linkloom.llm.batches import (
    select_texts_with_id,
    lengths_to_offsets,
    rebatch_by_bytes,
    runs,
)
from linkloom.llm.storage import with_corpus_join_hint, store, store_with_stats
from linkloom.llm.tokens import (
    ENCODE_BATCH_BYTES,
    ID_DTYPE,
    Vocabulary,
    to_binary_array,
)
from linkloom.plans.ordering import compute_running_totals

_MAGIC = b"LOOMDAC1"
_HEADER_FIELDS = ("magic", "serial", "n_docs", "n_tokens")
_DECODE_BATCH_TOKENS = 1 << 16


class TokenFile:
    """A view of one token file, backed by bytes or a memory map. Exposes `doc_ids`, `offsets` and `tokens`."""

    def __init__(self, content: bytes | memoryview | np.ndarray) -> None:
        if bytes(content[: len(_MAGIC)]) != _MAGIC:
            raise ValueError("not a token file")
        words = np.frombuffer(content, "<i8", len(content) // WORD_DTYPE.itemsize)
        num_docs = int(words[_HEADER_FIELDS.index("n_docs")])
        self.doc_ids, self.offsets, codes = np.split(
            words[len(_HEADER_FIELDS) :], [num_docs, 2 * num_docs + 1]
        )
        self.tokens = DirectlyAddressableCodes(codes.view(WORD_DTYPE))


def write_token_store(
    docs: DataFrame, vocabulary: Vocabulary, path: str, file_tokens: int = 8 << 20
) -> None:
    """Write each document's token ids and EOS token to the new directory `path`, in ascending `doc_id` order.

    Each file holds whole documents totalling about `file_tokens` tokens. A null or empty text yields only
    the EOS token. Rows with duplicate ids are all written, in deterministic order; null ids are dropped.
    Columns other than `doc_id` and `text` are ignored.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _iter_encoded_files(
            rebatch_by_bytes(batches, min(ENCODE_BATCH_BYTES, file_tokens)),
            vocabulary,
            file_tokens,
        )
        for serial, arrays in enumerate(encoded, TaskContext.get().partitionId() << 32):
            yield pa.record_batch(
                {"content": pa.array([_serialize_file(serial, *arrays)], pa.binary())}
            )

    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        select_texts_with_id(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions(*sort_keys)
    )
    contents = sorted_docs.mapInArrow(encode_partition, "content binary").select(
        F.col("content").cast("string")
    )
    contents.write.options(maxRecordsPerFile=1, compression="none").text(
        f"{path}/files"
    )

    headers = _read_files(docs.sparkSession, path).select(
        "file",
        *(
            _read_int64(_HEADER_FIELDS.index(name)).alias(name)
            for name in _HEADER_FIELDS[1:]
        ),
        _read_int64(len(_HEADER_FIELDS)).alias("first_doc_id"),
    )
    running_totals, _ = compute_running_totals(
        store(headers), ["serial"], tokens_so_far=F.col("n_tokens")
    )
    index = running_totals.selectExpr(
        "file",
        "first_doc_id",
        "n_docs",
        "tokens_so_far - n_tokens AS first_token",
        "n_tokens",
    )
    index.write.parquet(f"{path}/index")


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the (file, first_doc_id, n_docs, first_token, n_tokens) index used to locate a document or token."""
    return spark.read.parquet(f"{path}/index")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) for each document, where `start` is its token offset in the corpus."""
    index = store_with_stats(
        read_token_index(spark, path).select("file", "first_token")
    )
    files = _read_files(spark, path).join(with_corpus_join_hint(index), "file")
    return files.mapInArrow(
        _decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def _iter_encoded_files(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, file_tokens: int
) -> Iterator[list[np.ndarray]]:
    """Tokenize `batches` and yield the document ids, document lengths and token ids for each output file."""
    buffer, num_tokens = [], 0
    for batch in batches:
        token_ids, offsets = vocabulary.encode(batch["text"])
        buffer.append((batch["doc_id"].to_numpy().copy(), np.diff(offsets), token_ids))
        num_tokens += len(token_ids)
        if num_tokens >= file_tokens:
            yield [np.concatenate(chunks) for chunks in zip(*buffer, strict=True)]
            buffer, num_tokens = [], 0
    if buffer:
        yield [np.concatenate(chunks) for chunks in zip(*buffer, strict=True)]


def _serialize_file(
    serial: int, doc_ids: np.ndarray, lengths: np.ndarray, token_ids: np.ndarray
) -> bytes:
    metadata = np.concatenate(
        [[serial, len(doc_ids), len(token_ids)], doc_ids, lengths_to_offsets(lengths)]
    ).astype("<i8")
    return _MAGIC + metadata.tobytes() + encode(token_ids).tobytes()


def _read_files(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(f"{path}/files").filter("length > 0")
    return files.select(F.substring_index("path", "/", -1).alias("file"), "content")


def _read_int64(word_index: int) -> Column:
    """Decode the signed little-endian 64-bit word at `word_index` in the `content` column."""
    big_endian_bytes = (
        F.substring("content", WORD_DTYPE.itemsize * word_index + byte, 1)
        for byte in range(WORD_DTYPE.itemsize, 0, -1)
    )
    return F.conv(F.hex(F.concat(*big_endian_bytes)), 16, -10).cast("long")


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, first_token in zip(
            batch["content"], batch["first_token"].to_pylist(), strict=True
        ):
            token_file = TokenFile(memoryview(content.as_buffer()))
            for doc_slice in runs(np.diff(token_file.offsets), _DECODE_BATCH_TOKENS):
                offsets = token_file.offsets[doc_slice.start : doc_slice.stop + 1]
                token_ids = token_file.tokens.between(offsets[0], offsets[-1]).astype(
                    ID_DTYPE, copy=False
                )
                yield pa.record_batch(
                    {
                        "doc_id": token_file.doc_ids[doc_slice],
                        "start": first_token + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(token_ids, offsets - offsets[0]),
                    }
                )
