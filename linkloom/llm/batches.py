"""Process a text column in Python in size-bounded batches, so that task memory does not grow with input size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_BYTES = 1 << 20

# Per-row overhead added to the text size, so that a batch of empty strings is still bounded.
_ROW_OVERHEAD_BYTES = 64


def sanitize_text(column: str = "text") -> Column:
    """Cast the column to a non-null string, replacing invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select (doc_id, text) from rows with a non-null ID, for operators whose output references documents."""
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    return docs_with_id.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that does not collide with input columns."""
    return f"_{prefix}_{uuid.uuid4().hex}"


def runs(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices, each exceeding `target_size` by less than the size of its last row."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(offsets // target_size, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def iter_text_slices(
    texts: pa.Array, target_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Iterate over slices that each cover about `target_bytes` bytes of text."""
    return runs(pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, target_bytes)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `target_bytes` bytes in its `text` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], target_bytes):
            yield batch[row_slice]
            release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_text_columns(
    df: DataFrame,
    input_col: str,
    schema_ddl: str,
    batch_fn: Callable[[pa.Array], dict[str, pa.Array | np.ndarray]],
) -> DataFrame:
    """Add the `schema_ddl` columns by applying `batch_fn` to batches of text. Only `input_col` leaves the JVM."""
    schema = StructType.fromDDL(schema_ddl)
    names = schema.names

    @F.arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            release_memory()
            for row_slice in iter_text_slices(texts):
                columns = batch_fn(texts[row_slice])
                yield pa.StructArray.from_arrays(
                    [columns[name] for name in names], names
                )

    # Mark the UDF nondeterministic so that Spark does not duplicate the call in every filter on a new column.
    nondeterministic_udf = compute_columns.asNondeterministic()
    result_col = temp_column_name("result")
    result_df = df.withColumn(
        result_col, nondeterministic_udf(sanitize_text(input_col))
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in names}
    ).drop(result_col)


def dictionary_encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split on ASCII whitespace and return each word's row index, its dictionary index, and the dictionary."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.not_equal(tokens, "")
    words = tokens.filter(is_word).dictionary_encode()
    row_indices = pc.list_parent_indices(token_lists).filter(is_word)
    return row_indices.to_numpy(), words.indices.to_numpy(), words.dictionary


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the end offset of the last range."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
