"""Materialize intermediate tables in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.plans.lineage import SizedFrame, materialize_with_size, write_through
from linkloom.plans.settings import get_broadcast_threshold, session_settings

# Broadcasting a table of this size is far cheaper than shuffling the corpus.
_MAX_BROADCAST_BYTES = 64 << 20


def store(frame: DataFrame) -> DataFrame:
    """Write `frame` and read it back, letting Spark clean up the shuffle files that are no longer needed."""
    with session_settings(
        frame.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return write_through(frame)


def store_with_stats(frame: DataFrame) -> SizedFrame:
    """Materialize `frame` with `store`, recording its row count and size."""
    return materialize_with_size(frame, cut=store)


def should_broadcast_to_corpus(table: SizedFrame) -> bool:
    """Return whether to broadcast `table` in a corpus join: it is at most 64 MB and broadcasts are enabled."""
    return (
        get_broadcast_threshold(table.frame.sparkSession) >= 0
        and table.size_bytes <= _MAX_BROADCAST_BYTES
    )


def with_corpus_join_hint(table: SizedFrame) -> DataFrame:
    """Hint `table` for a corpus join: broadcast if eligible, otherwise shuffle. Assumes the join key is not skewed."""
    return (
        F.broadcast(table.frame)
        if should_broadcast_to_corpus(table)
        else table.for_join()
    )
