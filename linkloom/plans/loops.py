"""Helpers for iterative graph algorithms. Edges are partitioned once; only vertex values are shuffled."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.plans.lineage import (
    SizedFrame,
    checkpoint,
    checkpoint_with_metrics,
    write_through,
)
from linkloom.plans.settings import (
    choose_partition_count,
    session_settings,
    get_slice_rows,
)
from linkloom.plans.skew import SALT_COL, HotKeys

Step = Callable[[DataFrame], DataFrame]

_STEPS_PER_CHECKPOINT = 4

# A checkpoint inherits its plan's size estimate, and joins multiply estimates, so in a long loop they
# would grow until planning stalls. Writing to Parquet resets the estimate to the actual size.
_PASSES_PER_WRITTEN_TABLE = 7


def fixed_partitions(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Configure the session for a loop over about `rows` rows so that checkpoints preserve partitioning.

    Adaptive query execution would lose the partitioning at every checkpoint and reshuffle the table.
    DataFrames built inside the block must be materialized before it exits.
    """
    return session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": choose_partition_count(spark, rows),
            # Let identical steps reuse their compiled code.
            "spark.sql.codegen.useIdInClassName": "false",
        },
    )


@dataclass(frozen=True)
class Adjacency:
    """Edges (id, dst, ...) partitioned by source `id`, with high-degree sources (hubs) salted."""

    edges: DataFrame
    hubs: HotKeys | None

    def send(self, senders: DataFrame) -> DataFrame:
        """Join each row of `senders` to its out-edges, keeping the columns of both."""
        if self.hubs is None:
            return self.edges.join(senders.hint("shuffle_hash"), "id")
        replicated_df = self.hubs.replicate(senders, ["id"])
        return self.edges.join(
            replicated_df.hint("shuffle_hash"), ["id", SALT_COL]
        ).drop(SALT_COL)

    def receive(self, senders: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate messages from `senders` by destination `id`. Partial aggregation handles destination skew."""
        return (
            self.send(senders)
            .groupBy("dst")
            .agg(*aggregates)
            .withColumnRenamed("dst", "id")
        )

    def gather(
        self, vertices: DataFrame, senders: DataFrame, *aggregates: Column
    ) -> DataFrame:
        """Left join `vertices` to the aggregated messages from `senders`, with nulls where there are none."""
        return vertices.join(
            self.receive(senders, *aggregates).hint("shuffle_hash"), "id", "left"
        )


@contextmanager
def adjacency_of(
    edges: SizedFrame,
    vertex_count: int,
    state_width: int = 1,
    *,
    split_hubs: bool = True,
) -> Iterator[Adjacency]:
    """Partition distinct (src, dst, ...) `edges` for iteration, under `fixed_partitions`.

    The result is cached, and lost partitions are recomputed from the materialized edges. `state_width` is the
    size of a vertex's state, measured in narrow rows. `split_hubs=False` skips sampling for hubs and salting them.
    """
    spark = edges.frame.sparkSession
    edges_df = edges.frame.withColumnRenamed("src", "id")
    may_have_hubs = split_hubs and min(edges.rows, vertex_count) > get_slice_rows(spark)
    hubs = HotKeys.find(edges_df, ["id"]) if may_have_hubs else None
    with fixed_partitions(spark, edges.rows + vertex_count * state_width):
        if hubs is None:
            partitioned_df = edges_df.repartition("id")
        else:
            partitioned_df = hubs.scatter(
                edges_df, ["id"], F.xxhash64("dst")
            ).repartition("id", SALT_COL)
        cached_df = partitioned_df.persist()
        try:
            yield Adjacency(cached_df, hubs)
        finally:
            cached_df.unpersist()


def repeat(state: DataFrame, step: Step, iterations: int) -> DataFrame:
    """Apply `step` `iterations` times, running several steps per job. `step` must read its input only once."""
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % _STEPS_PER_CHECKPOINT == 0 or iteration == iterations:
            state = checkpoint(state)
    return state


def store_pass(
    state: DataFrame, number: int, *metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the state after iteration `number` and evaluate `metrics` in the same job."""
    return checkpoint_with_metrics(
        state,
        *metrics,
        cut=write_through if number % _PASSES_PER_WRITTEN_TABLE == 0 else checkpoint,
    )


def iterate_with_metrics(
    state: DataFrame, step: Step, *metrics: Column
) -> Iterator[tuple[DataFrame, dict[str, Any]]]:
    """Apply `step` indefinitely, yielding each checkpointed state with its `metrics`."""
    for iteration in itertools.count(1):
        state, metric_values = store_pass(step(state), iteration, *metrics)
        yield state, metric_values


def iterate_until_converged(
    state: DataFrame, step: Step, active_condition: str
) -> DataFrame:
    """Apply `step` until no row matches the SQL predicate `active_condition`."""
    active_count = F.expr(f"count_if({active_condition}) AS active")
    return next(
        df
        for df, metric_values in iterate_with_metrics(state, step, active_count)
        if not metric_values["active"]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
