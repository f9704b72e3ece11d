"""Balanced sharding using the largest differencing method (Karmarkar and Karp, 1982).

Documents with identical text form a group that is never split. While there are too many groups for one
task, they are hashed into buckets ("lots"), and differencing splits each lot into one bundle per shard.
The bundles become the items of the next level. Two lots per level are reserved for the final pass, where
their small items even out the imbalance left by large groups and coarse bundles.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.llm.storage import store, store_with_stats
from linkloom.plans.lineage import SizedFrame
from linkloom.plans.loops import union_all
from linkloom.plans.ordering import compute_running_totals

# Maximum number of lots in the final differencing pass, excluding reserved lots.
_LAST_LOTS = 8
# Lots reserved per level. One lot weighs as much as one bundle per shard, which bounds the total imbalance.
_SKIPPING_LOTS = 2

# Salt each group into up to this many cells for counting and numbering rows, so no task gets a whole group.
_CELLS_PER_GROUP = 1 << 16


def assign_shards(
    docs: DataFrame, num_shards: int, row_overhead: int = 16, lot_size: int = 4096
) -> DataFrame:
    """Add `size`, `shard` (zero-based) and `slot` (zero-based position within the shard) columns.

    `size` is the text length in UTF-8 bytes plus `row_overhead`. Identical texts share a shard, with null
    treated as empty; a group larger than the average shard gets its own shard. Slots are in hash order,
    which interleaves sources. All rows are kept, including duplicates and null ids. Ties are broken by
    hash, so the result is independent of input partitioning. Each lot holds about `lot_size` items.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    keyed = docs.select(
        F.struct("*").alias("row"),
        (F.octet_length(text_bytes).cast("long") + row_overhead).alias("size"),
        F.substring(F.unhex(F.sha2(text_bytes, 256)), 1, 16).alias("item"),
        F.pmod(F.xxhash64("doc_id"), _CELLS_PER_GROUP).alias("cell"),
    )
    cells = store(
        keyed.groupBy("item", "cell").agg(
            F.count("*").alias("rows"), F.sum("size").alias("weight")
        )
    )
    groups = store_with_stats(
        cells.groupBy("item").agg(F.sum("weight").alias("weight"))
    )
    assigned_cells = store(
        cells.join(
            store(_balance_shards(groups, num_shards, max(lot_size, 8 * num_shards))),
            "item",
        )
    )

    index_in_cell = (
        F.row_number().over(Window.partitionBy("item", "cell").orderBy("row.doc_id"))
        - 1
    )
    numbered = keyed.join(
        _compute_slot_offsets(assigned_cells), ["item", "cell"]
    ).withColumn("slot", F.col("first_slot") + index_in_cell)
    row = F.col("row")
    for name in ("size", "shard", "slot"):
        row = row.withField(name, F.col(name))
    return numbered.select(row.alias("row")).select("row.*")


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write one Parquet directory per shard. A shard may span many tasks; its file names sort in slot order."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def largest_differencing(weights: Sequence[int], num_parts: int) -> list[int]:
    """Return the zero-based part index assigned to each weight. Part 0 has the largest total.

    Each weight starts as a partial partition with one non-empty subset. The two partials with the largest
    spread are merged, pairing the heaviest subset of one with the lightest of the other, until one remains.
    """
    # Each partial stores its non-empty subsets as (total, representative item), by descending total.
    partials = [
        (-weight, item, [(weight, item)]) for item, weight in enumerate(weights)
    ]
    heapq.heapify(partials)
    merges = []
    while len(partials) > 1:
        (_, partial_id, first), (_, _, second) = heapq.heappop(partials), heapq.heappop(
            partials
        )
        unpaired = first[: num_parts - len(second)], second[: num_parts - len(first)]
        subsets = [*unpaired[0], *unpaired[1]]
        paired = zip(
            first[len(unpaired[0]) :], reversed(second[len(unpaired[1]) :]), strict=True
        )
        for (total, root), (other_total, other_root) in paired:
            subsets.append((total + other_total, root))
            merges.append((root, other_root))
        subsets.sort(reverse=True)
        min_total = subsets[-1][0] if len(subsets) == num_parts else 0
        heapq.heappush(partials, (min_total - subsets[0][0], partial_id, subsets))

    part_by_item = {
        root: part
        for _, _, subsets in partials
        for part, (_, root) in enumerate(subsets)
    }
    for root, child in reversed(merges):
        part_by_item[child] = part_by_item[root]
    return [part_by_item[item] for item in range(len(weights))]


def _balance_shards(items: SizedFrame, num_shards: int, lot_size: int) -> DataFrame:
    """Balance (item, weight) rows across shards and return the (item, shard) assignments."""
    levels = []
    reserved_items = []
    is_reserved = F.col("lot") < _SKIPPING_LOTS
    for level in itertools.count():
        if items.rows <= _LAST_LOTS * lot_size:
            break
        bucketed = items.frame.withColumn(
            "lot", F.pmod(F.xxhash64("item"), math.ceil(items.rows / lot_size))
        )
        reserved_items.append(bucketed.filter(is_reserved).drop("lot"))
        bundle_id = F.concat_ws("/", F.lit(level), "lot", "part").cast("binary")
        levels.append(
            store(
                _partition_lots(bucketed.filter(~is_reserved), num_shards).withColumn(
                    "bundle", bundle_id
                )
            )
        )
        items = store_with_stats(
            levels[-1]
            .groupBy(F.col("bundle").alias("item"))
            .agg(F.sum("weight").alias("weight"))
        )

    final_items = union_all([items.frame, *reserved_items]).withColumn(
        "lot", F.expr("0L")
    )
    assignments = final_assignments = store(
        _partition_lots(final_items, num_shards).selectExpr("item", "part AS shard")
    )
    for members in reversed(levels):
        unbundled = members.join(
            assignments.withColumnRenamed("item", "bundle"), "bundle"
        )
        assignments = unbundled.select("item", "shard").union(final_assignments)
    return assignments


def _partition_lots(items: DataFrame, num_parts: int) -> DataFrame:
    """Partition each lot independently and return (item, weight, lot, part) rows."""

    def partition_lot(lot: pa.Table) -> pa.Table:
        lot = lot.select(["item", "weight", "lot"]).sort_by("item")
        return lot.append_column(
            "part",
            pa.array(
                largest_differencing(lot["weight"].to_pylist(), num_parts), pa.int32()
            ),
        )

    return items.groupBy("lot").applyInArrow(
        partition_lot, "item binary, weight long, lot long, part int"
    )


def _compute_slot_offsets(cells: DataFrame) -> DataFrame:
    """Return (item, cell, shard, first_slot), using a running count partitioned by range rather than by shard."""
    sort_keys = ["shard", F.xxhash64("item", "cell"), "item", "cell"]
    running_counts, _ = compute_running_totals(
        cells, sort_keys, rows_so_far=F.col("rows")
    )
    global_offset = F.col("rows_so_far") - F.col("rows")
    shard_offsets = running_counts.groupBy("shard").agg(
        F.min(global_offset).alias("before_shard")
    )
    first_slot = (global_offset - F.col("before_shard")).alias("first_slot")
    return store(
        running_counts.join(F.broadcast(shard_offsets), "shard").select(
            "item", "cell", "shard", first_slot
        )
    )
