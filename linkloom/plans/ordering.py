"""Row numbers, running totals, lags and sorted concatenation over a global order, without a global window.

Rows are range-partitioned along the sort order. Each partition is processed independently, and one
summary row per partition propagates the result across partition boundaries.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.plans.lineage import SizedFrame, checkpoint, materialize_with_size
from linkloom.plans.settings import get_shuffle_partitions, get_slice_rows
from linkloom.plans.skew import lookup_join

PARTITION_COL = "_part"

# `monotonically_increasing_id` stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


def range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by `order_by` and add the partition ID as `PARTITION_COL`.

    Materialize the result before reusing it, because the range boundaries are nondeterministic.
    """
    return df.repartitionByRange(*order_by).withColumn(
        PARTITION_COL, F.spark_partition_id()
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> SizedFrame:
    """Add contiguous, zero-based row numbers ordered by `order_by`."""
    materialized = materialize_with_size(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, F.monotonically_increasing_id())
    )
    return SizedFrame(
        materialized.frame.withColumn(
            output_col,
            build_contiguous_id_mapper(materialized.frame, output_col)(output_col),
        ),
        materialized.rows,
        materialized.size_bytes,
    )


def build_contiguous_id_mapper(
    materialized_df: DataFrame, id_col: str
) -> Callable[[str], Column]:
    """Return a function that maps the `monotonically_increasing_id` values in `id_col` to contiguous IDs from 0.

    The function accepts the name of any column that holds IDs from `materialized_df`.
    """

    def extract_partition_id(column: str) -> Column:
        return F.expr(f"int(shiftright({column}, {_ROW_BITS}))")

    offsets, _ = _compute_partition_offsets(
        materialized_df.groupBy(extract_partition_id(id_col)).count()
    )
    return lambda column: offsets[extract_partition_id(column)] + F.expr(
        f"{column} % {1 << _ROW_BITS}"
    )


def compute_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> tuple[DataFrame, dict[str, float]]:
    """Add an inclusive running total of each amount, ordered by `order_by`; also return the grand totals.

    Amounts must not be negative. The result keeps `PARTITION_COL`, and its rows are checkpointed in sort order.
    """
    running_window = (
        Window.partitionBy(PARTITION_COL)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # By default the window would hash the partition IDs, losing their order and assigning several to some tasks.
    partitioned_df = range_partition(df, order_by).repartitionById(
        get_shuffle_partitions(df.sparkSession), PARTITION_COL
    )
    local_totals_df = checkpoint(
        partitioned_df.withColumns(
            {
                name: F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
        )
    )
    running_totals, grand_totals = {}, {}
    for name in amounts:
        offsets, grand_totals[name] = _compute_partition_offsets(
            local_totals_df.groupBy(PARTITION_COL).agg(F.max(name))
        )
        running_totals[name] = offsets[F.col(PARTITION_COL)] + F.col(name)
    return local_totals_df.withColumns(running_totals), grand_totals


def _compute_partition_offsets(partition_totals_df: DataFrame) -> tuple[Column, float]:
    """Return an array of exclusive prefix sums and the grand total, given one (ID, total) row per partition."""
    totals = dict(partition_totals_df.collect())
    prefix_sums = list(
        accumulate(
            (
                totals.get(partition_id, 0)
                for partition_id in range(max(totals, default=-1) + 1)
            ),
            initial=0,
        )
    )
    array_type = f"array<{partition_totals_df.dtypes[1][1]}>"
    return F.from_json(F.lit(json.dumps(prefix_sums)), array_type), prefix_sums[-1]


def with_lag(
    df: DataFrame,
    key_col: str,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the `lag` of `value_col` per key, ordered by `order_by`, splitting hot keys across partitions.

    `value_col` must not contain nulls. The result keeps `PARTITION_COL`.
    """
    partition_window = Window.partitionBy(PARTITION_COL, key_col).orderBy(*order_by)
    local_lag_df = checkpoint(
        range_partition(df, [key_col, *order_by]).withColumn(
            output_col, F.lag(value_col).over(partition_window)
        )
    )
    return forward_fill_across_partitions(
        local_lag_df, key_col, F.max_by(value_col, F.struct(*order_by)), output_col
    )


def forward_fill_across_partitions(
    partitioned_df: DataFrame, key_col: str, last_value_agg: Column, fill_col: str
) -> DataFrame:
    """Fill nulls in `fill_col` with the key's last non-null `last_value_agg` from the preceding partitions."""
    preceding_window = (
        Window.partitionBy(key_col)
        .orderBy(PARTITION_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fill_values_df = (
        partitioned_df.groupBy(PARTITION_COL, key_col)
        .agg(last_value_agg.alias("_closing"))
        .select(
            PARTITION_COL,
            key_col,
            F.last("_closing", ignorenulls=True)
            .over(preceding_window)
            .alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    # Only a partition's first key can appear in earlier partitions, so there is at most one fill value per partition.
    joined_df = partitioned_df.join(
        materialize_with_size(fill_values_df).for_join(),
        [PARTITION_COL, key_col],
        "left",
    )
    return joined_df.withColumn(fill_col, F.coalesce(fill_col, "_carried")).drop(
        "_carried"
    )


@dataclass(frozen=True)
class SortedLists:
    """Sorted, delimited lists split into runs and stored as (owner, run, text, items) rows.

    `short` holds the single-run lists (run 0 only). `long` holds the multi-run lists, if any.
    """

    short: DataFrame
    long: DataFrame | None
    separator: str

    def runs(self) -> DataFrame:
        """Return the runs of all lists. The size of each value does not grow with list length."""
        return self.short if self.long is None else self.short.unionByName(self.long)

    def whole(self) -> DataFrame:
        """Return one (owner, text, items) row per list. Use only when each list is known to fit in a single value."""
        if self.long is None:
            return self.short.drop("run")
        text = F.array_join(
            F.sort_array(F.collect_list(F.struct("run", "text"))).text, self.separator
        )
        concatenated_df = self.long.groupBy("owner").agg(
            text.alias("text"), F.sum("items").alias("items")
        )
        return self.short.drop("run").unionByName(concatenated_df)


def concat_sorted(
    entries: SizedFrame, owners: DataFrame, separator: str, run_items: int | None = None
) -> SortedLists:
    """Concatenate distinct (owner, item, copies) rows into one sorted list per owner.

    Any of `owners` without entries gets an empty list. Each run holds up to `run_items` distinct items
    (the configured slice size by default). Longer lists are split across tasks.
    """

    def concat_items(df: DataFrame, *keys: str) -> DataFrame:
        sorted_entries = F.sort_array(F.collect_list(F.struct("item", "copies")))
        item_strings = F.transform(
            sorted_entries,
            lambda entry: _repeat_with_separator(entry.item, entry.copies, separator),
        )
        return df.groupBy(*keys).agg(
            F.array_join(item_strings, separator).alias("text"),
            F.sum("copies").alias("items"),
        )

    def build_short_lists(df: DataFrame, short_list_owners_df: DataFrame) -> DataFrame:
        lists_df = short_list_owners_df.join(concat_items(df, "owner"), "owner", "left")
        return lists_df.selectExpr(
            "owner",
            "0L AS run",
            "coalesce(text, '') AS text",
            "coalesce(items, 0) AS items",
        )

    entries_df = entries.frame
    max_run_items = run_items or get_slice_rows(entries_df.sparkSession)
    over_limit_df = (
        entries_df.groupBy("owner")
        .count()
        .filter(f"count > {max_run_items}")
        .select("owner")
    )
    if (
        entries.rows <= max_run_items
        or not (long_list_owners := materialize_with_size(over_limit_df)).rows
    ):
        return SortedLists(build_short_lists(entries_df, owners), None, separator)
    numbered_df = number_rows(
        lookup_join(entries_df, long_list_owners, "owner", "left_semi"),
        ["owner", "item"],
        "place",
    ).frame
    owner_offsets = materialize_with_size(
        numbered_df.groupBy("owner").agg(F.min("place").alias("first"))
    )
    run_entries_df = lookup_join(numbered_df, owner_offsets, "owner").withColumn(
        "run", F.expr(f"(place - first) DIV {max_run_items}")
    )
    short_list_inputs = (
        lookup_join(df, long_list_owners, "owner", "left_anti")
        for df in (entries_df, owners)
    )
    return SortedLists(
        build_short_lists(*short_list_inputs),
        concat_items(run_entries_df, "owner", "run"),
        separator,
    )


def _repeat_with_separator(item: Column, copies: Column, separator: str) -> Column:
    text = item.cast("string")
    return F.concat(
        text, F.repeat(F.concat(F.lit(separator), text), (copies - 1).cast("int"))
    )
