"""Skew-resistant joins, top-k selection and row repetition."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.plans.lineage import SizedFrame, materialize_with_size
from linkloom.plans.settings import get_shuffle_partitions, get_slice_rows

SALT_COL = "_slice"

# Keys beyond this limit are joined unsalted; each of them holds less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
_MAX_SLICES = 1 << 20
_SAMPLED_ROWS_PER_SLICE = 200


@dataclass(frozen=True)
class HotKeys:
    """The most frequent keys of a table and the number of salt buckets for each.

    `table` holds a key hash and a bucket count for at most `_MAX_HOT_KEYS` keys, so it is always safe
    to broadcast. It only affects partitioning, never which rows a join returns.
    """

    table: DataFrame
    key_types: tuple[str, ...]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
        """Detect hot keys from a sample of `df`. Return None if there are none."""
        threshold = get_slice_rows(df.sparkSession)
        sample_threshold = min(threshold, _SAMPLED_ROWS_PER_SLICE)
        # Buckets hash to arbitrary tasks, so make them smaller than the threshold to balance the load.
        bucket_count_sql = (
            f"least(ceil(4 * count / {sample_threshold}), {_MAX_SLICES}) AS _slices"
        )
        hot_keys = materialize_with_size(
            df.sample(sample_threshold / threshold, seed=0)
            .groupBy(F.xxhash64(*keys).alias("_key"))
            .count()
            .filter(f"count > {sample_threshold}")
            .orderBy(F.desc("count"))
            .limit(_MAX_HOT_KEYS)
            .selectExpr("_key", bucket_count_sql)
        )
        return (
            cls(hot_keys.frame, tuple(dict(df.dtypes)[key] for key in keys))
            if hot_keys.rows
            else None
        )

    def scatter(self, df: DataFrame, keys: Sequence[str], salt: Column) -> DataFrame:
        """Assign each row to one of its key's salt buckets, based on `salt`."""
        return self._sliced(df, keys, F.pmod(salt, F.col("_slices")))

    def replicate(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return self._sliced(df, keys, F.expr("explode(sequence(0L, _slices - 1))"))

    def _sliced(
        self, df: DataFrame, keys: Sequence[str], bucket_id: Column
    ) -> DataFrame:
        # Equal keys of different types, such as int and bigint, would hash differently.
        typed_keys = (
            F.col(key).try_cast(data_type)
            for key, data_type in zip(keys, self.key_types, strict=True)
        )
        return (
            df.join(
                F.broadcast(self.table),
                F.xxhash64(*typed_keys) == F.col("_key"),
                "left",
            )
            .fillna({"_slices": 1})
            .withColumn(SALT_COL, bucket_id)
            .drop("_key", "_slices")
        )


def lookup_join(
    df: DataFrame,
    table: SizedFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, whose join keys may be skewed, to a lookup `table` with few rows per key.

    A table within the broadcast threshold is broadcast. Otherwise the hot keys of `df` are detected and
    salted. That scans `df` a second time, so pass `keys_like` when a cheaper DataFrame has a similar
    key distribution. `how` is inner, left, left_semi or left_anti.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    if table.fits_broadcast:
        return df.join(F.broadcast(table.frame), keys, how)
    hot_keys = HotKeys.find(df if keys_like is None else keys_like, keys)
    return _salted_shuffle_join(df, table, keys, how, hot_keys)


def _salted_shuffle_join(
    df: DataFrame,
    table: SizedFrame,
    keys: list[str],
    how: str,
    hot_keys: HotKeys | None,
) -> DataFrame:
    if hot_keys is None:
        return df.join(table.for_join(), keys, how)
    value_cols = [name for name in df.columns if name not in keys]
    # The salt is stable across task retries, and including the input partition ID spreads even duplicate rows.
    salted_df = hot_keys.scatter(
        df, keys, F.xxhash64(F.spark_partition_id(), *value_cols[:1])
    )
    replicated_df = hot_keys.replicate(table.frame, keys)
    return salted_df.join(
        replicated_df.hint(table.shuffle_strategy), [*keys, SALT_COL], how
    ).drop(SALT_COL)


def lookup_ends(
    pairs: DataFrame,
    table: SizedFrame,
    key: str,
    how: str = "inner",
    ends: Sequence[str] = ("src", "dst"),
) -> DataFrame:
    """Join both endpoints of `pairs` to `table` on `key`. A lookup column `x` is added as `src_x` and `dst_x`."""
    return make_endpoint_lookup(pairs, table, key, how, ends)(pairs)


def make_endpoint_lookup(
    pairs: DataFrame,
    table: SizedFrame,
    key: str,
    how: str = "inner",
    ends: Sequence[str] = ("src", "dst"),
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that applies `lookup_ends` to any subset of `pairs`. Hot keys are detected only once."""
    value_cols = [name for name in table.frame.columns if name != key]
    # Sample all endpoints together. A key that is hot at only one endpoint is salted at both, which is harmless.
    endpoints_df = pairs.select(F.explode(F.array(*ends)).alias(key))
    hot_keys = None if table.fits_broadcast else HotKeys.find(endpoints_df, [key])

    def join_endpoints(df: DataFrame) -> DataFrame:
        for endpoint in ends:
            lookup = table.project(
                f"{key} AS {endpoint}",
                *(f"{name} AS {endpoint}_{name}" for name in value_cols),
            )
            df = (
                lookup_join(df, lookup, endpoint, how)
                if lookup.fits_broadcast
                else _salted_shuffle_join(df, lookup, [endpoint], how, hot_keys)
            )
        return df

    return join_endpoints


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `position`.

    Spark also applies a `row_number` limit before the shuffle, so a skewed group shuffles at most
    `n` rows from each input partition.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {n}")


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str, *, at_most: int | None = None
) -> DataFrame:
    """Repeat each row `count_col` times, numbering the copies from 0 in `index_col`. Counts must be positive.

    Repetitions are first split into batches and repartitioned, unless the upper bound `at_most`
    guarantees that no count is too large for one task.
    """
    batch_size = get_slice_rows(df.sparkSession)
    if at_most is not None and at_most <= batch_size:
        return df.selectExpr(
            "*", f"explode(sequence(0L, {count_col} - 1)) AS {index_col}"
        )
    batches_df = df.selectExpr(
        "*", f"explode(sequence(0L, {count_col} - 1, {batch_size}L)) AS _first"
    )
    return (
        batches_df.repartition(
            get_shuffle_partitions(df.sparkSession), *batches_df.columns
        )
        .selectExpr(
            "*",
            f"explode(sequence(_first, least(_first + {batch_size}, {count_col}) - 1)) AS {index_col}",
        )
        .drop("_first")
    )


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on a key that may be skewed on both sides.

    A key with more than `get_slice_rows` matches is split into a grid of tiles. Each input row is replicated across
    one grid row or column, so every match is produced once and no tile's output greatly exceeds that threshold.
    """
    threshold = get_slice_rows(left.sparkSession)
    tile_size = math.isqrt(threshold)
    tagged_keys_df = left.selectExpr(key, "true AS on_left").union(
        right.selectExpr(key, "false")
    )
    grid_sizes = materialize_with_size(
        tagged_keys_df.groupBy(key)
        .agg(
            F.expr("count_if(on_left) AS lefts"),
            F.expr("count_if(NOT on_left) AS rights"),
        )
        .filter(f"double(lefts) * rights > {threshold}")
        .selectExpr(
            key,
            f"ceil(lefts / {tile_size}) AS _rows",
            f"ceil(rights / {tile_size}) AS _columns",
        )
    )

    def assign_tiles(
        df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        return lookup_join(df, grid_sizes, key, "left").selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), coalesce({hashed_axis}s, 1)) AS {hashed_axis}",
            f"explode(sequence(0L, coalesce({replicated_axis}s, 1) - 1)) AS {replicated_axis}",
        )

    join_keys = [key, "_row", "_column"]
    # A fixed partition count keeps Spark from coalescing tiles with small input but large output.
    num_partitions = get_shuffle_partitions(left.sparkSession)
    tiled_left_df = assign_tiles(left, "_row", "_column").repartition(
        num_partitions, *join_keys
    )
    tiled_right_df = assign_tiles(right, "_column", "_row").repartition(
        num_partitions, *join_keys
    )
    return tiled_left_df.join(tiled_right_df.hint("merge"), join_keys).drop(
        "_row", "_column"
    )
