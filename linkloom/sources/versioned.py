"""A versioned, merge-on-read Parquet table in which each folder holds the changes for a range of versions.

A folder becomes visible once it is committed. Writing an existing version is a no-op, which makes batch
replays idempotent. Concurrent writers are not supported.

Two techniques decouple batch cost from table size. Size-tiered compaction merges only folders of similar
size, so a row is rewritten a logarithmic number of times. Large folders are also hash-bucketed on one
column, so a lookup of a few values reads only the matching buckets.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkloom.plans.lineage import SizedFrame
from linkloom.plans.skew import lookup_join
from linkloom.sources.folders import Stages, list_children, total_bytes
from linkloom.sources.tables import read_parquet

_VERSION_FOLDER_PATTERN = re.compile(r"(\d{10})-(\d{10})\.buckets-(\d+)")


class _VersionFolder(NamedTuple):
    first: int
    last: int
    buckets: int
    path: str


@dataclass(frozen=True)
class VersionedTable:
    """A table that upserts rows by `key`, or is append-only if no key is given.

    Rows are bucketed by `cluster_by` (default: the first key column), with about `bucket_bytes` per bucket.
    Compaction merges about `merge_width` folders at a time. Superseded folders are no longer read and may be expired.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...] = ()
    cluster_by: str | None = None
    merge_width: int = 8
    bucket_bytes: int = 32 << 20

    def next_version(self) -> int:
        """Return the latest version plus one, or 0 if the table has never been written."""
        return max((folder.last for folder in self._in_use()), default=-1) + 1

    def read(
        self, before: int | None = None, matching: SizedFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version `before`.

        `matching` holds distinct values of some key columns. Non-matching rows are filtered out before the merge.
        """
        folders = self._in_use(before)
        df = self._stored(folders, matching)
        if matching is not None:
            df = lookup_join(df, matching, matching.frame.columns, "left_semi").select(
                df.columns
            )
        return (
            (self._latest(df) if len(folders) > 1 else df)
            .filter("NOT _deleted")
            .drop("_version", "_deleted")
        )

    def write(
        self, version: int, df: DataFrame, deleted_keys: DataFrame | None = None
    ) -> None:
        """Upsert `df` and delete `deleted_keys` in a single version. The two must not share any keys."""
        if version < self.next_version():
            return
        changes = self._stamped(df, version)
        if deleted_keys is not None:
            tombstones = deleted_keys.selectExpr(
                *self.key, f"{version}L AS _version", "true AS _deleted"
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._publish(changes, version, version)
        self._compact()

    def replace(self, version: int, df: DataFrame) -> None:
        """Overwrite the table with `df` in a single version."""
        if version >= self.next_version():
            self._publish(self._stamped(df, version), 0, version)

    def _compact(self) -> None:
        """Run size-tiered compaction on the newest folders, and bucket any oversized unbucketed folders."""
        folders = self._in_use()
        sizes = [total_bytes(self.spark, folder.path) for folder in folders]
        candidate_starts = range(len(folders) - self.merge_width + 1)
        eligible_starts = (
            i
            for i in candidate_starts
            if sizes[i] * self.merge_width <= 2 * sum(sizes[i:])
        )
        merge_start = next(eligible_starts, len(folders) - 1)
        for group in [
            *(slice(i, i + 1) for i in range(merge_start)),
            slice(merge_start, None),
        ]:
            to_merge = folders[group]
            num_buckets = (
                1 << (sum(sizes[group]) // self.bucket_bytes).bit_length()
                if self._cluster_column
                else 1
            )
            if len(to_merge) > 1 or to_merge[0].buckets == 1 < num_buckets:
                df = self._latest(self._stored(to_merge))
                # Retain tombstones only while an older folder may still contain the deleted rows.
                compacted = (
                    df if to_merge[0] != folders[0] else df.filter("NOT _deleted")
                )
                compacted = (
                    compacted.hint("rebalance") if num_buckets == 1 else compacted
                )
                self._publish(
                    compacted, to_merge[0].first, to_merge[-1].last, num_buckets
                )

    @property
    def _cluster_column(self) -> str | None:
        return self.cluster_by or next(iter(self.key), None)

    def _in_use(self, before: int | None = None) -> list[_VersionFolder]:
        """Return the minimal set of committed folders that covers the requested versions, oldest first."""
        stages = Stages(self.spark, self.path).finished()
        matches = filter(None, map(_VERSION_FOLDER_PATTERN.fullmatch, stages))
        folders = [
            _VersionFolder(*map(int, match.groups()), stages[match.group(0)])
            for match in matches
        ]
        active_folders = []
        for folder in sorted(
            folders, key=lambda folder: (-folder.last, folder.first, -folder.buckets)
        ):
            if before is None or folder.last < before:
                active_folders.append(folder)
                before = folder.first
        return active_folders[::-1]

    def _stored(
        self, folders: list[_VersionFolder], matching: SizedFrame | None = None
    ) -> DataFrame:
        # Bucket counts are powers of two, so a bucket ID at the highest count maps to exactly one bucket per folder.
        max_buckets = max((folder.buckets for folder in folders), default=1)
        bucket_ids = range(max_buckets)
        if (
            max_buckets > 1
            and matching is not None
            and self._cluster_column in matching.frame.columns
        ):
            bucket_ids = [
                row[0]
                for row in matching.frame.selectExpr(self._bucket_sql(max_buckets))
                .distinct()
                .collect()
            ]
        paths = [folder.path for folder in folders if folder.buckets == 1]
        for folder in (folder for folder in folders if folder.buckets > 1):
            partition_names = {
                f"bucket={bucket_id % folder.buckets}" for bucket_id in bucket_ids
            }
            paths += [
                f"{folder.path}/{name}"
                for name in list_children(self.spark, folder.path)
                if name in partition_names
            ]
        return read_parquet(
            self.spark, f"{self.schema}, _version bigint, _deleted boolean", paths
        )

    def _bucket_sql(self, num_buckets: int) -> str:
        return f"pmod(xxhash64({self._typed_columns()[self._cluster_column]}), {num_buckets}) AS bucket"

    def _typed_columns(self) -> dict[str, str]:
        fields = StructType.fromDDL(self.schema)
        return {
            field.name: f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in fields
        }

    def _latest(self, df: DataFrame) -> DataFrame:
        if not self.key:
            return df
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_version"))
        )
        return df.withColumn("_age", row_number).filter("_age = 1").drop("_age")

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        cast_exprs = (
            f"{expr} AS {name}" for name, expr in self._typed_columns().items()
        )
        return df.selectExpr(
            *cast_exprs, f"{version}L AS _version", "false AS _deleted"
        )

    def _publish(
        self, df: DataFrame, first_version: int, last_version: int, num_buckets: int = 1
    ) -> None:
        with Stages(self.spark, self.path).writing(
            f"{first_version:010d}-{last_version:010d}.buckets-{num_buckets}"
        ) as folder:
            if num_buckets == 1:
                df.write.parquet(folder)
            else:
                bucketed = df.selectExpr("*", self._bucket_sql(num_buckets)).hint(
                    "rebalance", "bucket"
                )
                bucketed.write.partitionBy("bucket").parquet(folder)
