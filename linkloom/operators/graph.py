"""The link graph: pages, links and their integer-encoded representation for iterative operators."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.plans.lineage import (
    SizedFrame,
    checkpoint,
    materialize_with_size,
    write_through,
)
from linkloom.plans.loops import union_all
from linkloom.plans.ordering import number_rows
from linkloom.plans.settings import eager_shuffle_cleanup, get_slice_rows
from linkloom.plans.skew import make_endpoint_lookup, lookup_join, lookup_ends

# Capped because each batch rescans the links and reshuffles the pages.
_MAX_LINK_BATCHES = 4


def distinct_pages(df: DataFrame) -> DataFrame:
    """Return the distinct non-null values of `page`."""
    return df.select("page").filter("page IS NOT NULL").distinct()


def materialize_pages(df: DataFrame) -> SizedFrame:
    """Materialize the distinct pages of `df` for lookup joins."""
    return materialize_with_size(distinct_pages(df))


def assign_page_ids(df: DataFrame, ordered: bool) -> SizedFrame:
    """Assign an id to each distinct page, returning (page, id).

    If `ordered`, ids are sequential from 0 in code-point order, which makes tie-breaking and hashing
    deterministic across runs. This requires a sort, which ranking does not need.
    """
    if ordered:
        return number_rows(distinct_pages(df), ["page"], "id")
    return materialize_with_size(
        distinct_pages(df).withColumn("id", F.monotonically_increasing_id())
    )


def filter_links_between_pages(links: DataFrame, pages: SizedFrame) -> DataFrame:
    """Keep links whose `src` and `dst` both exist in `pages`, including duplicates and self-links."""
    return lookup_ends(links, pages, "page", "left_semi")


@dataclass(frozen=True)
class Graph:
    """A graph with page names encoded as integer ids, so that iterative operators shuffle eight-byte keys.

    `vertices` is (page, id). `links` is (src, dst, ...) with one row per link between existing pages. It is
    not materialized; operators get the representation they need from the methods below. `link_batches`,
    if set, holds the same rows split by source page.
    """

    vertices: SizedFrame
    links: DataFrame
    ordered: bool
    stored_edges: SizedFrame | None = None
    link_batches: tuple[DataFrame, ...] = ()

    @classmethod
    def of_weighted(cls, vertices: SizedFrame, edges: SizedFrame) -> Graph:
        """Build a graph for ranking from materialized (src, dst, weight) edges, already encoded and aggregated."""
        links = edges.frame.selectExpr(
            "src", "dst", "explode(sequence(1L, weight))"
        ).select("src", "dst")
        return cls(vertices, links, ordered=False, stored_edges=edges)

    @classmethod
    def build(cls, pages: DataFrame, links: DataFrame, ordered: bool = True) -> Graph:
        """Build a graph from the names in the `page` column and the (src, dst, ...) links between them."""
        return cls.over(assign_page_ids(pages, ordered), links, ordered)

    @classmethod
    def over(cls, vertices: SizedFrame, links: DataFrame, ordered: bool) -> Graph:
        """Encode `links` with the ids from `assign_page_ids`, dropping those to or from missing pages."""
        extra_columns = [name for name in links.columns if name not in ("src", "dst")]
        with_ids = make_endpoint_lookup(links, vertices, "page")

        def encode_links(df: DataFrame) -> DataFrame:
            return with_ids(df).selectExpr(
                "src_id AS src", "dst_id AS dst", *extra_columns
            )

        batch_count = min(
            math.ceil(vertices.rows / get_slice_rows(links.sparkSession)),
            _MAX_LINK_BATCHES,
        )
        if vertices.fits_broadcast or batch_count < 2:
            return cls(vertices, encode_links(links), ordered)
        batches = (
            encode_links(links.filter(F.pmod(F.xxhash64("src"), batch_count) == batch))
            for batch in range(batch_count)
        )
        return cls(vertices, encode_links(links), ordered, link_batches=tuple(batches))

    def require_ordered_ids(self) -> None:
        """Raise ValueError unless ids are ordered, as required by operators that break ties or sample by id."""
        if not self.ordered:
            raise ValueError("this operator needs a graph built with ordered=True")

    @property
    def page_count(self) -> int:
        """The number of pages, including isolated pages."""
        return self.vertices.rows

    def weighted(self, **weights: Column) -> SizedFrame:
        """Return one edge per (src, dst) with the given aggregates, defaulting to the link count as `weight`."""
        if self.stored_edges and not weights:
            return self.stored_edges
        aggregates = (
            column.alias(name)
            for name, column in (weights or {"weight": F.count("*")}).items()
        )
        return materialize_with_size(
            self.links.groupBy("src", "dst").agg(*aggregates), cut=write_through
        )

    def simple(self) -> SizedFrame:
        """Return deduplicated (src, dst) edges, excluding self-links.

        Shuffled page names take several times the space of the encoded edges, so only one batch's shuffle
        files are kept on disk at a time.
        """
        with eager_shuffle_cleanup(self.links.sparkSession):
            batches = [
                materialize_with_size(
                    links.select("src", "dst").filter("src != dst").distinct(),
                    cut=write_through,
                )
                for links in self.link_batches or [self.links]
            ]
        return SizedFrame.of_numbers(
            union_all([batch.frame for batch in batches]),
            sum(batch.rows for batch in batches),
        )

    def pairs(self) -> SizedFrame:
        """Materialize one row per unordered pair of linked pages. See `build_undirected_pairs`."""
        return materialize_with_size(
            build_undirected_pairs(self.links), cut=write_through
        )

    def undirected(self) -> SizedFrame:
        """Return deduplicated edges in both directions, excluding self-links."""
        symmetrize_expr = (
            "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
        )
        return materialize_with_size(
            self.links.filter("src != dst").selectExpr(symmetrize_expr).distinct()
        )

    def named(self, values: DataFrame) -> DataFrame:
        """Left join all pages to `values` on `id`, then drop `id`. Unmatched pages get nulls."""
        return self.vertices.frame.join(values, "id", "left").drop("id")

    def named_groups(self, labels: DataFrame, group_column: str) -> DataFrame:
        """Resolve page names and replace each label with its group's minimum page name and size.

        `labels` has one (id, label, ...) row per page. The new columns are <group_column> and <group_column>_size.
        """
        members = checkpoint(self.named(labels))
        groups = members.groupBy("label").agg(
            F.min("page").alias(group_column),
            F.count("*").alias(f"{group_column}_size"),
        )
        return lookup_join(members, materialize_with_size(groups), "label").drop(
            "label"
        )


def build_undirected_pairs(links: DataFrame) -> DataFrame:
    """Return (src, dst, ahead, back) with src < dst. `ahead` flags a link from src to dst, and `back` the reverse."""
    return (
        links.filter("src != dst")
        .groupBy(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        .agg(F.expr("any(src < dst) AS ahead"), F.expr("any(src > dst) AS back"))
    )


def symmetrize_edges(pairs: SizedFrame, *extra_columns: str) -> SizedFrame:
    """Expand each materialized pair into (src, dst, ...) edges in both directions, keeping `extra_columns`."""
    edges = pairs.frame.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", *extra_columns
    )
    return SizedFrame.of_numbers(edges, 2 * pairs.rows)


def expand_neighbour_pairs(pairs: DataFrame) -> DataFrame:
    """Expand each pair from `build_undirected_pairs` into one (id, other, links_out, links_in) row per endpoint."""
    endpoints_expr = "stack(2, src, dst, ahead, back, dst, src, back, ahead)"
    return pairs.selectExpr(f"{endpoints_expr} AS (id, other, links_out, links_in)")


def with_degrees(vertices: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add `in_degree`, `out_degree` and `mutual` to `vertices`, counting distinct neighbours and ignoring self-links."""
    conditions = {
        "in_degree": "links_in",
        "out_degree": "links_out",
        "mutual": "links_in AND links_out",
    }
    aggregates = (
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    )
    degrees = expand_neighbour_pairs(pairs).groupBy("id").agg(*aggregates)
    return vertices.join(degrees, "id", "left").fillna(0, list(conditions))
