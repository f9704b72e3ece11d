"""Streaming jobs for incoming dump records and links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators.extraction import (
    explode_links,
    extract_link_targets,
    untitled_records,
)
from linkloom.operators.graph import Graph, distinct_pages, assign_page_ids
from linkloom.operators.rank_variants import rank_within_error
from linkloom.operators.ranking import Lane
from linkloom.plans.actions import run_concurrently
from linkloom.plans.lineage import (
    SizedFrame,
    checkpoint,
    materialize_with_size,
    measure_materialized,
    write_through,
)
from linkloom.plans.ordering import build_contiguous_id_mapper
from linkloom.plans.skew import lookup_join
from linkloom.sources.tables import SCHEMAS
from linkloom.streaming.base import StreamJob


class LinkGraphStream(StreamJob):
    """Build the edge table from incoming dump records. Unresolved (red) links are buffered until their target arrives."""

    input_table = "dump_records"

    def __init__(self, spark: SparkSession, store: str) -> None:
        super().__init__(spark, store)
        link_schema = "record_id bigint, src string, dst string"
        self.pages = self.table("pages", "page string", cluster_by="page")
        self.edges = self.table("edges", link_schema)
        self.waiting = self.table("waiting", link_schema, "dst", "record_id")
        self.quarantine = self.table(
            "quarantine", f"{SCHEMAS['dump_records']}, reason string"
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        parsed = extract_link_targets(batch)
        page_names = materialize_with_size(
            parsed.selectExpr(
                "posexplode(array_prepend(targets, page)) AS (place, page)"
            )
            .groupBy("page")
            .agg(F.expr("any(place = 0) AS arrives"))
        )
        existing_pages = self.pages.read(
            before=version, matching=page_names.project("page")
        ).withColumn("known", F.lit(True))
        pages = materialize_with_size(
            page_names.frame.join(existing_pages, "page", "left").filter(
                "arrives OR known"
            )
        )
        new_pages = materialize_with_size(
            pages.frame.filter("known IS NULL").select("page")
        )
        targets = pages.project("page AS dst", "true AS found")
        links = checkpoint(
            lookup_join(explode_links(parsed, "record_id"), targets, "dst", "left")
        )

        resolved_links = checkpoint(
            self.waiting.read(before=version, matching=new_pages.project("page AS dst"))
        )
        run_concurrently(
            self.spark,
            lambda: self.edges.write(
                version, links.filter("found").drop("found").unionByName(resolved_links)
            ),
            lambda: self.waiting.write(
                version, links.filter("found IS NULL"), deleted_keys=resolved_links
            ),
            lambda: self.pages.write(version, new_pages.frame),
            lambda: self.quarantine.write(version, untitled_records(batch)),
        )

    def result(self) -> DataFrame:
        """Return (record_id, src, dst) for each link whose target page exists."""
        return self.edges.read()


class InlinkCountStream(StreamJob):
    """Maintain in-link counts per page. Each batch looks up only its own pairs and pages, and upserts the changed counts."""

    input_table = "page_links"

    def __init__(self, spark: SparkSession, store: str, titles: DataFrame) -> None:
        super().__init__(spark, store)
        if self.table("pairs", "src string, dst string").next_version():
            raise ValueError(
                f"{store} holds its pairs by name, which is no longer read: start a new store"
            )
        self.vertices = self._numbered(distinct_pages(titles))
        self.pairs = self.table("id_pairs", "src bigint, dst bigint", cluster_by="src")
        counts_schema = (
            "page string, in_degree bigint, linking_pages bigint, last_added timestamp"
        )
        self.counts = self.table("counts", counts_schema, "page")

    def _numbered(self, pages: DataFrame) -> SizedFrame:
        """Return (page, id) for `pages`. IDs are persisted across restarts because the stored pairs reference them."""
        dictionary = self.table("dictionary", "page string, id bigint")
        version = dictionary.next_version()
        new_pages = assign_page_ids(
            pages.join(dictionary.read(), "page", "left_anti"), ordered=False
        )
        if new_pages.rows:
            new_ids = (
                build_contiguous_id_mapper(new_pages.frame, "id")("id")
                + dictionary.read().count()
            )
            dictionary.write(version, new_pages.frame.withColumn("id", new_ids))
        page_ids = dictionary.read()
        return (
            materialize_with_size(page_ids.join(pages, "page", "left_semi"))
            if version
            else measure_materialized(page_ids)
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        max_last_added = F.max("last_added").alias("last_added")
        # Page names are shuffled only for the ID lookup. Later steps use the IDs, which are much smaller.
        encoded_links = Graph.over(self.vertices, batch, ordered=False).links
        edges = write_through(encoded_links.withColumnRenamed("added_at", "last_added"))
        pairs = edges.selectExpr("src", "dst", "false AS known")
        if version:
            sources = materialize_with_size(edges.select("src").distinct())
            pairs = pairs.union(
                self.pairs.read(before=version, matching=sources).selectExpr(
                    "src", "dst", "true"
                )
            )
        new_pairs = write_through(
            pairs.groupBy("src", "dst")
            .agg(F.expr("any(known) AS known"))
            .filter("NOT known")
        )
        agg_exprs = (
            F.sum("in_degree").alias("in_degree"),
            F.sum("linking_pages").alias("linking_pages"),
            max_last_added,
        )
        in_degree_deltas = edges.selectExpr(
            "dst AS id", "1L AS in_degree", "0L AS linking_pages", "last_added"
        )
        deltas = (
            in_degree_deltas.union(new_pairs.selectExpr("dst", "0L", "1L", "NULL"))
            .groupBy("id")
            .agg(*agg_exprs)
        )

        def upsert_counts() -> None:
            page_deltas = materialize_with_size(
                deltas.join(self.vertices.for_join(), "id").drop("id")
            )
            previous_counts = self.counts.read(
                before=version, matching=page_deltas.project("page")
            )
            self.counts.write(
                version,
                page_deltas.frame.unionByName(previous_counts)
                .groupBy("page")
                .agg(*agg_exprs),
            )

        run_concurrently(
            self.spark, upsert_counts, lambda: self.pairs.write(version, new_pairs)
        )

    def result(self) -> DataFrame:
        """Return (page, in_degree, linking_pages, last_added) for each page with an incoming edge."""
        return self.counts.read()


class RankRefreshStream(StreamJob):
    """Refresh the full rank table after each batch of links, to within `relative_error` of each page's converged rank."""

    input_table = "page_links"

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        titles: DataFrame,
        relative_error: float = 0.01,
    ) -> None:
        super().__init__(spark, store)
        self.relative_error = relative_error
        self.edges = self.table("edges", "src bigint, dst bigint, weight bigint")
        self.ranks = self.table("ranks", "page string, rank double", "page")
        # The stored edges reference these IDs, so they must be stable across restarts.
        dictionary = self.table("dictionary", "page string, id bigint")
        if not dictionary.next_version():
            dictionary.replace(0, assign_page_ids(titles, ordered=False).frame)
        self.vertices = measure_materialized(dictionary.read())

    def apply(self, batch: DataFrame, version: int) -> None:
        # Encode and aggregate only this batch. A pair may have rows from several batches; their weights are additive.
        encoded_links = Graph.over(self.vertices, batch, ordered=False).links
        self.edges.write(
            version,
            encoded_links.groupBy("src", "dst").agg(F.count("*").alias("weight")),
        )
        edges = self.edges.read(before=version + 1)
        graph = Graph.of_weighted(
            self.vertices, SizedFrame.of_numbers(edges, edges.count())
        )
        previous_ranks = self.ranks.read(before=version).withColumnRenamed(
            "rank", "old_rank"
        )
        self.ranks.replace(
            version, rank_within_error(graph, previous_ranks, self.relative_error)
        )

    def result(self) -> DataFrame:
        """Return (page, rank). Until the first link arrives, every page has the base rank of a page with no in-links."""
        if self.ranks.next_version():
            return self.ranks.read()
        return self.vertices.frame.select(
            "page", Lane.uniform(self.vertices.rows).base.alias("rank")
        )
