"""Cluster near-duplicate documents with an exact Jaccard self-join on word shingles and connected components.

1. Deduplicate documents with identical shingle sets, keeping the smallest id as the representative.
2. Generate candidates from PartEnum signatures, keeping only each document's rarest signatures.
3. Merge signature buckets with overlapping documents into candidate groups, since near-duplicates share
   hundreds of signatures. Every pair of similar sets appears together in at least one group.
4. Compare the sets in each group exactly, in blocks of bounded size, and emit only the edges that span
   each cluster. No step materializes all pairs in a cluster.

Each group's most central set, its pivot, is replicated to every block. Sets connected to the pivot need not be
compared with each other, so a large cluster of duplicates takes linear work. The remaining sets are compared with
all other blocks; that work is distributed across tasks but grows with the product of the two counts.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkloom.llm.batches import (
    select_texts_with_id,
    sanitize_text,
    temp_column_name,
    with_text_columns,
)
from linkloom.llm.components import find_component_roots
from linkloom.llm.partenum import PartEnum, find_shared_signatures
from linkloom.llm.shingles import cluster_by_jaccard, build_shingle_sets
from linkloom.llm.storage import store, store_with_stats
from linkloom.plans.lineage import SizedFrame, checkpoint_with_metrics
from linkloom.plans.skew import lookup_join

# Approximate maximum number of shingles per block. Each set counts as at least `_MIN_WEIGHT` shingles.
_BLOCK_WEIGHT = 1 << 20
_MIN_WEIGHT = 1 << 10
# Split a group into up to this many blocks for parallelism, even if fewer would fit in memory.
_BLOCKS_FOR_BALANCE = 16

# `version` is the hash of the text and distinguishes rows with the same id.
_TEXT_KEY = ["doc_id", "version"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_sets: int = 128,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id), where `component_id` is the smallest id in the connected component.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least `similarity`. Texts are
    split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than `shingle_words` words forms
    a single shingle; null or blank texts are never linked. Shingles are compared by 64-bit hash.
    Candidate groups with more than `block_sets` sets are split across tasks.

    Rows with the same id are treated as one document, using the text with the largest hash. Rows with a null
    id are excluded, and columns other than `doc_id` and `text` are ignored.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must lie above 0 and at most at 1")
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    texts = select_texts_with_id(docs).withColumn("version", F.xxhash64("text"))
    fingerprints = store(_compute_fingerprints(texts, shingle_words))
    representatives, metrics = checkpoint_with_metrics(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"),
            F.min_by("version", "doc_id").alias("version"),
            F.max("size").alias("size"),
        ),
        F.expr("count(*) AS sets"),
        F.expr("coalesce(sum(size), 0) AS elements"),
        cut=store,
    )

    scheme = PartEnum(threshold)
    distinct_texts = _filter_texts(
        SizedFrame.of_numbers(representatives.filter("size > 0"), metrics["sets"]),
        texts,
    )
    shared_signatures, pruning_budgets = find_shared_signatures(
        distinct_texts, shingle_words, scheme, scheme.expected_signatures(**metrics)
    )
    members = store_with_stats(
        _build_candidate_groups(shared_signatures, pruning_budgets).join(
            representatives.drop("fingerprint"), "doc_id"
        )
    )
    shingle_sets = store_with_stats(
        _build_shingle_sets(_filter_texts(members, texts), shingle_words)
    )
    components = find_component_roots(
        _spanning_links(members.frame, shingle_sets, threshold, block_sets)
    )

    with_components = representatives.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    component_ids = store_with_stats(
        with_components.select(
            "fingerprint", F.coalesce("parent", "doc_id").alias("component_id")
        )
    )
    return lookup_join(fingerprints, component_ids, "fingerprint").selectExpr(
        "doc_id", "size AS n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Deduplicate `docs`, keeping one unmodified row with the smallest id per `near_duplicate_groups` cluster."""
    clusters = near_duplicate_groups(docs, shingle_words, similarity)
    root_ids = store(clusters.filter("doc_id = component_id").select("doc_id"))
    root_docs = docs.join(root_ids, docs["doc_id"] == root_ids["doc_id"], "left_semi")
    row_number_col = temp_column_name("copy")
    dedup_window = Window.partitionBy("doc_id").orderBy(
        F.xxhash64(sanitize_text()).desc()
    )
    return (
        root_docs.withColumn(row_number_col, F.row_number().over(dedup_window))
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )


def _compute_fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return (doc_id, version, size, fingerprint) with a 128-bit hash of each shingle set. Empty sets get unique values."""

    def fingerprint_batch(text_batch: pa.Array) -> dict[str, pa.Array]:
        shingle_sets = build_shingle_sets(text_batch, shingle_words)
        return {
            "size": pa.array(map(len, shingle_sets)),
            "fingerprint": pa.array(map(xxhash.xxh3_128_digest, shingle_sets)),
        }

    fingerprinted = with_text_columns(
        texts, "text", "size long, fingerprint binary", fingerprint_batch
    )
    deduplicated = fingerprinted.groupBy("doc_id").agg(
        F.max(F.struct("version", "size", "fingerprint")).alias("row")
    )
    fingerprint = F.expr(
        "if(row.size > 0, row.fingerprint, unhex(hex(doc_id))) AS fingerprint"
    )
    return deduplicated.select("doc_id", "row.version", "row.size", fingerprint)


def _filter_texts(selected_docs: SizedFrame, texts: DataFrame) -> DataFrame:
    return texts.join(
        selected_docs.project(*_TEXT_KEY).for_join(), _TEXT_KEY, "left_semi"
    )


def _build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def serialize_shingles(text_batch: pa.Array) -> dict[str, pa.Array]:
        return {
            "shingles": pa.array(
                [
                    shingles.tobytes()
                    for shingles in build_shingle_sets(text_batch, shingle_words)
                ]
            )
        }

    with_shingles = with_text_columns(
        texts.dropDuplicates(_TEXT_KEY), "text", "shingles binary", serialize_shingles
    )
    return with_shingles.select("doc_id", "shingles")


def _build_candidate_groups(
    shared_signatures: DataFrame, pruning_budgets: DataFrame
) -> DataFrame:
    """Return (home, doc_id, centrality), where documents that retain the same signature share a group id, `home`.

    A signature's group id is the smallest document id within two hops of it. Unlike a transitive closure,
    this cannot chain loosely related documents into one giant group.
    """
    buckets = shared_signatures.groupBy("signature").agg(
        F.count("*").alias("holders"), F.min("doc_id").alias("first_holder")
    )
    band_window = Window.partitionBy("doc_id", "band")
    rarest_signatures = store(
        lookup_join(shared_signatures, store_with_stats(buckets), "signature")
        .join(pruning_budgets.dropDuplicates(["doc_id", "band"]), ["doc_id", "band"])
        .withColumn(
            "place",
            F.row_number().over(band_window.orderBy(F.desc("holders"), "signature")),
        )
        .withColumn("centrality", F.sum("holders").over(band_window))
        .filter("place > spare")
        .select(
            "signature",
            "doc_id",
            "centrality",
            F.min("first_holder").over(band_window).alias("nearby"),
        )
    )
    signature_groups = rarest_signatures.groupBy("signature").agg(
        F.min("nearby").alias("home"), F.count("*").alias("holders")
    )
    members = lookup_join(
        rarest_signatures,
        store_with_stats(signature_groups.filter("holders > 1").drop("holders")),
        "signature",
    )
    return members.groupBy("home", "doc_id").agg(
        F.max("centrality").alias("centrality")
    )


def _spanning_links(
    members: DataFrame, shingle_sets: SizedFrame, similarity: Fraction, block_sets: int
) -> DataFrame:
    """Return (node, parent) edges with the same connected components as all similar pairs in the candidate groups."""
    pivot = F.max_by("doc_id", F.struct("centrality", "doc_id")).alias("centre")
    group_stats = store_with_stats(
        members.groupBy("home").agg(_num_blocks(block_sets).alias("blocks"), pivot)
    )
    block_ids_expr = "if(doc_id = centre, sequence(0, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"
    block_assignments = lookup_join(members, group_stats, "home").selectExpr(
        "home", f"explode({block_ids_expr}) AS tile", "doc_id", "centre"
    )
    block_clusters = store(
        _compare_within_tiles(block_assignments, shingle_sets, similarity)
    )
    cross_block_tiles = store_with_stats(_remaining_tiles(block_clusters, block_sets))
    clusters = (
        block_clusters.union(
            _compare_within_tiles(cross_block_tiles.frame, shingle_sets, similarity)
        )
        if cross_block_tiles.rows
        else block_clusters
    )
    return clusters.filter("first < doc_id").selectExpr(
        "doc_id AS node", "first AS parent"
    )


def _remaining_tiles(block_clusters: DataFrame, block_sets: int) -> DataFrame:
    """Return (home, tile, doc_id, centre) assignments for the cross-block comparisons in split groups.

    Each set not connected to the pivot must be compared with all others in its group. Sets are rehashed into
    blocks, with the unconnected (`loose`) blocks first. Each of those forms a tile with every later block.
    """
    block_counts = block_clusters.groupBy("home", "attached").agg(
        _num_blocks(block_sets).alias("blocks"), F.max("tile").alias("top")
    )
    unresolved_groups = (
        block_counts.groupBy("home")
        .agg(
            *map(
                F.expr,
                [
                    "sum(blocks) AS blocks",
                    "sum(if(attached, 0, blocks)) AS loose",
                    "max(top) > 0 AS split",
                ],
            )
        )
        .filter("split AND loose > 0")
    )
    block_expr = "if(attached, loose + pmod(xxhash64(doc_id), blocks - loose), pmod(xxhash64(doc_id), loose)) AS block"
    tile_expr = "least(block, other) * blocks + greatest(block, other) AS tile"
    return (
        lookup_join(block_clusters, store_with_stats(unresolved_groups), "home")
        .dropDuplicates(["home", "doc_id"])
        .selectExpr(
            "*",
            block_expr,
            "explode(sequence(0, if(attached, loose, blocks) - 1)) AS other",
        )
        .filter("other != block")
        .selectExpr("home", tile_expr, "doc_id", "doc_id AS centre")
    )


def _num_blocks(block_sets: int) -> Column:
    blocks_for_memory = F.ceil(
        F.sum(F.greatest("size", F.lit(_MIN_WEIGHT))) / _BLOCK_WEIGHT
    )
    return F.greatest(
        blocks_for_memory,
        F.least(F.ceil(F.count("*") / block_sets), F.lit(_BLOCKS_FOR_BALANCE)),
    )


def _compare_within_tiles(
    tile_assignments: DataFrame, shingle_sets: SizedFrame, similarity: Fraction
) -> DataFrame:
    """Cluster each tile by Jaccard similarity and return (home, tile, doc_id, size, first, attached).

    `first` is the smallest id in the document's cluster, and `attached` is true if that cluster contains its `centre`.
    """

    def cluster_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        doc_ids = tile["doc_id"].to_numpy()
        shingle_arrays = [
            np.frombuffer(serialized, np.uint64)
            for serialized in tile["shingles"].to_pylist()
        ]
        root_ids = doc_ids[cluster_by_jaccard(shingle_arrays, similarity)]
        is_connected_to_pivot = (
            root_ids == root_ids[np.searchsorted(doc_ids, tile["centre"].to_numpy())]
        )
        result_columns = {
            "size": list(map(len, shingle_arrays)),
            "first": root_ids,
            "attached": is_connected_to_pivot,
        }
        return pa.table(
            {name: tile[name] for name in ("home", "tile", "doc_id")} | result_columns
        )

    output_schema = (
        "home long, tile long, doc_id long, size long, first long, attached boolean"
    )
    # Tile sizes are skewed. Range partitioning balances the tasks, whereas hash partitioning could co-locate large tiles.
    tiles = lookup_join(tile_assignments, shingle_sets, "doc_id").repartitionByRange(
        "home", "tile"
    )
    return tiles.groupBy("home", "tile").applyInArrow(cluster_tile, output_schema)
