"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

A document contains an item if it includes at least a given fraction of the item's word shingles. As in LSH
Ensemble (Zhu et al., 2016), sets are partitioned by size and each partition's parameters are derived from its
upper bound. The sketches are bottom-k MinHashes (Broder, 1997). A fixed-length sketch of a long document
would miss short items, so a document's sketch instead keeps all hashes up to the maximum hash of the
partitions whose items it could contain. This yields no false negatives. Only built-in Spark functions are used.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.batches import select_texts_with_id, sanitize_text
from linkloom.llm.storage import (
    with_corpus_join_hint,
    should_broadcast_to_corpus,
    store,
    store_with_stats,
)
from linkloom.plans.lineage import SizedFrame
from linkloom.plans.skew import lookup_join

# Sketches are sized so that a contained item matches this many hashes, so one common phrase does not yield a candidate.
_GUARANTEED_MATCHES = 3


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    containment: float = 0.8,
) -> DataFrame:
    """Return (doc_id, item_id, shared_shingles, item_shingles, containment) for each item found in a document.

    `benchmark` must have `item_id` and `text` columns. Texts are tokenized into lowercase alphanumeric words,
    so differences in punctuation and spacing do not prevent a match. Texts shorter than one shingle, including
    null and empty ones, never match. Shingles from rows with the same id are merged into one set. Documents
    and items with a null id are excluded. Other columns are ignored.
    """
    if not 0 < containment <= 1:
        raise ValueError("containment must lie above 0 and at most at 1")
    threshold = Fraction(str(containment))
    texts = select_texts_with_id(docs)
    items = benchmark.filter(F.col("item_id").isNotNull()).select(
        "item_id", sanitize_text().alias("text")
    )
    item_shingles = store_with_stats(
        _explode_shingles(items, "item_id", shingle_words).drop("windows").distinct()
    )
    candidates = store(
        _candidates(
            texts,
            _build_item_sketches(item_shingles.frame, threshold),
            shingle_words,
            threshold,
        )
    )

    candidate_texts = texts.join(
        with_corpus_join_hint(store_with_stats(candidates.select("doc_id").distinct())),
        "doc_id",
        "left_semi",
    )
    candidate_shingles = _explode_shingles(
        candidate_texts, "doc_id", shingle_words
    ).select("doc_id", "shingle")
    overlap_counts = (
        _join_benchmark(
            candidate_shingles, item_shingles.project("item_id", "shingle"), "shingle"
        )
        .groupBy("doc_id", "item_id")
        .agg(F.count_distinct("shingle").alias("shared_shingles"))
    )
    return (
        overlap_counts.join(candidates, ["doc_id", "item_id"])
        .filter(
            F.col("shared_shingles")
            >= _min_required_count(F.col("item_shingles"), threshold)
        )
        .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    containment: float = 0.8,
) -> DataFrame:
    """Drop documents flagged by `find_contamination`. Rows with a null id are not checked and are also dropped."""
    matches = find_contamination(docs, benchmark, shingle_words, containment)
    contaminated_ids = with_corpus_join_hint(
        store_with_stats(matches.select("doc_id").distinct())
    )
    return docs.filter(F.col("doc_id").isNotNull()).join(
        contaminated_ids, docs["doc_id"] == contaminated_ids["doc_id"], "left_anti"
    )


def _explode_shingles(texts: DataFrame, id_col: str, shingle_words: int) -> DataFrame:
    """Return (id_col, windows, shingle, hash) per shingle. `windows` is the text's shingle count. Spark prunes unused columns."""
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}\p{M}]+"), "")
    # Use a generator (explode) so Spark tokenizes each text once instead of once per reference to `words`.
    tokenized = texts.select(id_col, F.explode(F.array(words)).alias("words"))
    with_counts = tokenized.withColumn(
        "windows", F.size("words") - (shingle_words - 1)
    ).filter("windows > 0")
    with_offsets = with_counts.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.col("windows") - 1))
    )
    word_cols = [F.col("words")[F.col("place") + i] for i in range(shingle_words)]
    return with_offsets.select(
        id_col,
        "windows",
        F.concat_ws(" ", *word_cols).alias("shingle"),
        F.xxhash64(*word_cols).alias("hash"),
    )


def _build_item_sketches(item_shingles: DataFrame, threshold: Fraction) -> SizedFrame:
    """Return (item_id, item_shingles, size_class, needed_matches, hash) for each hash in an item's sketch.

    Size class c covers items with 2^c to 2^(c+1) - 1 shingles. Its sketch length is the number of shingles
    of its largest possible item that a matching document may be missing, plus `_GUARANTEED_MATCHES`.
    """
    size = F.col("item_shingles")
    size_class = F.col("size_class")
    upper_bound = F.pow(2, size_class + 1).cast("long") - 1
    sketch_length = (
        upper_bound - _min_required_count(upper_bound, threshold) + _GUARANTEED_MATCHES
    )
    sketches = (
        item_shingles.groupBy("item_id")
        .agg(
            F.count("*").alias("item_shingles"),
            F.sort_array(F.collect_set("hash")).alias("hashes"),
        )
        .withColumn("size_class", F.length(F.bin(size)) - 1)
        .withColumn("sketch", F.slice("hashes", 1, sketch_length.cast("int")))
    )
    needed_matches = (
        F.size("sketch") - (size - _min_required_count(size, threshold))
    ).alias("needed_matches")
    hashes = F.explode("sketch").alias("hash")
    return store_with_stats(
        sketches.select("item_id", size, size_class, needed_matches, hashes)
    )


def _candidates(
    texts: DataFrame, item_sketches: SizedFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return (doc_id, item_id, item_shingles) for the pairs whose sketches share enough hashes."""
    # Safe to collect: at most 63 size classes. A class applies to documents with enough shingles to match its smallest item.
    class_stats = item_sketches.frame.groupBy("size_class").agg(
        F.max("hash"), F.min(_min_required_count(F.col("item_shingles"), threshold))
    )
    cutoff = F.lit(None).cast("long")
    for _, max_hash, min_shingles in sorted(
        class_stats.collect(), key=lambda row: row[1]
    ):
        cutoff = F.when(F.col("windows") >= min_shingles, max_hash).otherwise(cutoff)
    doc_sketches = (
        _explode_shingles(texts, "doc_id", shingle_words)
        .filter(F.col("hash") <= cutoff)
        .select("doc_id", "hash")
    )
    return (
        _join_benchmark(doc_sketches, item_sketches, "hash")
        .groupBy("doc_id", "item_id", "item_shingles", "needed_matches")
        .agg(F.count_distinct("hash").alias("matches"))
        .filter("matches >= needed_matches")
        .select("doc_id", "item_id", "item_shingles")
    )


def _join_benchmark(corpus: DataFrame, lookup: SizedFrame, join_key: str) -> DataFrame:
    """Join the corpus to a benchmark lookup table, salting skewed keys if the table is too large to broadcast."""
    return (
        corpus.join(F.broadcast(lookup.frame), join_key)
        if should_broadcast_to_corpus(lookup)
        else lookup_join(corpus, lookup, join_key)
    )


def _min_required_count(size: Column, threshold: Fraction) -> Column:
    """Return ceil(size * threshold) using exact integer arithmetic."""
    return F.call_function(
        "div",
        size * threshold.numerator + (threshold.denominator - 1),
        F.lit(threshold.denominator),
    )
