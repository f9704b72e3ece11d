"""Queries that run the operators with production parameters, given a SparkSession and a directory of Parquet tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.decontamination import find_contamination
from linkloom.llm.near_duplicates import near_duplicate_groups
from linkloom.llm.packing import pack_documents
from linkloom.llm.pseudonyms import pseudonymize
from linkloom.llm.repetition import evaluate_repetition
from linkloom.llm.sharding import assign_shards
from linkloom.llm.token_store import read_token_store, write_token_store
from linkloom.llm.tokens import Vocabulary
from linkloom.llm.toxicity import fit_toxicity_model, score_toxicity
from linkloom.plans.lineage import scratch_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Spark redacts config values whose key contains "secret" from logs and listings.
PSEUDONYM_SECRET_CONF = "spark.linkloom.pseudonymSecret"
_DEMO_SECRET = "a public key for trial runs"

log = logging.getLogger(__name__)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key. If unset, log a warning and fall back to the public demo key."""
    secret = spark.conf.get(PSEUDONYM_SECRET_CONF, None)
    if secret is None:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_SECRET_CONF
        )
    return (_DEMO_SECRET if secret is None else secret).encode()


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    return evaluate_repetition(read_corpus_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("n_repeats", "covered_fraction", "longest_repeat"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), Vocabulary.load(spark)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking pairs with three-word shingle Jaccard similarity >= 0.9."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, similarity=0.9
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and the number of PII values replaced."""
    pseudonymized = pseudonymize(
        read_corpus_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    return pseudonymized.select(
        "doc_id", "text", F.size("pseudonyms").cast("long").alias("n_pseudonyms")
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a token store to `output_dir`, then read it back and return each document's position and checksum."""
    output_dir = output_dir or scratch_path(spark, "tokens")
    write_token_store(
        read_corpus_table(spark, data_dir, "documents"),
        Vocabulary.load(spark),
        output_dir,
    )
    return read_token_store(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least 80% of the item's five-word shingles."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards of nearly equal byte size.

    `law` is `bytes` because rows are assigned by size rather than by key. Changing the shard count
    reassigns all rows, so `grown_shard` is null.
    """
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"), 40
    ).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. `held_out` flags the third of documents reserved for model evaluation."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_holdout = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity_model(docs, labels.filter(~is_holdout))
    return score_toxicity(docs, model).select(
        "doc_id", is_holdout.alias("held_out"), "score", "predicted"
    )
