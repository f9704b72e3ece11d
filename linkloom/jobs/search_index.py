"""Build and query an inverted index over a dump, with postings ordered by descending PageRank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators.extraction import build_graph, page_fields, extract_link_targets
from linkloom.operators.ranking import rank_pages
from linkloom.plans.lineage import materialize_with_size, write_through
from linkloom.plans.skew import lookup_join
from linkloom.sources.folders import publishing

_SCHEMA = "term string, page string, occurrences bigint, in_title boolean, rank double"


def write_search_index(records: DataFrame, output: str) -> None:
    """Publish (term, page, occurrences, in_title, rank), sorted by term and descending rank.

    A term is a lowercased sequence of Unicode letters, marks and numbers in a raw title or body. Sorting
    spreads a frequent term across files, and Parquet statistics let a search skip all other files.
    """

    def tokenize(column: str, in_title: bool) -> Column:
        words = F.regexp_extract_all(column, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        return F.struct(F.lit(in_title).alias("in_title"), words.alias("words"))

    with publishing(records.sparkSession, output):
        postings = write_through(
            page_fields(records)
            .select(
                "page",
                F.inline(F.array(tokenize("title", True), tokenize("body", False))),
            )
            .select("page", "in_title", F.explode("words").alias("word"))
            .groupBy(F.lower("word").alias("term"), "page")
            .agg(
                F.count("*").alias("occurrences"),
                F.bool_or("in_title").alias("in_title"),
            )
        )
        ranks = materialize_with_size(
            rank_pages(build_graph(extract_link_targets(records)))
        )
        lookup_join(postings, ranks, "page").orderBy(
            "term", F.desc("rank"), "page"
        ).write.parquet(output)


def read_search_index(spark: SparkSession, index_path: str) -> DataFrame:
    """Read all postings from a saved index."""
    return spark.read.schema(_SCHEMA).parquet(index_path)


def search(spark: SparkSession, index_path: str, term: str) -> DataFrame:
    """Return the postings for a term, ordered by descending rank."""
    return (
        read_search_index(spark, index_path)
        .filter(F.col("term") == F.lower(F.lit(term)))
        .orderBy(F.desc("rank"), "page")
    )
