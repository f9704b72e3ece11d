"""Turn raw documents into packed training sequences in five stages, each persisted as Parquet.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the input tables. All stages but
the last preserve the input columns, including any extra ones. Empty input produces empty output, and
texts are never truncated.

    spark-submit --py-files linkloom.zip corpus_pipeline.py TABLE_FOLDER OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.llm.decontamination import drop_contaminated
from linkloom.llm.near_duplicates import drop_near_duplicates
from linkloom.llm.packing import pack_documents
from linkloom.llm.pseudonyms import pseudonymize
from linkloom.llm.queries import get_pseudonym_key, read_corpus_table
from linkloom.llm.repetition import drop_repetitive
from linkloom.llm.storage import store
from linkloom.llm.tokens import Vocabulary
from linkloom.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, too short or repetitive. Duplicate rows are kept."""
    return drop_repetitive(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, similarity threshold 0.8).

    Identical rows are deduplicated and rows without an id are dropped. Texts without words never match each other.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a `benchmark` item or have no id. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and update `n_chars` where the text changed. No rows are dropped."""
    pseudonymized_df = pseudonymize(
        docs.select("text", F.struct("*").alias("row")), get_pseudonym_key(spark)
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.expr("if(size(pseudonyms) > 0, length(text), row.n_chars)")
        )
    return pseudonymized_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize rows with an id and pack their chunks into 1,024-token sequences. Null text is treated as empty."""
    return pack_documents(docs, Vocabulary.load(spark)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return one row per packed chunk, with its token ids."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("linkloom-corpus"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
