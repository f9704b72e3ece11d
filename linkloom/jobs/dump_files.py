"""Jobs that use the byte offsets of a dump's records: fetching pages, repacking files and counting templates."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.names import normalize_title
from linkloom.jobs.dumps import index_dump
from linkloom.operators.extraction import extract_page_name
from linkloom.plans.lineage import materialize_with_size
from linkloom.plans.ordering import number_rows, compute_running_totals
from linkloom.plans.skew import lookup_join
from linkloom.sources.dumps import PAGE_END, PAGE_START, RECORD_ORDER, scan_dump
from linkloom.sources.folders import (
    SET_ASIDE_NAME,
    qualify_path,
    publishing,
    writer_without_success_marker,
)
from linkloom.sources.pieces import CODECS, infer_codec
from linkloom.sources.spans import read_tagged_spans
from linkloom.sources.task_files import read_records

logger = logging.getLogger(__name__)

_INDEX_SCHEMA = "page string, record_no int, file_name string, byte_offset bigint, byte_length bigint"

# Split size for distributing an uncompressed file across tasks.
_FETCH_BYTES = 128 << 20
# Bin size for the range join of template calls to records. Each bin holds only a few of either.
_BLOCK_BYTES = 4096


def write_dump_index(spark: SparkSession, dump: str, index_path: str) -> None:
    """Write an index with the location, but not the text, of each titled record in a dump."""
    with publishing(spark, index_path):
        titled_df = index_dump(spark, dump).filter("page IS NOT NULL")
        numbered_df = number_rows(
            titled_df, ["page", "file_name", "byte_offset"], "place"
        ).frame
        first_positions = materialize_with_size(
            numbered_df.groupBy("page").agg(F.min("place").alias("first"))
        )
        index_df = lookup_join(numbered_df, first_positions, "page").withColumn(
            "record_no", F.expr("int(place - first + 1)")
        )
        index_df.drop("place", "first").write.parquet(index_path)


def fetch_pages(dump: str, index_path: str, requests_df: DataFrame) -> DataFrame:
    """Return (page, record_no, file_name, byte_offset, byte_length, record) for each record of each requested `page`.

    A page with no records gets one row with `record_no` 0. Only the required byte ranges of uncompressed files
    are read; compressed files are read once, up to the last requested record. A stale index raises an error.
    """
    spark = requests_df.sparkSession
    requested = materialize_with_size(
        requests_df.select("page").filter("page != ''").distinct()
    )
    offsets_df = materialize_with_size(
        lookup_join(
            spark.read.schema(_INDEX_SCHEMA).parquet(index_path),
            requested,
            "page",
            "left_semi",
        )
    ).frame
    split_id = F.when(
        infer_codec("file_name") == "none", F.expr(f"byte_offset DIV {_FETCH_BYTES}")
    )
    record = F.col("record").cast("string")
    is_record = record.startswith(PAGE_START) & record.endswith(PAGE_END)
    found_df = (
        offsets_df.repartition(F.col("file_name"), split_id)
        .sortWithinPartitions("file_name", "byte_offset")
        .mapInArrow(
            partial(read_records, qualify_path(spark, dump)),
            f"{_INDEX_SCHEMA}, record binary",
        )
        .withColumn(
            "record",
            F.when(is_record, record).otherwise(
                F.raise_error(f"{index_path} does not match {dump}")
            ),
        )
    )
    missing_df = requested.frame.join(
        offsets_df.filter("record_no = 1"), "page", "left_anti"
    ).withColumn("record_no", F.lit(0))
    return found_df.unionByName(missing_df, allowMissingColumns=True)


def repack_dump(
    spark: SparkSession,
    dump: str,
    output: str,
    files: int = 16,
    compression: str = "gzip",
) -> list[str]:
    """Rewrite a dump's records in order into `files` files of nearly equal size. Return the truncated input file names.

    File n is named `part-<n>...`; files with no records may be omitted.
    """
    if files < 1 or compression not in ("none", *CODECS.values()):
        raise ValueError(
            "name at least one file, and the compression none, gzip or bzip2"
        )
    with publishing(spark, output):
        scan = scan_dump(spark, dump, lambda record: {"record": record})
        ordered_df, totals = compute_running_totals(
            scan.ordered_records(), RECORD_ORDER, so_far=F.col("byte_length")
        )
        partition_id = F.expr(
            f"int((so_far - byte_length) * CAST({files} AS decimal(10)) DIV {totals['so_far'] or 1})"
        )
        partitioned_df = ordered_df.repartitionById(
            files, partition_id
        ).sortWithinPartitions("so_far")
        writer_without_success_marker(partitioned_df.select("record")).text(
            output, compression
        )
        truncated_df = scan.files().filter("cut_off").select("file_name")
        truncated_df.write.parquet(f"{output}/{SET_ASIDE_NAME}/files")
    if truncated_files := sorted(row.file_name for row in truncated_df.collect()):
        logger.warning("left out the unclosed tails of: %s", truncated_files)
    return truncated_files


def read_numbered_records(spark: SparkSession, dump: str) -> DataFrame:
    """Read a dump's records as (record_no, file_name, record), numbered from 1 by file name and position."""
    records = scan_dump(
        spark, dump, lambda record: {"record": record}
    ).ordered_records()
    numbered_df = number_rows(records, RECORD_ORDER, "before").frame
    return numbered_df.selectExpr("before + 1 AS record_no", "file_name", "record")


def count_template_usage(spark: SparkSession, dump: str) -> DataFrame:
    """Return (template, calls, pages): the number of `{{...}}` calls and distinct calling pages per template."""
    scan = scan_dump(spark, dump, lambda record: {"page": extract_page_name(record)})
    template_name = F.substring_index(
        F.expr("substr(record, 3, length(record) - 4)"), "|", 1
    )
    calls_df = read_tagged_spans(spark, dump, "{{", "}}").select(
        "file_path",
        "text_offset",
        F.expr(f"text_offset DIV {_BLOCK_BYTES} AS block"),
        normalize_title(F.btrim(template_name, F.lit(" \t\n\v\f\r"))).alias("template"),
    )
    blocks_sql = f"sequence(text_offset DIV {_BLOCK_BYTES}, (text_offset + byte_length - 1) DIV {_BLOCK_BYTES})"
    records_df = scan.located_records(count_marks=False).withColumnRenamed(
        "byte_offset", "text_offset"
    )
    record_blocks_df = records_df.selectExpr(
        "file_path AS in_file",
        f"explode({blocks_sql}) AS in_block",
        "text_offset AS start",
        "byte_length",
        "page",
    )
    join_condition = "file_path = in_file AND block = in_block AND text_offset - start BETWEEN 0 AND byte_length - 1"
    return (
        calls_df.filter("template != ''")
        .join(record_blocks_df, F.expr(join_condition), "left")
        .groupBy("template")
        .agg(F.count("*").alias("calls"), F.count_distinct("page").alias("pages"))
    )
