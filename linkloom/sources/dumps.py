"""Split plain and compressed dump files into records delimited by literal start and end tags.

Spark's text source splits the files on the end tag, in parallel where the codec allows. Each piece
containing a start tag yields a record beginning at that tag. The exception is a file's last piece
when no end tag follows it: the file is truncated, and the incomplete record is dropped.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkloom.plans.lineage import SizedFrame, materialize_with_size, write_through
from linkloom.plans.settings import get_shuffle_partitions
from linkloom.sources.pieces import (
    RUN_KEY,
    infer_codec,
    file_name,
    with_run_id,
    escape_glob_path,
    name_of,
    with_file_position,
    read_pieces,
    find_files_with_bom,
)
from linkloom.sources.spans import read_tagged_spans

# Tags that delimit a page in a dump.
PAGE_START = "<page>"
PAGE_END = "</page>"

LARGE_FILE_BYTES = 128 * 1024 * 1024

_PIECE_KEY = ["file_path", "split", "place"]
RECORD_ORDER = ["file_name", *_PIECE_KEY]

FieldExtractor = Callable[[Column], Mapping[str, Column]]


@dataclass(frozen=True)
class DumpScan:
    """The result of a single scan of dump files."""

    pieces: DataFrame
    endings: SizedFrame
    unclosed_tails: SizedFrame
    field_names: tuple[str, ...]

    def files(self) -> DataFrame:
        """Return one row per non-empty file: file_path, file_name and cut_off."""
        return self.endings.frame.select("file_path", file_name(), "cut_off")

    @cached_property
    def file_sizes(self) -> DataFrame:
        """Each file's decompressed size and byte-order mark (BOM) size, as (file_path, file_bytes, mark_bytes)."""
        files = _with_bom_bytes(self.endings.frame)
        return files.selectExpr(
            "file_path", "text_bytes + mark_bytes AS file_bytes", "mark_bytes"
        )

    def records(self) -> DataFrame:
        """Return one row per record: file_path, file_name and the extracted fields."""
        return self._closed(self.pieces).select(
            "file_path", file_name(), *self.field_names
        )

    def ordered_records(self) -> DataFrame:
        """Like `records`, with each record's byte_length and the columns of `RECORD_ORDER`."""
        return self._closed(self.pieces).select(
            file_name(), *_PIECE_KEY, "byte_length", *self.field_names
        )

    def located_records(self, count_marks: bool = True) -> DataFrame:
        """Like `records`, with each record's byte_offset and byte_length in the decompressed file."""
        bom_sizes = (
            self.file_sizes
            if count_marks
            else self.files().selectExpr("file_path", "0L AS mark_bytes")
        )
        pieces = with_run_id(self.pieces)
        bytes_before = F.sum("bytes").over(
            Window.partitionBy("file_path").orderBy("split", "run")
        ) - F.col("bytes")
        run_offsets = (
            pieces.groupBy(*RUN_KEY)
            .agg(F.sum("piece_bytes").alias("bytes"))
            .join(bom_sizes, "file_path")
            .select(*RUN_KEY, (F.col("mark_bytes") + bytes_before).alias("run_start"))
        )
        end_offset = F.col("run_start") + F.sum("piece_bytes").over(
            Window.partitionBy(*RUN_KEY).orderBy("place")
        )
        with_offsets = pieces.join(run_offsets, RUN_KEY).withColumn(
            "byte_offset", end_offset - F.col("byte_length")
        )
        return self._closed(with_offsets).select(
            "file_path", file_name(), "byte_offset", "byte_length", *self.field_names
        )

    def _closed(self, pieces: DataFrame) -> DataFrame:
        return pieces.filter("opened").join(
            self.unclosed_tails.for_join(), _PIECE_KEY, "left_anti"
        )


def scan_dump(
    spark: SparkSession,
    path: str | list[str],
    extract_fields: FieldExtractor,
    start_tag: str = PAGE_START,
    end_tag: str = PAGE_END,
    large_file_bytes: int = LARGE_FILE_BYTES,
) -> DumpScan:
    """Scan the files at `path` once, keeping only the fields that `extract_fields` returns for each record.

    An unsplittable file must be decompressed by a single task. If it exceeds `large_file_bytes`, its
    pieces are repartitioned to parallelize the much more expensive field extraction.
    """
    if _tags_can_overlap(start_tag, end_tag):
        raise ValueError(
            f"the tags {start_tag!r} and {end_tag!r} can overlap; use scan_tagged_records"
        )
    raw_pieces = read_pieces(spark, path, end_tag)
    is_splittable = infer_codec("_metadata.file_name").isin("none", "bzip2")
    needs_repartition = ~is_splittable & (
        F.col("_metadata.file_size") > large_file_bytes
    )
    repartitioned = with_file_position(
        raw_pieces.filter(needs_repartition)
    ).repartition(get_shuffle_partitions(spark), "place")

    piece = F.col("value")
    from_start_tag = F.substr(
        piece.cast("binary"), F.octet_length(F.substring_index(piece, start_tag, 1)) + 1
    )
    record = F.when(
        piece.contains(start_tag),
        F.concat(from_start_tag.cast("string"), F.lit(end_tag)),
    )
    fields = extract_fields(F.col("record"))
    pieces = write_through(
        with_file_position(raw_pieces.filter(~needs_repartition))
        .unionByName(repartitioned)
        .withColumn("record", record)
        .select(
            "file_path",
            "file_size",
            "split",
            "place",
            (F.octet_length(piece).cast("bigint") + len(end_tag.encode())).alias(
                "piece_bytes"
            ),
            F.col("record").isNotNull().alias("opened"),
            F.octet_length("record").cast("bigint").alias("byte_length"),
            *(column.alias(name) for name, column in fields.items()),
        )
    )
    endings = _summarize_file_endings(pieces, start_tag, end_tag)
    return DumpScan(
        pieces,
        endings,
        materialize_with_size(endings.frame.filter("cut_off").select(_PIECE_KEY)),
        tuple(fields),
    )


def scan_tagged_records(
    spark: SparkSession, path: str, start_tag: str, end_tag: str
) -> DataFrame:
    """Return one (file_name, record) row per span from `start_tag` through the next `end_tag`, tags included."""
    if _tags_can_overlap(start_tag, end_tag):
        return read_tagged_spans(spark, path, start_tag, end_tag).select(
            file_name(), "record"
        )
    scan = scan_dump(spark, path, lambda record: {"record": record}, start_tag, end_tag)
    return scan.records().select("file_name", "record")


def list_dump_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Map the URI of each input file at `path` to its file name, including empty files."""
    return {
        uri: name_of(uri) for uri in read_pieces(spark, path, PAGE_END).inputFiles()
    }


def _tags_can_overlap(start_tag: str, end_tag: str) -> bool:
    """Return whether tag occurrences can overlap, making it unsafe to split a file on every end tag."""
    if not start_tag or not end_tag:
        raise ValueError("both a start tag and an end tag are required")
    tag_pairs = [(start_tag, end_tag), (end_tag, start_tag), (end_tag, end_tag)]
    has_overlap = any(
        first.endswith(second[:size])
        for first, second in tag_pairs
        for size in range(1, len(second))
    )
    return has_overlap or start_tag in end_tag or end_tag in start_tag


def _get_last_pieces(pieces: DataFrame, flag_col: str, *sum_cols: str) -> DataFrame:
    """Return the (split, place) and boolean `flag_col` of each file's last piece, with per-file sums of `sum_cols`."""
    sums = [F.sum(name).alias(name) for name in sum_cols]
    return (
        pieces.groupBy("file_path", "file_size", "split")
        .agg(
            F.max("place").alias("place"),
            F.max_by(flag_col, "place").alias(flag_col),
            *sums,
        )
        .groupBy("file_path", "file_size")
        .agg(F.max(F.struct("split", "place", flag_col)).alias("last"), *sums)
        .select("file_path", "file_size", "last.*", *sum_cols)
    )


def _summarize_file_endings(
    pieces: DataFrame, start_tag: str, end_tag: str
) -> SizedFrame:
    """Return each file's last piece position, text and BOM sizes in bytes, and truncation flag.

    The text source strips the end tag, so a file ending right after one looks like a file truncated
    mid-record. It also strips the BOM. An uncompressed file's size shows which were stripped, unless the
    tag and BOM have the same length. Files with an ambiguous ending are reread, split on the start tag.
    """
    tag_size = len(end_tag.encode())
    bom_size = len(BOM_UTF8)
    dropped_bytes = F.when(
        infer_codec("file_path") == "none",
        F.col("file_size") - F.col("piece_bytes") + tag_size,
    )
    unambiguous_bytes = F.when(
        F.lit(tag_size != bom_size) | (dropped_bytes != bom_size), dropped_bytes
    )
    last_pieces = materialize_with_size(
        _get_last_pieces(pieces, "opened", "piece_bytes").withColumn(
            "dropped", unambiguous_bytes
        )
    )
    endings = last_pieces.frame.withColumn(
        "ends_with_tag",
        F.expr(f"coalesce(dropped IN ({tag_size}, {tag_size + bom_size}), false)"),
    )
    if ambiguous_paths := _collect_file_paths(
        last_pieces.frame.filter("opened AND dropped IS NULL")
    ):
        rescanned = pieces.sparkSession.read.text(
            [escape_glob_path(uri) for uri in ambiguous_paths], lineSep=start_tag
        )
        end_tag_flags = _get_last_pieces(
            with_file_position(rescanned).withColumn(
                "closed", F.col("value").endswith(end_tag)
            ),
            "closed",
        )
        endings = endings.join(
            materialize_with_size(
                end_tag_flags.select("file_path", "closed")
            ).for_join(),
            "file_path",
            "left",
        )
        endings = endings.withColumn(
            "ends_with_tag", F.coalesce("closed", "ends_with_tag")
        )
    summary = endings.selectExpr(
        "file_path",
        "split",
        "place",
        f"piece_bytes - if(ends_with_tag, 0, {tag_size}) AS text_bytes",
        f"dropped - if(ends_with_tag, {tag_size}, 0) AS mark_bytes",
        "opened AND NOT ends_with_tag AS cut_off",
    )
    return SizedFrame(summary, last_pieces.rows, last_pieces.size_bytes)


def _with_bom_bytes(files: DataFrame) -> DataFrame:
    """Fill null `mark_bytes` values by checking the start of those files for a BOM."""
    spark = files.sparkSession
    if bom_paths := find_files_with_bom(
        spark, _collect_file_paths(files.filter("mark_bytes IS NULL"))
    ):
        bom_sizes = spark.createDataFrame(
            [(uri, len(BOM_UTF8)) for uri in bom_paths],
            "file_path string, found bigint",
        )
        files = files.join(bom_sizes, "file_path", "left").withColumn(
            "mark_bytes", F.coalesce("mark_bytes", "found")
        )
    return files.fillna({"mark_bytes": 0})


def _collect_file_paths(files: DataFrame) -> list[str]:
    # Safe to collect: at most one path per input file, no more than Spark's own file listing holds.
    return [row.file_path for row in files.select("file_path").collect()]
