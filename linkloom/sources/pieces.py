"""Read plain and compressed text files in parallel as chunks, with position metadata to preserve their order."""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.sources.folders import read_first_bytes

# Supported dump compression codecs, keyed by file extension. Only bzip2 is splittable.
CODECS = {"bz2": "bzip2", "gz": "gzip"}

# Spark also decompresses files with these extensions, so they cannot be read as plain text.
_OTHER_CODECS = (".deflate", ".gzip", ".lz4", ".snappy", ".zst", ".zstd")

# Partition windows by runs of 2^16 chunks, so a large unsplittable file does not become a single window partition.
_RUN_BITS = 16
RUN_KEY = ["file_path", "split", "run"]

_MAX_CONCURRENT_PROBES = 32


def read_pieces(
    spark: SparkSession, path: str | list[str], separator: str
) -> DataFrame:
    """Read the files at `path` as chunks delimited by `separator`, rejecting file names Spark would misinterpret."""
    try:
        text = spark.read.text(path, lineSep=separator)
    except IllegalArgumentException as error:
        raise ValueError(
            f"cannot list {path}; file names must not have a colon"
        ) from error
    for name in map(name_of, text.inputFiles()):
        if ":" in name:
            raise ValueError(
                f"rename {name}: Hadoop cannot open a file whose name has a colon"
            )
        if name.lower().endswith(_OTHER_CODECS):
            raise ValueError(
                f"rename or recompress {name}: dump files are plain, .gz or .bz2"
            )
    return text


def with_file_position(text: DataFrame) -> DataFrame:
    """Add file metadata and a (split, place) sort key that increases monotonically within each file."""
    return text.selectExpr(
        "value",
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
    )


def with_run_id(chunks: DataFrame) -> DataFrame:
    """Add a `run` column so that `RUN_KEY` identifies a bounded group of consecutive chunks."""
    return chunks.withColumn("run", F.shiftright("place", _RUN_BITS))


def infer_codec(file_name: Column | str) -> Column:
    """Infer the compression codec from the file extension, defaulting to 'none'."""
    codec_by_extension = F.create_map(
        *(F.lit(item) for pair in CODECS.items() for item in pair)
    )
    return F.coalesce(
        codec_by_extension[F.regexp_extract(file_name, r"\.(\w+)\z", 1)], F.lit("none")
    )


def name_of(uri: str) -> str:
    """Return the percent-decoded last segment of a URI."""
    return unquote(uri.rpartition("/")[2])


def file_name() -> Column:
    """Return a column expression equivalent to `name_of` applied to `file_path`."""
    return F.expr(
        "url_decode(replace(substring_index(file_path, '/', -1), '+', '%2B')) AS file_name"
    )


def escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape its glob characters so that Spark reads the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))


def find_files_with_bom(spark: SparkSession, uris: list[str]) -> list[str]:
    """Return the URIs of files that start with a byte-order mark, which Spark's reader silently strips."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_PROBES) as pool:
        prefixes = pool.map(
            lambda uri: read_first_bytes(spark, unquote(uri), len(BOM_UTF8)), uris
        )
        return [
            uri
            for uri, prefix in zip(uris, prefixes, strict=True)
            if prefix == BOM_UTF8
        ]
