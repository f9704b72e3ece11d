"""Jobs that process adjacency lists stored as text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from linkloom.functions import lines
from linkloom.operators import link_lists
from linkloom.operators.link_lists import PageExtractor
from linkloom.sources import text_files
from linkloom.sources.folders import SET_ASIDE_NAME, publishing

MALFORMED_DIR = f"{SET_ASIDE_NAME}/malformed"


def inlinks_to_outlink_lists(spark: SparkSession, inlinks: str, output: str) -> None:
    """Transpose in-link lists into out-link lists, keeping pages without links."""
    lines_df = text_files.read_lines(spark, inlinks)
    with publishing(spark, output):
        text_files.write_link_lists(
            link_lists.transpose(link_lists.parse_link_lists(lines_df)), output
        )
        quarantine_malformed_lines(lines_df, lines.list_page, output)


def count_pages(spark: SparkSession, outlinks: str, output: str) -> Row:
    """Write the page count file for out-link lists.

    Return a Row with `n`, the page count read back from the file, and `list_lines`, the number of list lines.
    """
    with publishing(spark, output):
        counts = link_lists.count_listed_pages(
            text_files.read_lines(spark, outlinks)
        ).first()
        text_files.write_page_count(spark, counts.n, output)
    return Row(
        n=text_files.read_page_count(spark, output), list_lines=counts.list_lines
    )


def explode_adjacency(spark: SparkSession, outlinks: str, output: str) -> None:
    """Convert out-link lists into a Parquet edge table (src, dst, copies, share)."""
    with publishing(spark, output):
        outlink_lists = link_lists.deduplicate_link_lists(
            text_files.read_lines(spark, outlinks)
        )
        link_lists.compute_edge_shares(outlink_lists).write.parquet(output)


def quarantine_malformed_lines(
    lines_df: DataFrame, page_extractor: PageExtractor, output: str
) -> None:
    """Write malformed lines to a subdirectory of `output` that downstream jobs ignore."""
    link_lists.find_malformed_lines(lines_df, page_extractor).write.text(
        f"{output}/{MALFORMED_DIR}"
    )
