"""Parsers and formatters for the text formats exchanged between jobs.

list line     page TAB link TAB link ...          (a page without links has a trailing tab)
state line    page, rank TAB link TAB link ...
report line   page TAB rank
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"

# The prefix of a state line: page, comma, space, rank, tab.
_STATE_PREFIX_PATTERN = r"\A([^ \t]+), ([0-9]+\.[0-9]+(?:E-[0-9]+)?)\t"

# Doubles at or above this value are formatted with a positive exponent, which is invalid in a state line.
_SCIENTIFIC_NOTATION_THRESHOLD = 1e7


def list_page(line: Column | str) -> Column:
    """Parse the page from a list line, or return null if the line is malformed."""
    return F.nullif(F.substring_index(line, TAB, 1), F.lit(""))


def parse_state_page(line: Column | str) -> Column:
    """Parse the page from a state line, or return null if the line is malformed."""
    return F.nullif(F.regexp_extract(line, _STATE_PREFIX_PATTERN, 1), F.lit(""))


def parse_state_rank(line: Column | str) -> Column:
    """Parse the rank from a state line, or return null if the line is malformed."""
    return extract_state_rank_text(line).try_cast("double")


def extract_state_rank_text(line: Column | str) -> Column:
    """Extract the raw rank string from a state line."""
    return F.regexp_extract(line, _STATE_PREFIX_PATTERN, 2)


def links(line: Column | str) -> Column:
    """Return the non-empty fields after the first, preserving order and duplicates."""
    return F.array_remove(F.split(F.regexp_replace(line, r"\A[^\t]+", ""), TAB), "")


def format_list_line(page: Column | str, joined_links: Column | str) -> Column:
    """Format a page and its tab-separated links as a list line."""
    return F.concat(page, F.lit(TAB), joined_links)


def format_state_line(
    page: Column | str, rank: Column, joined_links: Column | str
) -> Column:
    """Format a state line whose rank round-trips exactly through `parse_state_rank`."""
    rank_text = F.when(
        rank < _SCIENTIFIC_NOTATION_THRESHOLD, rank.cast("string")
    ).otherwise(F.format_string("%.10f", rank))
    return F.concat(page, F.lit(", "), rank_text, F.lit(TAB), joined_links)


def format_report_line(page: Column | str, rank: Column) -> Column:
    """Format a page and its rank as a report line."""
    return F.concat(page, F.lit(TAB), rank.cast("string"))
