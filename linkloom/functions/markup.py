"""Extract fields from dump records and links from page bodies.

Tags are matched literally and text is returned as is: nothing is trimmed, case-folded or decoded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each pattern has a branch that matches an unclosed tag or link. This avoids rescanning from every
# later opening delimiter, so matching stays linear-time on malformed markup.
_ELEMENT_PATTERN = r"(?s)<{0}>(?:(.*?)</{0}>)?"
_BODY_PATTERN = r"(?s)<text(?:[^>]*+>(.*?)</text>)?"
_WIKILINK_PATTERN = r"(\[\[.+?\]\])|\[\[.*"

# A wikilink's target ends at its first '#', falling back to its first '|' and then its first ']'.
_TARGET_PATTERN = r"\[\[([^#\n]*+(?=#)|[^|\n]*+(?=\|)|[^\]\n]*+).*"

_WIKI_ID_PATTERN = r"\A[0-9]{1,18}\z"
_UTC_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
)


def extract_element_text(record: Column | str, tag: str) -> Column:
    """Extract the text between the first `<tag>` and the next `</tag>`, or '' if either is missing."""
    return F.regexp_extract(record, _ELEMENT_PATTERN.format(tag), 1)


def title(record: Column | str) -> Column:
    """Extract a record's raw title, or '' if it has none."""
    return extract_element_text(record, "title")


def body(record: Column | str) -> Column:
    """Extract the text between the first `<text ...>` and the next `</text>`, or '' if there is none."""
    return F.regexp_extract(record, _BODY_PATTERN, 1)


def wiki_id(record: Column | str) -> Column:
    """Parse a record's first `<id>` as a bigint; null unless it is 1 to 18 digits."""
    return F.regexp_substr(
        extract_element_text(record, "id"), F.lit(_WIKI_ID_PATTERN)
    ).cast("bigint")


def revised_at(record: Column | str) -> Column:
    """A record's first `<timestamp>`; null unless it is a real instant written like 2024-03-09T07:05:00Z."""
    return F.regexp_extract(
        extract_element_text(record, "timestamp"), _UTC_TIMESTAMP_PATTERN, 0
    ).try_cast("timestamp")


def extract_wikilinks(text: Column | str) -> Column:
    """Extract all non-greedy, non-overlapping, single-line `[[...]]` matches in order, including the brackets."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(_WIKILINK_PATTERN), 1), "")


def parse_link_target(wikilink: Column | str) -> Column:
    """Parse a wikilink's target page name; null if the target is empty, as in `[[#top]]`."""
    return F.nullif(
        F.regexp_extract(_normalize_target(wikilink), _TARGET_PATTERN, 1), F.lit("")
    )


def parse_link_targets(wikilinks: Column | str) -> Column:
    """Parse the target of each wikilink in an array, returning '' for empty targets."""
    # Wikilinks contain no newlines, so joining on newlines lets compiled string functions process the whole array.
    joined_links = _normalize_target(F.concat_ws("\n", wikilinks))
    return F.regexp_extract_all(joined_links, F.lit(_TARGET_PATTERN), 1)


def targets(text: Column | str) -> Column:
    """Return all link targets in `text`, preserving order and duplicates. Null text yields an empty array."""
    return F.array_remove(parse_link_targets(extract_wikilinks(text)), "")


def distinct_targets(text: Column | str) -> Column:
    """Return the distinct link targets in `text`, in order of first occurrence."""
    return F.array_distinct(targets(text))


def extract_anchor_text(wikilink: Column | str) -> Column:
    """Extract a wikilink's trimmed anchor text: the part after the first '|' if any, otherwise all inner text."""
    return F.trim(F.regexp_extract(wikilink, r"\A\[\[(?:[^|]*+\|)?(.*)\]\]\z", 1))


def extract_redirect_target(text: Column) -> Column:
    """Return the first link target if the body starts with #REDIRECT (ASCII case-insensitive), otherwise null."""
    return F.when(text.rlike(r"\A(?i)#REDIRECT"), F.get(targets(text), 0))


def _normalize_target(text: Column | str) -> Column:
    """Replace whitespace within a line with '_' and remove commas."""
    return F.replace(F.regexp_replace(text, r"[ \t\x0B\f]", "_"), F.lit(","))
