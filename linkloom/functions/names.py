"""Column expressions for page names. Names are matched exactly and sorted by code point."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The prefixes that put a page outside the main namespace.
NAMESPACES = ("Category", "File", "Talk", "Template", "User")
MAIN_NAMESPACE = "Main"


def normalize_title(title: Column | str) -> Column:
    """Replace each ASCII whitespace character with '_'; return null for a null or empty title.

    Commas are kept in titles but removed from link targets, so a page with a comma cannot be linked to.
    """
    return F.nullif(F.regexp_replace(title, r"\s", "_"), F.lit(""))


def extract_namespace(page: Column | str) -> Column:
    """Return the prefix before the first colon if it is in `NAMESPACES`, otherwise `MAIN_NAMESPACE`."""
    matches = (
        F.when(F.startswith(page, F.lit(f"{name}:")), name) for name in NAMESPACES
    )
    return F.coalesce(*matches, F.lit(MAIN_NAMESPACE))


def is_category(page: Column | str) -> Column:
    """Return whether the page is in the category namespace."""
    return F.startswith(page, F.lit("Category:"))


def fuzzy_match_key(page: Column | str) -> Column:
    """Remove commas and underscores from a page name and lowercase its ASCII letters."""
    return F.translate(page, string.ascii_uppercase + ",_", string.ascii_lowercase)
