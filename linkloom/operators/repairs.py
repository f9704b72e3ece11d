"""Suggest existing pages as replacements for missing link targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.names import fuzzy_match_key
from linkloom.plans.lineage import SizedFrame, checkpoint, materialize_with_size
from linkloom.plans.skew import lookup_join

# Cap the number of segments per name so that the work per name is linear in its length.
_NUM_SEGMENTS = 32


def suggest_red_link_repairs(pages: SizedFrame, links: DataFrame) -> DataFrame:
    """Return (target, page, reason, links) for each fuzzy match between a missing target and an existing page.

    'spelling' means equal ignoring ASCII case, commas and underscores; 'typo' means one code point was
    inserted, deleted or replaced. Both are found with equi-joins and have no false negatives.
    """
    link_counts = (
        links.filter("dst != ''")
        .groupBy(F.col("dst").alias("target"))
        .agg(F.count("*").alias("links"))
    )
    missing_targets = checkpoint(
        link_counts.join(
            pages.project("page AS target").for_join(), "target", "left_anti"
        )
    )

    keyed_pages = materialize_with_size(
        pages.frame.withColumn("loose", fuzzy_match_key("page"))
    )
    spelling_matches = lookup_join(
        missing_targets.withColumn("loose", fuzzy_match_key("target")),
        keyed_pages,
        "loose",
    )

    masked_pages = materialize_with_size(
        _with_segment_masks(pages.frame, "page", "length(page)")
    )
    masked_targets = _with_segment_masks(
        missing_targets,
        "target",
        "explode(sequence(length(target) - 1, length(target) + 1))",
    )
    typo_matches = lookup_join(masked_targets, masked_pages, "mask").filter(
        "levenshtein(target, page, 1) = 1"
    )

    columns = ("target", "page", "links")
    return (
        spelling_matches.selectExpr(*columns, "true AS by_spelling")
        .union(typo_matches.selectExpr(*columns, "false"))
        .groupBy(*columns)
        .agg(F.expr("if(any(by_spelling), 'spelling', 'typo') AS reason"))
        .select("target", "page", "reason", "links")
    )


def _with_segment_masks(
    df: DataFrame, name_col: str, page_length_expr: str
) -> DataFrame:
    """Add a blocking key, `mask`, per page name length and segment by hashing the text on both sides of the segment.

    A single edit affects only one segment, so a target and its matching page share that segment's mask.
    For typical names each segment is one character, so few other pairs share a mask.
    """
    return (
        df.selectExpr("*", f"{page_length_expr} AS size")
        .selectExpr(
            "*", f"bigint(least(greatest(size, 1), {_NUM_SEGMENTS})) AS segments"
        )
        .selectExpr("*", "explode(sequence(0, segments - 1)) AS segment")
        .selectExpr(
            *df.columns,
            f"""xxhash64(size, segment, left({name_col}, size * segment DIV segments),
                         right({name_col}, size - size * (segment + 1) DIV segments)) AS mask""",
        )
    )
