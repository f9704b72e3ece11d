"""Extract spans delimited by literal tags that can overlap, such as `[[` and `]]`, or a pair of `$$`.

Files cannot be split on such a tag, since its meaning depends on all preceding text. They are split on a
character that appears in neither tag, normally a newline. Each line is parsed for both initial states,
outside and inside a span. A prefix scan over these state transitions then gives each line's actual state.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from linkloom.plans.lineage import materialize_with_size, write_through
from linkloom.plans.skew import lookup_join
from linkloom.sources.pieces import (
    RUN_KEY,
    with_run_id,
    with_file_position,
    read_pieces,
)

_RUN_WINDOW = RUN_KEY, ["place"]
_FILE_WINDOW = ["file_path"], ["split", "run"]

# The transition for empty text: whether it ends inside a span for each initial state, and its size in bytes.
_IDENTITY_TRANSITION = {"from_outside": False, "from_inside": True, "bytes": 0}


def read_tagged_spans(
    spark: SparkSession, path: str, start_tag: str, end_tag: str
) -> DataFrame:
    """Return (file_path, text_offset, record) for each span from `start_tag` through the next `end_tag`.

    `text_offset` is the span's byte offset, excluding any byte-order mark. A task holds one line or one
    closed span at a time, so a line must fit in memory.
    """
    separator = next(
        char
        for char in "\n \t" + "".join(map(chr, range(128)))
        if char not in start_tag + end_tag
    )
    # The capture group is empty if the span is still open at the end of the line.
    pattern = F.lit(
        f"(?s){_escape_regex(start_tag)}(?:.*?({_escape_regex(end_tag)})|.*)"
    )

    def prepend_start_tag(starts_inside: Column) -> Column:
        return F.concat(F.when(starts_inside, start_tag).otherwise(""), "value")

    def ends_inside(starts_inside: bool) -> Column:
        return F.try_element_at(
            F.regexp_extract_all(prepend_start_tag(F.lit(starts_inside)), pattern, 1),
            F.lit(-1),
        ).eqNullSafe("")

    lines = with_run_id(
        with_file_position(read_pieces(spark, path, separator))
    ).withColumns(
        {
            "from_outside": ends_inside(False),
            "from_inside": ends_inside(True),
            "bytes": F.octet_length("value").cast("long") + 1,
        }
    )
    lines = _with_entry_states(
        write_through(_compose_transitions(lines, _window(*_RUN_WINDOW)))
    )

    # Also match the text between spans, so that offsets can be computed as a running sum of segment lengths.
    segments = F.regexp_extract_all(
        prepend_start_tag(F.col("inside")),
        F.concat(pattern, F.lit(_gap_pattern(start_tag))),
        0,
    )
    prefix_bytes = F.when(F.col("inside"), len(start_tag.encode())).otherwise(0)
    exploded = lines.filter(
        F.col("inside") | F.col("value").contains(start_tag)
    ).select(
        *RUN_KEY,
        "place",
        "inside",
        (F.col("line_start") - prefix_bytes).alias("start"),
        F.posexplode(segments),
    )
    segment_bytes = F.octet_length("col")
    segment_offset = (
        F.sum(segment_bytes).over(_window([*RUN_KEY, "place"], ["pos"])) - segment_bytes
    )
    fragments = write_through(
        exploded.withColumn("text_offset", F.col("start") + segment_offset)
        .filter(F.col("col").startswith(start_tag))
        .select(
            *RUN_KEY,
            "place",
            "text_offset",
            F.expr("pos > 0 OR NOT inside AS opens"),
            _strip_start_tag(start_tag).alias("text"),
        )
        .withColumn("closes", F.col("text").endswith(end_tag))
    )
    single_line_spans = fragments.filter("opens AND closes").select(
        "file_path", "text_offset", "text"
    )
    spans = single_line_spans.union(
        _merge_fragments(fragments.filter("NOT (opens AND closes)"), separator)
    )
    return spans.select(
        "file_path", "text_offset", F.concat(F.lit(start_tag), "text").alias("record")
    )


def _escape_regex(tag: str) -> str:
    return re.sub(r"[^0-9A-Za-z]", lambda match: rf"\x{{{ord(match.group()):x}}}", tag)


def _gap_pattern(start_tag: str) -> str:
    return rf"|.+?(?={_escape_regex(start_tag)}|\z)"


def _strip_start_tag(start_tag: str) -> Column:
    return F.substr("col", F.lit(len(start_tag) + 1))


def _window(partition_cols: list[str], order_cols: list[str]) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(*order_cols)


def _compose_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace `from_outside`, `from_inside` and `bytes` with their inclusive prefix scan over `window`.

    The exclusive scan is added in columns prefixed with `earlier_`. A transition preserves, toggles or resets
    the state, so the result depends only on the last reset and the parity of the toggles after it.
    """
    toggled = (
        F.count_if(F.expr("from_outside AND NOT from_inside")).over(window) % 2 == 1
    )
    last_reset = F.last(
        F.expr("if(from_outside = from_inside, from_outside != swapped, NULL)"), True
    ).over(window)
    cumulative = transitions.withColumn("swapped", toggled).withColumns(
        {
            "from_outside": F.coalesce(last_reset, F.lit(False)) != F.col("swapped"),
            "from_inside": F.coalesce(last_reset, F.lit(True)) != F.col("swapped"),
            "bytes": F.sum("bytes").over(window),
        }
    )
    return cumulative.withColumns(
        {
            f"earlier_{name}": F.lag(name, 1, _IDENTITY_TRANSITION[name]).over(window)
            for name in _IDENTITY_TRANSITION
        }
    )


def _with_entry_states(lines: DataFrame) -> DataFrame:
    """Add each line's initial state (`inside`) and byte offset (`line_start`), given transitions composed per run."""
    runs = lines.groupBy(*RUN_KEY).agg(
        *(F.max_by(name, "place").alias(name) for name in _IDENTITY_TRANSITION)
    )
    entry_states = _compose_transitions(runs, _window(*_FILE_WINDOW)).selectExpr(
        *RUN_KEY, "earlier_from_outside AS run_inside", "earlier_bytes AS run_start"
    )
    return lines.join(entry_states, RUN_KEY).selectExpr(
        "*",
        "if(run_inside, earlier_from_inside, earlier_from_outside) AS inside",
        "run_start + earlier_bytes AS line_start",
    )


def _merge_fragments(fragments: DataFrame, separator: str) -> DataFrame:
    """Reassemble multiline spans as (file_path, text_offset, text), dropping unclosed spans before aggregation."""
    last_open_offset = F.max(F.expr("if(opens, text_offset, NULL)"))
    preceding_runs = _window(*_FILE_WINDOW).rowsBetween(Window.unboundedPreceding, -1)
    preceding_offsets = fragments.groupBy(*RUN_KEY).agg(
        F.max(last_open_offset).over(preceding_runs).alias("carried")
    )
    run_open_offset = last_open_offset.over(_window(RUN_KEY, ["place", "opens"]))
    keyed_fragments = fragments.join(preceding_offsets, RUN_KEY).withColumn(
        "text_offset", F.coalesce(run_open_offset, "carried")
    )
    span_key = ["file_path", "text_offset"]
    closed_fragments = lookup_join(
        keyed_fragments,
        materialize_with_size(keyed_fragments.filter("closes").select(span_key)),
        span_key,
        "left_semi",
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("split", "place", "text")))
    return closed_fragments.groupBy(span_key).agg(
        F.array_join(sorted_fragments.text, separator)
    )
