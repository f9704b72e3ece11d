"""Test raw title, body and link extraction by literal tag matching. The malformed markup is synthetic."""

import re
from datetime import UTC, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkloom.functions import lines, markup, names
from tests.helpers import frame, collect_sorted_rows

LINK_TARGET_CASES = {
    "[[New York]]": ["New_York"],
    "[[A|label]] [[B#s]] [[C#s|label]]": ["A", "B", "C"],
    "[[A|no #1]]": ["A|no_"],
    "[[#top]] [[|x]] [[,]]": [],
    "[[Paris, Texas]]": ["Paris_Texas"],
    "[[ A  B ]]": ["_A__B_"],
    "[[a]] [[A]]": ["a", "A"],
    "[[A B]] [[A_B|x]] [[A\tB]] [[A\x0bB]] [[A\fB]]": ["A_B"],
    "[[File:x.png|see [[B]] here]]": ["File:x.png"],
    "[[a]b]]": ["a"],
    "[[a]b|c]]": ["a]b"],
    "[[[A]]": ["[A"],
    "[[]] x [[B]]": [],
    "[[A\nB]] [[A\rB]] [[A\u2028B]] [[A\x85B]] [[A\u2029B]]": [],
    "[[open\n[[B]]": ["B"],
    "[[A\xa0B]]": ["A\xa0B"],
    "[[AT&amp;T]] [[It&#39;s]]": ["AT&amp;T", "It&"],
    "[[😀 é|x]]": ["😀_é"],
    "": [],
    None: [],
}


def evaluate(spark, column_fn, texts):
    result_df = frame(spark, enumerate(texts), "place bigint, text string").select(
        "place", column_fn(F.col("text"))
    )
    return [value for _, value in collect_sorted_rows(result_df)]


def assert_outputs_match(spark, column_fn, cases):
    assert dict(zip(cases, evaluate(spark, column_fn, cases), strict=True)) == cases


def test_extracts_distinct_link_targets(spark):
    assert_outputs_match(spark, markup.distinct_targets, LINK_TARGET_CASES)


def test_extracts_page_bodies(spark):
    cases = {
        '<text a="b">x\ny</text>': "x\ny",
        "<text />": "",
        "<text>unclosed": "",
        "<text>1</text><text>2</text>": "1",
        "<text /><comment>[[C]]</comment><text>2</text>": "<comment>[[C]]</comment><text>2",
        "<title>A</title>": "",
    }
    assert_outputs_match(spark, markup.body, cases)


def test_title_normalization_preserves_commas_and_case(spark):
    cases = {
        "<title>Paris, texas\r\n</title><title>B</title>": "Paris,_texas__",
        "</title><title>a\xa0b</title>": "a\xa0b",
        "<title></title>": None,
        "<title>unclosed": None,
        None: None,
    }
    assert_outputs_match(
        spark, lambda record: names.normalize_title(markup.title(record)), cases
    )


def test_ids_and_timestamps_are_parsed_strictly(spark):
    id_cases = {
        "<id>007</id><id>8</id>": 7,
        "<id>7\n</id>": None,
        "<id>-7</id>": None,
        f"<id>{'1' * 19}</id>": None,
    }
    assert_outputs_match(spark, markup.wiki_id, id_cases)
    timestamp_cases = dict.fromkeys(
        [
            "2023-02-29T07:05:00Z",
            "2024-02-29T07:05:60Z",
            "2024-02-29T07:05:00",
            "2024-2-9T07:05:00Z",
        ]
    )
    timestamp_cases["2024-02-29T07:05:00Z"] = datetime(2024, 2, 29, 7, 5, tzinfo=UTC)
    assert_outputs_match(
        spark,
        markup.revised_at,
        {
            f"<timestamp>{text}</timestamp>": expected
            for text, expected in timestamp_cases.items()
        },
    )


def test_parses_large_input_with_many_unclosed_tags(spark):
    assert evaluate(spark, markup.targets, ["[[" * 500_000 + "\n[[Last]]"]) == [
        ["Last"]
    ]
    assert evaluate(spark, markup.title, ["<title>" * 200_000]) == [""]
    assert evaluate(spark, markup.body, ["<text>" * 200_000]) == [""]


def extract_reference_targets(text):
    for wikilink in re.findall(r"\[\[[^\n\r\x85\u2028\u2029]+?\]\]", text):
        end = next(
            wikilink.index(delimiter) for delimiter in "#|]" if delimiter in wikilink
        )
        if target := re.sub(r"\s", "_", wikilink[2:end], flags=re.ASCII).replace(
            ",", ""
        ):
            yield target


_MARKUP_STRATEGY = st.lists(
    st.sampled_from(["[[", "]]", "[[", "]]", *"[]#|, \t\n\u2028aB😀"]), max_size=20
).map("".join)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(_MARKUP_STRATEGY, min_size=30, max_size=30))
def test_link_targets_match_reference_on_generated_markup(spark, texts):
    assert evaluate(spark, markup.targets, texts) == [
        list(extract_reference_targets(text)) for text in texts
    ]


def test_state_lines_round_trip_ranks_without_precision_loss(spark):
    ranks = [
        0.0,
        5e-324,
        1e-4,
        1 / 3,
        9999999.999999998,
        1e7,
        12345678.900000002,
        1.2345e30,
    ]
    formatted_df = frame(spark, enumerate(ranks), "place bigint, rank double").select(
        "place",
        lines.format_state_line(F.lit("a,_b,"), F.col("rank"), F.lit("x\ty")).alias(
            "line"
        ),
    )
    parsed_df = formatted_df.select(
        "place",
        lines.parse_state_page("line"),
        lines.parse_state_rank("line"),
        lines.links("line"),
    )
    assert collect_sorted_rows(parsed_df) == [
        (i, "a,_b,", rank, ["x", "y"]) for i, rank in enumerate(ranks)
    ]
