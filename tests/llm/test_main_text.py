"""Tests for main-text extraction. The pages generated here are synthetic."""

import html
import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkloom.llm.dom import parse_page
from linkloom.llm.main_text import (
    extract_main_text,
    fit_content_model,
    label_by_landmarks,
)
from linkloom.llm.queries import read_corpus_table
from linkloom.llm.tree_model import Trees
from tests.helpers import frame
from tests.llm.corpus import make_random_text

LABELLED_SCHEMA = "html string, text string"
MARKUP_FRAGMENTS = "<p> </p> <div> </div> <a> </a> <li> <td> <b> <br> <svg> <script> <!-- --> <![ <? < > &am x".split()


def parse_text_blocks(markup):
    return [node.text for node in parse_page(markup).nodes if node.text]


def page_without_landmarks(seed):
    """Return a div-based HTML page with no landmark elements, and its expected main text."""
    rng = random.Random(seed)

    def make_text(max_words):
        return make_random_text(rng.random(), rng.randint(1, max_words))

    blocks = [
        make_text(8),
        make_random_text(seed, 50),
        *(make_text(rng.choice([2, 60])) for _ in range(rng.randrange(6))),
    ]
    paragraphs = [f"<p>{block}" for block in blocks[1:]]
    paragraphs.insert(
        rng.randint(1, len(paragraphs)), f"<div class='ad'>{make_text(30)}</div>"
    )
    menu = "".join(f"<li><a href='/'>{make_text(2)}</a>" for _ in range(4))
    comments = "".join(
        f"<div><p>{make_text(90)}</p></div>" for _ in range(rng.randrange(4))
    )
    article = f"<div><h1>{blocks[0]}</h1>{''.join(paragraphs)}</div>"
    return (
        f"<ul>{menu}</ul>{article}<div id='comments'>{comments}</div><div><p>{make_text(20)}</div>",
        "\n".join(blocks),
    )


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        *map(page_without_landmarks, range(80)),
        (None, "no page"),
        ("<p>no label", None),
        ("", ""),
    ]
    return fit_content_model(frame(spark, training_rows, LABELLED_SCHEMA))


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p> a\n\t <b>b</b>c &amp;&#x41;&nbsp;<p>d<br>e", ["a bc &A ", "d", "e"]),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>c -->a",
            ["a"],
        ),
        ("<div>a<div>b</div>c</div></span>d", ["a", "b", "c", "d"]),
        ("<div><svg><text>drawn</div>a<select><option>o</select>", ["a"]),
    ],
)
def test_html_parsing_matches_browser_behaviour(markup, blocks):
    assert parse_text_blocks(markup) == blocks


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=25).map("".join))
def test_arbitrary_markup_parses_to_valid_tree(markup):
    nodes = parse_page(markup).nodes
    assert nodes[0].end == len(nodes)
    assert all(
        node.parent < index < node.end <= nodes[node.parent].end
        for index, node in enumerate(nodes)
        if index
    )


def test_message_passing_matches_brute_force_marginals():
    parents = np.array([0, 0, 1, 1, 0, 5, 5])
    depths = np.array([0, 1, 2, 2, 1, 0, 1])
    potentials = np.random.default_rng(1).normal(size=(3, 3, 7))
    expected = np.zeros_like(potentials)
    for labels in map(np.array, itertools.product(range(3), repeat=7)):
        indices = labels[parents] * (depths > 0), labels, np.arange(7)
        expected[indices] += np.exp(potentials[indices].sum())
    pairwise_marginals, log_partition = Trees(parents, depths).marginals(potentials)
    assert log_partition == pytest.approx(np.log(expected[:, :, 0].sum()))
    assert pairwise_marginals == pytest.approx(expected / np.exp(log_partition))


def test_extracts_exact_text_from_held_out_pages(spark, model):
    pages_df = frame(
        spark,
        map(page_without_landmarks, range(100, 200)),
        "html string, wanted string",
    )
    assert (
        extract_main_text(pages_df, model)
        .filter("text = wanted AND n_chars = length(wanted)")
        .count()
        >= 98
    )


def test_handles_edge_case_pages(spark, model):
    page, text = page_without_landmarks(1)
    extra_paragraphs = [make_random_text(seed, 30) for seed in range(5000)]
    long_page = page.replace("</h1>", "</h1><p>" + "<p>".join(extra_paragraphs))
    long_text = text.replace("\n", "\n".join(["", *extra_paragraphs, ""]), 1)
    rows = [
        (None, ""),
        ("", ""),
        ("<div>" * 3000, ""),
        (page, text),
        (page, text),
        (long_page, long_text),
    ]
    pages_df = frame(spark, rows, "html string, wanted string").withColumns(
        {"text": F.lit(1), "n_chars": F.lit("mine")}
    )
    assert [
        row.text == row.wanted for row in extract_main_text(pages_df, model).collect()
    ] == [True] * len(rows)


def test_training_and_extraction_handle_empty_input(spark):
    empty_df = frame(spark, [], LABELLED_SCHEMA)
    assert (
        extract_main_text(
            empty_df, fit_content_model(label_by_landmarks(empty_df))
        ).collect()
        == []
    )


def test_model_trained_on_landmark_labels_generalises_to_held_out_pages(
    spark, larger_tables
):
    pages_df = read_corpus_table(spark, larger_tables, "pages")
    model = fit_content_model(label_by_landmarks(pages_df.filter("page_id % 2 = 0")))
    for row in extract_main_text(pages_df.filter("page_id % 2 = 1"), model).collect():
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", row.html)[1].replace("<b>", ""),
        )
        assert row.text.split("\n") == [
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        ]
