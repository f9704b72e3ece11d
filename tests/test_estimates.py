"""Estimates must stay within their error bounds of the true values."""

import random
from collections import Counter

import pytest

from linkloom.operators import betweenness, sketches, walks
from linkloom.queries.inputs import load_wiki_graph
from tests.brute_force import BruteForceWiki
from tests.helpers import collect_by_key, frame, make_graph, collect_sorted_rows


@pytest.fixture(scope="module")
def graph(spark, odd_tables):
    return load_wiki_graph(spark, odd_tables)


@pytest.fixture(scope="module")
def wiki(odd_tables):
    return BruteForceWiki.load(odd_tables)


@pytest.fixture(scope="module")
def long_tailed_links():
    rng = random.Random(5)
    links = [
        (str(rng.randrange(20_000)), str(int(rng.paretovariate(0.3))))
        for _ in range(60_000)
    ]
    return (
        links + [(None, "1"), ("", "only from nowhere"), ("1", None), ("1", "")] * 500
    )


def test_distinct_source_estimates_are_within_tolerance(spark, long_tailed_links):
    exact = Counter(dst for src, dst in set(long_tailed_links) if src and dst)
    estimates = collect_by_key(
        sketches.estimate_distinct_sources(
            frame(spark, long_tailed_links, "src string, dst string")
        )
    )
    assert estimates == pytest.approx(dict(exact), rel=0.05, abs=1)


def test_heavy_hitters_match_exact_counts(spark, long_tailed_links):
    exact = Counter(dst for _, dst in long_tailed_links if dst)
    assert len(exact) > 4000
    heavy_hitters = collect_by_key(
        sketches.find_heavy_hitters(
            frame(spark, long_tailed_links, "src string, dst string")
        )
    )
    assert heavy_hitters == {
        dst: count for dst, count in exact.items() if count >= exact.total() / 1000
    }


def test_rank_quantiles_are_within_tolerance(spark):
    scores = [(f"Page_{i}", float(i)) for i in range(1, 40_001)] + [("Talk:Only", 7.0)]
    actual = collect_sorted_rows(
        sketches.estimate_rank_quantiles(
            frame(spark, scores, "page string, old_rank double")
        )
    )
    permilles = (500, 900, 990, 999)
    assert actual[:4] == [
        ("Main", permille, pytest.approx(40 * permille, abs=20))
        for permille in permilles
    ]
    assert actual[4:] == [("Talk", permille, 7.0) for permille in permilles]


@pytest.mark.usefixtures("as_if_huge")
def test_random_walks_approximate_converged_ranks(graph, wiki):
    actual = collect_by_key(walks.rank_by_random_walks(graph))
    expected = wiki.settled_ranks()
    assert sum(
        abs(actual[page][1] - rank) for page, rank in expected.items()
    ) <= 0.1 * sum(expected.values())
    assert actual["Alone"][0] == actual["In_0"][0] == 30


def test_random_walks_are_deterministic(graph):
    first, second = (
        collect_sorted_rows(walks.rank_by_random_walks(graph, damping=0.2))
        for _ in range(2)
    )
    assert first == second


def test_betweenness_sample_size_scales_with_error_bound():
    baseline = betweenness.required_sample_size(
        10**4, error=0.02, relative_error=0.1, confidence=0.99
    )
    assert (
        baseline
        < betweenness.required_sample_size(10**10, 0.02, 0.1, 0.99)
        < 2 * baseline
    )
    assert baseline < betweenness.required_sample_size(10**4, 0.02, 0.1, 0.9999)
    assert betweenness.required_sample_size(10**4, 0.002, 0.1, 0.99) == pytest.approx(
        10 * baseline, rel=0.01
    )


def test_betweenness_is_within_error_bound(graph, wiki):
    actual = collect_by_key(betweenness.approximate_betweenness(graph))
    for page, expected in wiki.betweenness().items():
        assert abs(actual[page] - expected) <= (
            0.02 + 0.1 * expected if expected else 0
        )


def test_betweenness_weights_shortest_paths_equally(spark):
    pages = "sabcdxyt"
    links = ["sa", "sb", "sc", "sd", "ax", "bx", "cx", "dy", "xt", "yt"]
    actual = collect_by_key(
        betweenness.approximate_betweenness(
            make_graph(spark, pages, links), 0.003, 0.05
        )
    )
    assert actual == pytest.approx(
        BruteForceWiki(pages, links).betweenness(), abs=0.004
    )
