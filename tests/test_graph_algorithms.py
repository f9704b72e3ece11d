"""Compare the iterative graph algorithms with brute-force reference implementations."""

import itertools
import random

import pytest

from linkloom.operators import cocitation, cohesion, communities, components
from linkloom.queries import structure_sql
from linkloom.queries.inputs import load_wiki_graph
from tests.brute_force import BruteForceWiki
from tests.helpers import assert_matches_sql, collect_by_key, frame, make_graph


@pytest.fixture(scope="module")
def graph(spark, odd_tables):
    return load_wiki_graph(spark, odd_tables)


@pytest.fixture(scope="module")
def wiki(odd_tables):
    return BruteForceWiki.load(odd_tables)


def named(components_by_page):
    return {
        page: (min(members), len(members))
        for page, members in components_by_page.items()
    }


def assert_strong_components(graph, wiki):
    trapped_pages = wiki.trapped_pages()
    expected = {
        page: (*component, page in trapped_pages)
        for page, component in named(wiki.strong_components()).items()
    }
    assert collect_by_key(components.strong_components(graph)) == expected


@pytest.mark.usefixtures("as_if_huge")
def test_weak_components(graph, wiki):
    assert collect_by_key(components.weak_components(graph)) == named(
        wiki.weak_components()
    )


def test_strong_components(graph, wiki):
    assert_strong_components(graph, wiki)


def test_long_chains_converge_in_few_iterations(spark, monkeypatch):
    cycle = [f"r{i}" for i in range(1500)]
    bidirectional_chain = [f"t{i}" for i in range(1500)]
    links = [
        *itertools.pairwise([*cycle, cycle[0]]),
        *itertools.pairwise(bidirectional_chain + bidirectional_chain[::-1]),
    ]
    store_pass = components.store_pass

    def store_pass_with_limit(state, iteration, *metrics):
        assert iteration < 50
        return store_pass(state, iteration, *metrics)

    monkeypatch.setattr(components, "store_pass", store_pass_with_limit)
    assert_strong_components(
        make_graph(spark, cycle + bidirectional_chain, links),
        BruteForceWiki(cycle + bidirectional_chain, links),
    )


def test_bow_tie(graph, wiki):
    expected = wiki.bow_tie()
    assert len(set(expected.values())) == 5
    assert collect_by_key(components.bow_tie_regions(graph)) == expected


def test_name_based_tie_breaking_requires_ordered_ids(spark, odd_tables):
    with pytest.raises(ValueError, match="ordered"):
        components.bow_tie_regions(load_wiki_graph(spark, odd_tables, ordered=False))


def test_bow_tie_core_breaks_size_ties_by_name_not_degree(spark):
    pages = "abuvwxyz"
    links = ["ab", "ba", "yz", "zy", "uz", "vz", "zw", "za"]
    regions = collect_by_key(
        components.bow_tie_regions(make_graph(spark, pages, links))
    )
    assert regions == {
        "a": "core",
        "b": "core",
        "w": "attached",
        "x": "detached",
        **dict.fromkeys("uvyz", "in"),
    }


@pytest.mark.usefixtures("as_if_huge")
def test_core_numbers(graph, wiki):
    assert collect_by_key(cohesion.core_numbers(graph)) == wiki.core_numbers()


@pytest.mark.parametrize("list_links", [0, 6])
def test_cocitation_is_independent_of_list_page_threshold(
    graph, odd_tables, list_links
):
    assert_matches_sql(
        cocitation.find_cocited_pages(graph, list_links=list_links),
        structure_sql.COCITED_PAGES,
        odd_tables,
    )


def test_detects_planted_communities_regardless_of_row_order(spark):
    cliques = [[f"{letter}{i}" for i in range(7)] for letter in "abcd"]
    links = [pair for clique in cliques for pair in itertools.combinations(clique, 2)]
    links += [
        ("a0", "b0"),
        ("b1", "c1"),
        ("c2", "d2"),
        ("a0", "a0"),
        ("a1", "a0"),
        ("alone", "gone"),
    ]
    random.Random(3).shuffle(links)
    communities_df = communities.detect_communities(
        make_graph(spark, ["alone", *itertools.chain(*cliques)], links)
    )
    assert collect_by_key(communities_df) == {
        "alone": ("alone", 1),
        **{page: (clique[0], 7) for clique in cliques for page in clique},
    }


def test_sample_wiki_communities_meet_modularity_threshold(spark, sample_tables):
    communities_df = communities.detect_communities(
        load_wiki_graph(spark, sample_tables)
    )
    assert (
        BruteForceWiki.load(sample_tables).modularity(
            collect_by_key(communities_df.select("page", "community"))
        )
        >= 0.25
    )
