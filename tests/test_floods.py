"""Component searches propagate labels only over the subgraph left unresolved by traversal from the pivot."""

import itertools

import pytest

from linkloom.operators import components
from tests.brute_force import BruteForceWiki
from tests.footprint import make_random_wiki
from tests.helpers import collect_by_key, make_graph


@pytest.fixture
def fringed(spark, monkeypatch):
    """Build a graph with a dense core, long inbound and outbound chains, and disconnected pages."""
    pages, links = make_random_wiki(100, 20)
    in_chain, out_chain = (
        [f"{direction}{i}" for i in range(12)] for direction in ("in", "out")
    )
    pages += [*in_chain, *out_chain, "x", "y", "alone"]
    links += [
        *itertools.pairwise([*in_chain, pages[0], *out_chain]),
        ("x", "y"),
        ("y", "x"),
    ]
    edge_counts = []
    adjacency_of = components.adjacency_of

    def adjacency_with_edge_limit(edges, *args):
        edge_counts.append(edges.rows)
        # Check only the first loop: later loops run on copies of the subgraph it leaves unresolved.
        assert edge_counts[0] < len(links) / 10
        return adjacency_of(edges, *args)

    monkeypatch.setattr(components, "adjacency_of", adjacency_with_edge_limit)
    return make_graph(spark, pages, links), BruteForceWiki(pages, links)


def test_strong_components_iterate_only_over_unresolved_subgraph(fringed):
    graph, wiki = fringed
    actual = collect_by_key(
        components.strong_components(graph).select("page", "component")
    )
    assert actual == {
        page: min(members) for page, members in wiki.strong_components().items()
    }


def test_bow_tie_iterates_only_over_unresolved_subgraph(fringed):
    graph, wiki = fringed
    assert collect_by_key(components.bow_tie_regions(graph)) == wiki.bow_tie()
