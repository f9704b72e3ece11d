"""Tests that community detection avoids redundant work and gives the same result when hubs are split."""

from linkloom.operators import communities
from linkloom.plans.settings import SLICE_ROWS_KEY, session_settings
from tests.footprint import make_random_wiki
from tests.helpers import collect_by_key, make_graph

SINGLE_LEVEL_OPTIONS = {"sweeps": 1, "least_gain": 10}


def test_each_edge_is_merged_once_and_hub_splitting_preserves_communities(
    spark, monkeypatch
):
    pages, links = make_random_wiki(120, 2)
    graph = make_graph(
        spark, pages, links + [(page, hub) for page in pages for hub in pages[:2]]
    )
    edge_counts = []
    original_lookup_ends = communities.lookup_ends

    def lookup_ends_spy(edges, *args):
        edge_counts.append(edges.count())
        return original_lookup_ends(edges, *args)

    monkeypatch.setattr(communities, "lookup_ends", lookup_ends_spy)
    unsplit_result = collect_by_key(
        communities.detect_communities(graph, **SINGLE_LEVEL_OPTIONS)
    )
    assert edge_counts == [graph.pairs().rows]
    with session_settings(spark, {SLICE_ROWS_KEY: 20}):
        assert (
            collect_by_key(
                communities.detect_communities(graph, **SINGLE_LEVEL_OPTIONS)
            )
            == unsplit_result
        )
