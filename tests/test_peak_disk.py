"""Large graphs are processed in batches to limit peak disk usage without changing the results."""

import itertools

import pytest
from tests.footprint import make_random_wiki
from tests.helpers import make_graph


@pytest.mark.usefixtures("as_if_huge")
def test_batched_links_produce_each_edge_exactly_once(spark):
    pages, links = make_random_wiki(40, 6)
    links += [(page, pages[0]) for page in pages]
    graph = make_graph(
        spark,
        pages,
        [*links, *links, (None, pages[1]), (pages[1], None), (pages[1], "missing")],
    )
    page_by_id = {row.id: row.page for row in graph.vertices.frame.collect()}
    edges = graph.simple()
    expected = sorted({(src, dst) for src, dst in links if src != dst})
    assert len(graph.link_batches) > 1
    assert (
        sorted((page_by_id[src], page_by_id[dst]) for src, dst in edges.frame.collect())
        == expected
    )
    assert edges.rows == len(expected)
