"""Check gateway pages (dominators) by deleting each page and recomputing reachability from the portals."""

import itertools
import random
from collections import defaultdict

import pytest

from linkloom.operators.gateways import find_gateway_pages
from linkloom.plans import loops
from tests.helpers import collect_by_key, frame, make_graph


def compute_gateways_by_deletion(pages, links, portals):
    adjacency = defaultdict(set)
    for src, dst in links:
        adjacency[src].add(dst)

    def find_reachable(vertices):
        visited, frontier = set(), vertices.intersection(portals)
        while frontier:
            visited |= frontier
            frontier = (
                vertices.intersection(
                    dst for page in frontier for dst in adjacency[page]
                )
                - visited
            )
        return visited

    reachable = find_reachable(set(pages))
    dominated = {
        page: reachable - find_reachable(set(pages) - {page}) - {page} for page in pages
    }
    dominance_order = sorted(pages, key=lambda page: -len(dominated[page]))
    immediate_dominators = {
        dependent: page for page in dominance_order for dependent in dominated[page]
    }
    return {
        page: (page in reachable, immediate_dominators.get(page), len(dominated[page]))
        for page in pages
    }


def run_gateway_pages(spark, pages, links, portals):
    return collect_by_key(
        find_gateway_pages(
            make_graph(spark, pages, links), frame(spark, zip(portals), "page string")
        )
    )


def test_diamond_with_second_portal_and_unreachable_cycle(spark):
    links = [
        "pa",
        "ab",
        "ac",
        "bd",
        "cd",
        "de",
        "de",
        "ee",
        "ea",
        "ep",
        "ef",
        "qf",
        "xy",
        "yz",
        "zx",
        "zd",
        "e?",
    ]
    assert run_gateway_pages(
        spark, "abcdefpqxyz", links, ["p", "p", "q", "?", None]
    ) == {
        "p": (True, None, 5),
        "a": (True, "p", 4),
        "d": (True, "a", 1),
        "e": (True, "d", 0),
        **dict.fromkeys("bc", (True, "a", 0)),
        **dict.fromkeys("fq", (True, None, 0)),
        **dict.fromkeys("xyz", (False, None, 0)),
    }


@pytest.mark.usefixtures("as_if_huge")
def test_random_subgraphs_with_shared_hub_match_brute_force(spark):
    rng = random.Random(5)
    subgraphs = [[f"{subgraph_id}_{i}" for i in range(14)] for subgraph_id in range(50)]
    links = [
        tuple(rng.choices(subgraph, k=2))
        for subgraph in subgraphs
        for _ in range(rng.randrange(14, 36))
    ]
    pages = ["hot", *itertools.chain(*subgraphs)]
    links += [(page, "hot") for page in pages]
    portals = [
        page for subgraph in subgraphs for page in subgraph[: rng.choice([1, 1, 2])]
    ]
    assert run_gateway_pages(
        spark, pages, links, portals
    ) == compute_gateways_by_deletion(pages, links, portals)


def test_long_chains_with_leaves_converge_in_few_iterations(spark, monkeypatch):
    chain = [f"c{i}" for i in range(500)]
    cycle = [f"r{i}" for i in range(70)]
    leaf_links = [(page, f"side_{page}") for page in chain[::3]]
    links = [
        *itertools.pairwise(chain),
        *itertools.pairwise([*cycle, "r0"]),
        *leaf_links,
        ("c90", "c300"),
        ("c499", "c40"),
    ]
    pages = [*chain, *cycle, *(leaf for _, leaf in leaf_links)]
    store_pass = loops.store_pass

    def store_pass_with_limit(state, iteration, *metrics):
        assert iteration < 12
        return store_pass(state, iteration, *metrics)

    monkeypatch.setattr(loops, "store_pass", store_pass_with_limit)
    assert run_gateway_pages(
        spark, pages, links, ["c0"]
    ) == compute_gateways_by_deletion(pages, links, ["c0"])
