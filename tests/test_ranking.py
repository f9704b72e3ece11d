"""PageRank tests on graphs small enough to verify by hand."""

import pytest

from linkloom.operators import rank_variants
from linkloom.operators.ranking import rank_pages, rank_snapshots, top_pages
from tests.brute_force import BruteForceWiki
from tests.helpers import collect_by_key, frame, make_graph, collect_sorted_rows

LEAVES = "012345678"


def test_dangling_page_rank_is_not_redistributed(spark):
    graph = make_graph(spark, "ABCDE", ["AB", "AC", "A?", "BC", "CA", "CC", "CD"])
    ranks = collect_by_key(rank_snapshots(graph, (0, 1, 2, 8)))
    assert ranks == {
        "A": pytest.approx(
            (0.2, 0.086666666667, 0.126805555556, 0.079316128118), abs=1e-11
        ),
        "B": pytest.approx(
            (0.2, 0.115000000000, 0.066833333333, 0.064401495855), abs=1e-11
        ),
        "C": pytest.approx(
            (0.2, 0.341666666667, 0.261388888889, 0.169520605503), abs=1e-11
        ),
        "D": pytest.approx(
            (0.2, 0.086666666667, 0.126805555556, 0.079316128118), abs=1e-11
        ),
        "E": (0.2, 0.15 / 5, 0.15 / 5, 0.15 / 5),
    }


def test_self_loop_retains_rank_at_star_hub(spark):
    star_graph = make_graph(spark, LEAVES + "H", [(page, "H") for page in LEAVES + "H"])
    assert collect_by_key(rank_pages(star_graph)) == pytest.approx(
        {**dict.fromkeys(LEAVES, 0.015), "H": 0.865}
    )


def test_parallel_edges_each_contribute_rank(spark):
    ranks = collect_by_key(
        rank_pages(make_graph(spark, "ABC", ["AB", "AB", "AC"]), iterations=1)
    )
    assert ranks == pytest.approx({"A": 0.05, "B": 0.238888888889, "C": 0.144444444444})


def test_report_threshold_is_inclusive(spark):
    ranks_df = frame(
        spark, [("a", 0.05), ("c", 0.0499), ("d", 0.2)], "page string, rank double"
    )
    assert collect_sorted_rows(top_pages(ranks_df, 100)) == [("a", 0.05), ("d", 0.2)]


def test_error_bound_holds_with_inaccurate_initial_ranks(spark):
    pages = "abcdefg"
    links = ["ab", "bc", "ca", "da", "ed", "ef"]
    initial_ranks_df = frame(
        spark, [("a", 50.0), ("b", 1e-9), ("f", 3.0)], "page string, old_rank double"
    )
    ranks = collect_by_key(
        rank_variants.rank_within_error(
            make_graph(spark, pages, links), initial_ranks_df, relative_error=0.05
        )
    )
    assert ranks == pytest.approx(
        BruteForceWiki(pages, links).settled_ranks(), rel=0.05
    )


def test_rank_by_topic_handles_multiple_topic_batches(spark):
    portals = [(f"topic {i:02}", "ab"[i % 2]) for i in range(18)]
    seeds_df = frame(spark, portals, "topic string, page string")
    ranks_df = rank_variants.rank_by_topic(
        make_graph(spark, "abc", ["ab", "bc"]), seeds_df, iterations=1
    )
    assert collect_sorted_rows(ranks_df) == [
        (f"topic {i:02}", "abc"[i % 2 + hops], rank)
        for i in range(18)
        for hops, rank in enumerate((0.15, 0.85))
    ]
