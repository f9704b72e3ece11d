"""Small cases checked by hand or by brute force, independently of the SQL statements. All dumps are synthetic."""

import itertools
from datetime import UTC, datetime

import numpy as np
import pytest

from linkloom.jobs.link_lists import explode_adjacency
from linkloom.jobs.search_index import search
from linkloom.operators.rank_statistics import compute_position_changes
from linkloom.queries import ranks, records, scores, structure
from tests.brute_force import BruteForceWiki
from tests.helpers import (
    collect_by_key,
    frame,
    collect_sorted_rows,
    write_files,
    write_tables,
)

NOON = datetime(2025, 1, 1, 12, tzinfo=UTC)


def dump(*pages):
    xml = (
        f"<page><title>{title}</title><text>{body}</text></page>"
        for title, body in pages
    )
    return list(enumerate(xml))


@pytest.fixture(scope="module")
def wiki(odd_tables):
    return BruteForceWiki.load(odd_tables)


@pytest.fixture(scope="module")
def redirecting(tmp_path_factory):
    targets = {
        "Old": "Older",
        "Older": "End",
        "Bad": "Gone",
        "Ring": "Ring",
        "Into": "Ring",
    }
    pages = [("End", ""), ("From", "[[Old]] [[Bad]] [[Into]] [[End]]")]
    pages += [(page, f"#redirect [[{target}]]") for page, target in targets.items()] + [
        ("End", "#REDIRECT [[From]]")
    ]
    return write_tables(tmp_path_factory.mktemp("redirects"), dump_records=dump(*pages))


@pytest.fixture(scope="module")
def scored(tmp_path_factory):
    """Write three linked pages and one isolated page; `a` links to `b` twice, and once each to `Talk:c` and a missing page."""
    links = [
        ("a", "b"),
        ("a", "b"),
        ("a", "Talk:c"),
        ("a", "gone"),
        ("b", "a"),
        ("b", "gone"),
        ("Talk:c", "b"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("scored"),
        page_titles=enumerate(["a", "b", "Talk:c", "d"]),
        page_links=[(*link, None) for link in links],
        prior_ranks=[("a", 3.0), ("b", 4.0), ("Talk:c", 2.0), ("d", 1.0)],
    )


def test_redirects_are_classified_as_resolved_broken_or_loop(spark, redirecting):
    assert collect_by_key(records.resolve_redirects(spark, redirecting)) == {
        "Old": ("resolved", "End", 2),
        "Older": ("resolved", "End", 1),
        "Bad": ("broken", "Gone", 1),
        "Ring": ("loop", None, None),
        "Into": ("loop", None, None),
    }


def test_links_via_redirects_include_resolved_target(spark, redirecting):
    assert collect_sorted_rows(
        records.links_via_redirects(spark, redirecting).filter("src = 'From'")
    ) == [
        (1, "From", "Bad", "broken", None, None),
        (1, "From", "Into", "loop", None, None),
        (1, "From", "Old", "resolved", "End", 2),
    ]


def test_search_orders_results_by_rank_descending(spark, tmp_path):
    pages = dump(
        ("Tea Time", "TEA, tea&amp;ΟΔΟΣ [[Cup]]"), ("Cup", "tea"), ("Cup", "tea")
    )
    index_df = records.build_search_index(
        spark, write_tables(tmp_path, dump_records=pages), f"{tmp_path}/index"
    )
    assert {row.term for row in index_df.collect()} == {
        "tea",
        "time",
        "amp",
        "οδος",
        "cup",
    }
    assert search(spark, f"{tmp_path}/index", "Tea").collect() == [
        ("tea", "Cup", 2, False, pytest.approx(0.075 * 1.85)),
        ("tea", "Tea_Time", 3, True, pytest.approx(0.075)),
    ]


def test_position_changes_preserve_ties_despite_floating_point_error(spark):
    old_df = frame(
        spark,
        [("a", 4.0), ("b", 3.0), ("c", 3.0), ("d", 1.0), ("gone", 9.0)],
        "page string, old_rank double",
    )
    new_df = frame(
        spark,
        [("a", 0.1), ("b", 0.3), ("c", 0.2), ("d", 0.1 + 0.2), ("e", 9.0)],
        "page string, rank double",
    )
    actual = collect_by_key(
        compute_position_changes(old_df, new_df).drop("old_rank", "rank")
    )
    assert actual == {
        "a": (1, 4, -3, 1),
        "d": (4, 1, 3, 2),
        "b": (2, 1, 1, 3),
        "c": (2, 3, -1, 4),
    }


def test_rank_propagates_through_redirects(spark, redirecting):
    resolved_wiki = BruteForceWiki(
        ["End", "From"], [("From", "End"), ("From", "End"), ("End", "From")]
    )
    assert collect_by_key(
        records.rank_through_redirects(spark, redirecting)
    ) == pytest.approx(resolved_wiki.ranks())


def test_category_ancestors_use_shortest_path_in_cyclic_graph(spark, tmp_path):
    hierarchy = {"A": "BC", "B": "C", "C": "A", "D": ""}
    pages = [
        (
            f"Category:{name}",
            "".join(f"[[Category:{parent}]] [[X]]" for parent in parents),
        )
        for name, parents in hierarchy.items()
    ]
    tables = write_tables(tmp_path, dump_records=dump(*pages, ("X", "[[Category:D]]")))
    depths = {
        category[-1] + ancestor[-1]: depth
        for category, ancestor, depth in collect_sorted_rows(
            records.category_ancestors(spark, tables)
        )
    }
    assert depths == {"AB": 1, "AC": 1, "BC": 1, "BA": 2, "CA": 1, "CB": 2}


def test_graph_diff_attributes_edge_changes_to_source_or_target(spark, tmp_path):
    edits = [
        (1, "B", "delete", None),
        (2, "New", "save", "[[A]]"),
        (3, "C", "save", "[[C]]"),
    ]
    tables = write_tables(
        tmp_path,
        dump_records=dump(("A", "[[B]] [[New]] [[C]]"), ("B", "[[A]]"), ("C", "[[A]]")),
        page_edits=[(*edit, None, NOON, NOON) for edit in edits],
    )
    assert collect_sorted_rows(records.graph_diff_after_edits(spark, tables)) == [
        ("A", "B", "removed", "target"),
        ("A", "New", "added", "target"),
        ("B", "A", "removed", "source"),
        ("C", "A", "removed", "source"),
        ("C", "C", "added", "source"),
        ("New", "A", "added", "source"),
    ]


def test_rank_concentration_of_four_scores(spark, scored):
    assert collect_sorted_rows(scores.rank_concentration(spark, scored)) == [
        pytest.approx((4, 10, 0.25, 0.4, 0.4))
    ]


def test_sort_by_rank_computes_running_share(spark, scored):
    shares = collect_by_key(
        scores.sort_by_rank(spark, scored).select("page", "running_share")
    )
    assert shares == pytest.approx({"b": 0.4, "a": 0.7, "Talk:c": 0.9, "d": 1})


def test_hits_scores_match_power_iteration(spark, odd_tables, wiki):
    adjacency = np.array(
        [[dst in wiki.out[src] for dst in wiki.pages] for src in wiki.pages], float
    )
    hubs = np.ones(len(adjacency))
    for _ in range(8):
        authorities = hubs @ adjacency / (hubs @ adjacency).sum()
        hubs = adjacency @ authorities / (adjacency @ authorities).sum()
    expected = {
        page: pytest.approx(pair)
        for page, *pair in zip(wiki.pages, hubs, authorities, strict=True)
    }
    assert collect_by_key(ranks.hubs_and_authorities(spark, odd_tables)) == expected


def test_triangle_counts_match_linked_neighbour_pairs(spark, odd_tables, wiki):
    actual = collect_by_key(structure.page_triangles(spark, odd_tables))
    for page in wiki.pages:
        pair_is_linked = [
            v in wiki.around[u] for u, v in itertools.combinations(wiki.around[page], 2)
        ]
        assert actual[page] == pytest.approx(
            (
                len(wiki.around[page]),
                sum(pair_is_linked),
                sum(pair_is_linked) / max(len(pair_is_linked), 1),
            )
        )


def test_rank_report_orders_pages_by_rank_descending(spark, tmp_path):
    in_degrees = {"c": 50, "a": 40, "d": 60, "b": 40}
    links = [
        (f"{dst}{i}", dst)
        for dst, in_degree in in_degrees.items()
        for i in range(in_degree)
    ]
    pages = [*in_degrees, *(src for src, _ in links)]
    tables = write_tables(
        tmp_path,
        page_titles=enumerate(pages),
        page_links=[(*link, None) for link in links],
    )
    assert [row.page for row in ranks.rank_report(spark, tables).collect()] == [
        "d",
        "c",
        "a",
        "b",
    ]


def test_adjacency_lists_explode_into_weighted_edges(spark, tmp_path):
    adjacency_dir = write_files(
        tmp_path / "lists", {"part": "a\tb\tc\tb\t\tb\na\tb\nb\t\n\tno page\n"}
    )
    explode_adjacency(spark, adjacency_dir, f"{tmp_path}/edges")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/edges")) == [
        ("a", "b", 3, 0.75),
        ("a", "c", 1, 0.25),
    ]
