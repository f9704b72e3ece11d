"""Tests for rankings and link reports against pure-Python reference implementations, on a synthetic wiki and dump."""

import random
from collections import Counter, defaultdict
from datetime import UTC, datetime
from statistics import correlation

import pytest

from linkloom.queries import ranks, records, scores, structure
from tests.helpers import collect_by_key, collect_sorted_rows, write_tables

_rng = random.Random(4)
LINKED_PAGES = ["hub", "Talk:a", "User:b", "Other:c", *(f"p{i}" for i in range(26))]
PAGES = sorted([*LINKED_PAGES, "alone", "sink", "source"])
TIMESTAMPS = [None, *(datetime(2024, month, 1, tzinfo=UTC) for month in (1, 4, 7, 10))]
LINKS = [
    *((*_rng.choices(LINKED_PAGES, k=2), _rng.choice(TIMESTAMPS)) for _ in range(50)),
    *(
        (page, target, _rng.choice(TIMESTAMPS))
        for page in LINKED_PAGES[:22]
        for target in ("hub", "hub", "Hu_b")
    ),
    *(
        (*pair, None)
        for pair in [
            ("source", "p1"),
            ("p1", "sink"),
            ("p1", "sunk"),
            ("p2", ""),
            ("nobody", "hub"),
        ]
    ),
]
EDGES = [(src, dst) for src, dst, _ in LINKS if src in PAGES and dst in PAGES]
RED_LINKS = [link for link in LINKS if link[1] in ("Hu_b", "sunk")]
SCORES = {page: _rng.random() for page in [*PAGES[:-3], "deleted"]}
COPIES = Counter(EDGES)
OUT = Counter(src for src, _ in EDGES)
IN = Counter(dst for _, dst in EDGES)
EDGE_CONTRIBUTIONS = {
    (src, dst): SCORES[src] * (count / OUT[src])
    for (src, dst), count in COPIES.items()
    if src in SCORES
}

RECORDS = [
    ("A b", "[[C| see ]] [[C]] [[C]] [[#top]] [[Gone]] [[A b]] [[Category:X]]"),
    ("C", "[[A b|see]] [[Category:X]]"),
    ("C", "[[D]] [[A b|see]]"),
    ("D", ""),
    ("E", "no links"),
]
DUMP_PAGES = ["A_b", "C", "D", "E"]
DUMP_EDGES = [("A_b", "C"), ("A_b", "A_b"), ("C", "A_b"), ("C", "D"), ("C", "A_b")]


@pytest.fixture(scope="module")
def check(spark, tmp_path_factory):
    """Return a function that asserts a query returns the expected rows, in any order."""
    xml = [
        f"<page><title>{title}</title><text>{body}</text></page>"
        for title, body in RECORDS
    ]
    edits = [("Gone", "save", "[[E]]"), ("D", "save", "[[C]]"), ("D", "delete", None)]
    tables = write_tables(
        tmp_path_factory.mktemp("definitions"),
        page_titles=enumerate(PAGES),
        page_links=LINKS,
        prior_ranks=SCORES.items(),
        page_labels=[
            ("p1", None, False, True),
            ("p2", None, True, False),
            ("p3", None, None, False),
        ],
        dump_records=enumerate([*xml, None, "<page></page>"]),
        page_edits=[
            (edit_id, *edit, None, TIMESTAMPS[1], TIMESTAMPS[1])
            for edit_id, edit in enumerate(edits)
        ],
    )

    def assert_query_returns(query, expected):
        sorted_expected = sorted(
            expected,
            key=lambda row: [
                (v is not None, v) for v in row if not isinstance(v, float)
            ],
        )
        assert sorted_expected
        assert collect_sorted_rows(query(spark, tables)) == [
            tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in row
            )
            for row in sorted_expected
        ]

    return assert_query_returns


def compute_reference_pagerank(
    edges=EDGES,
    pages=PAGES,
    updates=8,
    damping=0.85,
    start=None,
    seeds=None,
    share_dangling=False,
):
    teleport = {page: (seeds is None or page in seeds) / len(pages) for page in pages}
    rank = {page: (start or teleport).get(page, teleport[page]) for page in pages}
    out_degree = Counter(src for src, _ in edges)
    for _ in range(updates):
        dangling_mass = sum(rank[page] for page in pages if not out_degree[page])
        received = dict.fromkeys(pages, share_dangling * dangling_mass / len(pages))
        for src, dst in edges:
            received[dst] += rank[src] / out_degree[src]
        rank = {
            page: (1 - damping) * teleport[page] + damping * received[page]
            for page in pages
        }
    return rank


def get_namespace(page):
    return {"Talk:a": "Talk", "User:b": "User"}.get(page, "Main")


def compute_l1_delta(iteration):
    before = compute_reference_pagerank(updates=iteration - 1)
    after = compute_reference_pagerank(updates=iteration)
    return sum(abs(after[page] - before[page]) for page in PAGES)


def test_rank_mass_ledger_tracks_each_iteration(check):
    def build_expected_row(iteration):
        rank = compute_reference_pagerank(updates=iteration)
        dangling_mass = sum(rank[page] for page in PAGES if not OUT[page])
        return (
            iteration,
            sum(rank.values()),
            dangling_mass,
            max(rank.values()),
            compute_l1_delta(iteration) if iteration else None,
        )

    check(ranks.rank_mass_ledger, map(build_expected_row, range(9)))


def test_pagerank_stops_at_first_delta_below_tolerance(check):
    iterations = next(
        iteration for iteration in range(1, 200) if compute_l1_delta(iteration) < 1e-6
    )
    check(
        ranks.rank_until_converged,
        (
            (*row, iterations)
            for row in compute_reference_pagerank(updates=iterations).items()
        ),
    )


def test_dangling_mass_is_redistributed(check):
    check(
        ranks.rank_redistributing_dangling,
        compute_reference_pagerank(share_dangling=True).items(),
    )


def test_damping_sweep_computes_each_factor_independently(check):
    sweep = (
        (percent, *row)
        for percent in (50, 70, 85, 95)
        for row in compute_reference_pagerank(damping=percent / 100).items()
    )
    check(ranks.rank_damping_sweep, sweep)


def test_reversed_and_trusted_ranks_are_reported_with_baseline(check):
    baseline = compute_reference_pagerank()
    reverse = compute_reference_pagerank([edge[::-1] for edge in EDGES])
    trusted = compute_reference_pagerank(seeds={"p1"})
    for query, variant in (
        (ranks.rank_reversed_links, reverse),
        (ranks.trusted_rank_share, trusted),
    ):
        check(
            query,
            (
                (page, baseline[page], variant[page], variant[page] / baseline[page])
                for page in PAGES
            ),
        )


def test_rank_history_uses_links_added_before_quarter_end(check):
    def build_expected_rows(quarter):
        edges = [
            (src, dst)
            for src, dst, added_at in LINKS
            if (src, dst) in COPIES and TIMESTAMPS.index(added_at) <= quarter
        ]
        return [
            (quarter, page, rank)
            for page, rank in compute_reference_pagerank(edges).items()
            if rank >= 5 / len(PAGES)
        ]

    check(
        ranks.rank_history,
        (row for quarter in range(1, 5) for row in build_expected_rows(quarter)),
    )


def test_refresh_warm_starts_from_stored_scores(check):
    refreshed = compute_reference_pagerank(start=SCORES)
    rows = [
        (
            page,
            "update" if page in SCORES else "insert",
            SCORES.get(page),
            refreshed[page],
        )
        for page in PAGES
    ]
    check(
        ranks.refresh_rank_table,
        [*rows, ("deleted", "delete", SCORES["deleted"], None)],
    )


def test_single_iteration_ranks_and_contributions_from_stored_scores(check):
    next_ranks = compute_reference_pagerank(updates=1, start=SCORES)
    check(
        ranks.rank_step,
        ((page, SCORES.get(page), rank) for page, rank in next_ranks.items()),
    )
    check(
        scores.rank_contributions,
        ((*edge, contribution) for edge, contribution in EDGE_CONTRIBUTIONS.items()),
    )


def test_top_three_contributors_per_page(check):
    def get_top_contributors(page):
        incoming = sorted(
            (-contribution, src)
            for (src, dst), contribution in EDGE_CONTRIBUTIONS.items()
            if dst == page
        )
        total = -sum(neg_contribution for neg_contribution, _ in incoming)
        return [
            (page, position, src, -neg_contribution, total)
            for position, (neg_contribution, src) in enumerate(incoming[:3], start=1)
        ]

    check(
        scores.top_rank_contributors,
        (row for page in PAGES for row in get_top_contributors(page)),
    )


def test_rank_flows_between_namespaces(check):
    flows = defaultdict(list)
    for src, dst in EDGES:
        flows[get_namespace(src), get_namespace(dst)].append(
            SCORES.get(src, 0) / OUT[src]
        )
    check(
        scores.namespace_rank_flow,
        (
            (*namespaces, len(contributions), sum(contributions))
            for namespaces, contributions in flows.items()
        ),
    )


def test_top_ten_pages_per_namespace(check):
    def get_top_pages(namespace):
        pages = sorted(
            (
                page
                for page in SCORES.keys() & PAGES
                if get_namespace(page) == namespace
            ),
            key=SCORES.get,
        )[::-1]
        total = sum(map(SCORES.get, pages))
        return [
            (namespace, position, page, SCORES[page], SCORES[page] / total)
            for position, page in enumerate(pages[:10], 1)
        ]

    check(
        scores.top_pages_per_namespace,
        [*get_top_pages("Main"), *get_top_pages("Talk"), *get_top_pages("User")],
    )


def test_correlation_between_score_and_in_degree(check):
    columns = list(
        zip(*((SCORES[page], IN[page]) for page in SCORES.keys() & PAGES), strict=True)
    )
    expected = (
        len(columns[0]),
        correlation(*columns),
        correlation(*columns, method="ranked"),
    )
    check(scores.rank_indegree_correlation, [expected])


def test_page_degrees_and_degree_distribution(check):
    red_link_counts = Counter(src for src, _, _ in RED_LINKS)
    roles = {
        (False, False): "isolated",
        (False, True): "orphan",
        (True, False): "dangling",
        (True, True): "linked",
    }
    rows = (
        (
            page,
            IN[page],
            OUT[page],
            red_link_counts[page],
            roles[IN[page] > 0, OUT[page] > 0],
        )
        for page in PAGES
    )
    check(structure.page_degrees, rows)
    distribution = (
        (
            direction,
            degree,
            page_count,
            sum(degrees[page] >= degree for page in PAGES) / len(PAGES),
        )
        for direction, degrees in (("in", IN), ("out", OUT))
        for degree, page_count in Counter(degrees[page] for page in PAGES).items()
    )
    check(structure.degree_distribution, distribution)


def test_outlink_lists_by_name_and_by_id(check):
    targets = {page: sorted(dst for src, dst in EDGES if src == page) for page in PAGES}
    check(
        structure.outlink_lists,
        ((page, "\t".join(names), len(names)) for page, names in targets.items()),
    )
    target_ids = {
        page: ",".join(str(PAGES.index(name)) for name in names)
        for page, names in targets.items()
    }
    check(
        structure.encode_graph_ids,
        ((page, page_id, target_ids[page]) for page_id, page in enumerate(PAGES)),
    )


def test_wanted_pages_and_red_link_repairs(check):
    def build_expected_row(target):
        sources, _, timestamps = zip(
            *(link for link in RED_LINKS if link[1] == target), strict=True
        )
        rank = sum(SCORES.get(source, 0.0) for source in set(sources))
        return (
            target,
            len(sources),
            len(set(sources)),
            rank,
            min(filter(None, timestamps), default=None),
        )

    check(
        structure.wanted_pages, [build_expected_row("Hu_b"), build_expected_row("sunk")]
    )
    check(
        structure.red_link_repairs,
        [("Hu_b", "hub", "spelling", 22), ("sunk", "sink", "typo", 1)],
    )


def test_mutual_links_are_counted_in_both_directions(check):
    check(
        structure.mutual_links,
        (
            (a, b, COPIES[a, b], COPIES[b, a])
            for a, b in COPIES
            if a < b and COPIES[b, a]
        ),
    )


def test_page_fields_anchor_texts_and_build_funnel_on_small_dump(check):
    fields = (
        (record_id, title, title.replace(" ", "_"), body)
        for record_id, (title, body) in enumerate(RECORDS)
    )
    check(records.extract_page_fields, fields)
    check(
        records.anchor_texts,
        [("A_b", "see", 2, 1), ("C", "C", 2, 1), ("C", "see", 1, 1), ("D", "D", 1, 1)],
    )
    check(records.graph_build_funnel, [(7, 5, 4, 11, 10, 8, 5, 4, 1, 2, 1, 1)])


def test_link_deduplication_keeps_first_mention_per_record_and_target(check):
    mentions = [
        (0, 1, "A_b", "[[C| see ]]", "C", True),
        (0, 2, "A_b", "[[C]]", "C", False),
        (0, 3, "A_b", "[[C]]", "C", False),
        (0, 4, "A_b", "[[#top]]", None, False),
        (0, 5, "A_b", "[[Gone]]", "Gone", True),
        (0, 6, "A_b", "[[A b]]", "A_b", True),
        (0, 7, "A_b", "[[Category:X]]", "Category:X", True),
        (1, 1, "C", "[[A b|see]]", "A_b", True),
        (1, 2, "C", "[[Category:X]]", "Category:X", True),
        (2, 1, "C", "[[D]]", "D", True),
        (2, 2, "C", "[[A b|see]]", "A_b", True),
    ]
    check(records.extract_link_mentions, mentions)
    check(
        records.distinct_links,
        (
            (record_id, page, target)
            for record_id, _, page, _, target, is_counted in mentions
            if is_counted
        ),
    )


def test_top_pages_from_dump_with_one_record_per_link(spark, tmp_path):
    bodies = [
        *((page, "") for page in PAGES),
        *((src, f"[[{dst}]]") for src, dst in EDGES),
    ]
    xml = (
        f"<page><title>{title}</title><text>{body}</text></page>"
        for title, body in bodies
    )
    actual = collect_by_key(
        records.records_to_top_pages(
            spark, write_tables(tmp_path, dump_records=enumerate(xml))
        )
    )
    expected = {
        page: (rank, rank * len(PAGES))
        for page, rank in compute_reference_pagerank().items()
        if rank * len(PAGES) >= 5
    }
    assert expected and actual == {
        page: pytest.approx(values) for page, values in expected.items()
    }


def test_mention_weighted_ranks_category_totals_and_reranking_after_edits(check):
    check(
        records.rank_weighted_by_mentions,
        compute_reference_pagerank(
            [*DUMP_EDGES, *[("A_b", "C")] * 2], DUMP_PAGES
        ).items(),
    )
    before = compute_reference_pagerank(DUMP_EDGES, DUMP_PAGES)
    member_ranks = [before["A_b"], before["C"]]
    check(
        records.category_rank_totals,
        [("Category:X", 2, sum(member_ranks), max(member_ranks))],
    )
    edited_edges = [
        *(edge for edge in DUMP_EDGES if "D" not in edge),
        ("A_b", "Gone"),
        ("Gone", "E"),
    ]
    after = compute_reference_pagerank(edited_edges, ["A_b", "C", "E", "Gone"])
    check(
        records.rerank_after_edits,
        ((page, before.get(page), after.get(page)) for page in before | after),
    )
