"""Long PageRank runs must not accumulate intermediate states or partial sums on disk."""

import pytest

from linkloom.operators import rank_variants
from tests.brute_force import BruteForceWiki
from tests.footprint import disk_limit, make_random_wiki
from tests.helpers import collect_by_key, frame, make_graph


def test_rank_within_error_stays_within_disk_limit(spark):
    pages, links = make_random_wiki(2000, 4)
    graph = make_graph(spark, pages, links)
    empty_scores_df = frame(spark, [], "page string, old_rank double")
    with disk_limit(spark, 350 * len(pages)):
        ranks_df = rank_variants.rank_within_error(
            graph, empty_scores_df, relative_error=0.01
        )
    assert collect_by_key(ranks_df) == pytest.approx(
        BruteForceWiki(pages, links).settled_ranks(), rel=0.01
    )


def test_rank_until_converged_stays_within_disk_limit(spark):
    pages, links = make_random_wiki(2000, 4)
    graph = make_graph(spark, pages, links)
    with disk_limit(spark, 250 * len(pages)):
        ranks_df = rank_variants.rank_until_converged(graph)
    expected = BruteForceWiki(pages, links).ranks(ranks_df.first().iterations)
    assert collect_by_key(ranks_df.drop("iterations")) == pytest.approx(
        expected, rel=1e-12
    )
