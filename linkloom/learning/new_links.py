"""Predict the links that each page is likely to add next."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.learning.logistic import fit_logistic_regression
from linkloom.operators.graph import (
    Graph,
    with_degrees,
    build_undirected_pairs,
    expand_neighbour_pairs,
)
from linkloom.plans.lineage import SizedFrame, checkpoint_with_metrics, write_through
from linkloom.plans.ordering import number_rows
from linkloom.plans.skew import lookup_join, lookup_ends, repeat_rows, top_n_per_group

_POPULARITY_FEATURE = "log1p(dst_in_degree)"
_FEATURES = (
    _POPULARITY_FEATURE,
    "log1p(src_out_degree)",
    "returning",
    "returning * log1p(dst_in_degree)",
    "returning * log1p(dst_out_degree)",
    "returning * log1p(src_in_degree)",
    "returning * log1p(least(src_mutual, dst_mutual))",
    "returning * src_mutual / (src_in_degree + 1)",
    "returning * dst_mutual / (dst_out_degree + 1)",
)


class LinkPredictor:
    """Link prediction model trained on links that are undated or were added before `cutoff`.

    New links point to pages with high in-degree or reciprocate an existing link. The model learns both
    probabilities from the `horizon` window before the cutoff, using earlier links for features. For a
    target that does not link back, the probability is a non-decreasing function of its in-degree alone.
    Scoring the most popular eligible pages plus all that link back therefore covers the top `count`.
    """

    def __init__(
        self,
        graph: Graph,
        cutoff: datetime,
        horizon: timedelta = timedelta(days=92),
        count: int = 5,
    ) -> None:
        def existed_before(timestamp: datetime) -> Column:
            return F.bool_or(F.isnull("added_at") | (F.col("added_at") < timestamp))

        graph.require_ordered_ids()
        flagged_edges = graph.weighted(
            old=existed_before(cutoff), older=existed_before(cutoff - horizon)
        )
        self._graph, self._count = graph, count
        self._edges = flagged_edges.frame.filter("src != dst")

        positives = self._edges.filter("old AND NOT older").selectExpr(
            "src", "dst", "true AS made"
        )
        examples = (
            self._candidates("older")
            .join(positives, ["src", "dst"], "left")
            .fillna({"made": False})
        )
        probability = fit_logistic_regression(
            examples, _FEATURES, "made", shrinkage=1e-4, rising=[_POPULARITY_FEATURE]
        )
        scored = self._candidates("old").select(
            "src", "dst", "dst_in_degree", probability.alias("score")
        )
        self._scored = write_through(scored)
        self._suggested = write_through(self._best("score"))

    def suggestions(self) -> DataFrame:
        """Return (page, position, target, score) for every page with an undated or pre-cutoff out-link."""
        return lookup_ends(self._suggested, self._graph.vertices, "id").selectExpr(
            "src_page AS page", "position", "dst_page AS target", "score"
        )

    def hits(self) -> dict[str, int]:
        """Count the correct predictions of the 'model' and of the in-degree 'baseline'."""
        model_predictions = self._suggested.selectExpr("src", "dst", "true AS by_model")
        all_predictions = model_predictions.union(
            self._best("dst_in_degree").selectExpr("src", "dst", "false")
        )
        true_positives = all_predictions.join(
            self._edges.filter("NOT old"), ["src", "dst"], "left_semi"
        )
        counts = true_positives.selectExpr(
            "count_if(by_model) AS model", "count_if(NOT by_model) AS baseline"
        )
        return counts.first().asDict()

    def _best(self, score_col: str) -> DataFrame:
        return top_n_per_group(
            self._scored,
            ["src"],
            [F.desc(score_col), F.desc("dst_in_degree"), "dst"],
            self._count,
        )

    def _candidates(self, snapshot_col: str) -> DataFrame:
        """Generate candidate links absent from the edges flagged by `snapshot_col`, with endpoint degrees."""
        pairs = write_through(build_undirected_pairs(self._edges.filter(snapshot_col)))
        degrees, metrics = checkpoint_with_metrics(
            with_degrees(self._graph.vertices.frame.select("id"), pairs),
            F.expr("coalesce(max(out_degree), 0) AS most_links"),
        )
        pages = number_rows(degrees, [F.desc("in_degree"), "id"], "place")
        neighbours = expand_neighbour_pairs(pairs).withColumnsRenamed(
            {"id": "src", "other": "dst"}
        )
        popular = self._popular_strangers(
            pages, neighbours, metrics["most_links"]
        ).selectExpr("src", "dst", "0 AS returning")
        candidates = write_through(popular).union(
            neighbours.filter("NOT links_out").selectExpr("src", "dst", "1")
        )
        enriched = lookup_ends(
            candidates, pages.project("id", "in_degree", "out_degree", "mutual"), "id"
        )
        return enriched.filter("src_out_degree > 0")

    def _popular_strangers(
        self, pages: SizedFrame, neighbours: DataFrame, max_out_degree: int
    ) -> DataFrame:
        """Return (src, dst, ...) for each source page's non-neighbours with the highest in-degree."""
        # Over-fetch so that enough candidates remain after excluding the page itself and its existing targets.
        headroom = 1 + self._count
        top_targets_df = pages.frame.filter(
            f"place < {max_out_degree + headroom}"
        ).selectExpr("place", "id AS dst")
        top_targets = SizedFrame.of_numbers(
            top_targets_df, min(max_out_degree + headroom, pages.rows)
        )
        excluded = write_through(
            lookup_join(neighbours, top_targets, "dst").select("src", "place")
        )
        sources = (
            pages.frame.filter("out_degree > 0")
            .selectExpr("id AS src", "out_degree")
            .join(excluded.groupBy("src").count(), "src", "left")
            .selectExpr(
                "src", f"least(out_degree, coalesce(count, 0)) + {headroom} AS needed"
            )
        )
        positions = repeat_rows(
            sources, "needed", "place", at_most=max_out_degree + headroom
        )
        eligible = lookup_join(
            positions.join(excluded, ["src", "place"], "left_anti"),
            top_targets,
            "place",
            keys_like=positions,
        )
        return top_n_per_group(
            eligible.filter("src != dst"), ["src"], ["place"], self._count
        )
