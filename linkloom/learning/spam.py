"""Score how likely each page is to belong to a link farm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.learning.logistic import fit_logistic_regression
from linkloom.operators.graph import Graph, with_degrees, expand_neighbour_pairs
from linkloom.plans.lineage import checkpoint, materialize_with_size
from linkloom.plans.ordering import compute_running_totals
from linkloom.plans.skew import lookup_join

# Per-page link features. Link farms exchange links, so their reciprocity is high.
_FEATURES = {
    "cited": "log1p(in_degree)",
    "citing": "log1p(out_degree)",
    "partners": "log1p(mutual)",
    "returned": "mutual / (out_degree + 1)",
}


def predict_spam_scores(graph: Graph, labels: DataFrame) -> DataFrame:
    """Predict (page, spam_score) from the training split of the (page, is_spam, held_out) labels.

    The model uses a page's own features, plus the mean features and training labels of its in- and
    out-neighbours (Castillo et al., 2007). A page's own label never leaks into its features.
    """
    train_labels = labels.filter("NOT held_out").select("page", "is_spam")
    pairs = graph.pairs().frame
    degrees = with_degrees(
        graph.vertices.frame.join(train_labels, "page", "left"), pairs
    )
    pages = materialize_with_size(
        degrees.selectExpr(
            "id", "is_spam", *(f"{sql} AS {name}" for name, sql in _FEATURES.items())
        )
    )

    neighbour_aggs = {}
    for direction in ("links_in", "links_out"):
        neighbour_aggs |= {
            f"{direction}_{name}": f"avg(if({direction}, {name}, NULL))"
            for name in _FEATURES
        }
        neighbour_aggs[f"{direction}_spam"] = (
            f"count_if({direction} AND is_spam) / (count_if({direction} AND is_spam IS NOT NULL) + 1)"
        )
        neighbour_aggs[f"{direction}_clean"] = (
            f"log1p(count_if({direction} AND NOT is_spam))"
        )
    neighbour_features = (
        lookup_join(
            expand_neighbour_pairs(pairs),
            pages.project("id AS other", "is_spam", *_FEATURES),
            "other",
        )
        .groupBy("id")
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in neighbour_aggs.items()))
    )

    examples = checkpoint(
        pages.frame.join(neighbour_features, "id", "left").fillna(0.0)
    )
    score = fit_logistic_regression(
        examples.filter("is_spam IS NOT NULL"),
        [*_FEATURES, *neighbour_aggs],
        "is_spam",
        shrinkage=0.01,
    )
    return graph.named(examples.select("id", score.alias("spam_score")))


def held_out_auc(scores: DataFrame, labels: DataFrame) -> float | None:
    """Compute ROC AUC: the fraction of held-out (spam, clean) pairs ranked correctly, with ties counting half.

    Uses cumulative counts per score to avoid materialising the pairs. Returns None if there are no pairs.
    """
    counts_by_score = (
        scores.join(labels.filter("held_out"), "page")
        .groupBy("spam_score")
        .agg(
            F.expr("count_if(is_spam) AS spam"),
            F.expr("count_if(NOT is_spam) AS clean"),
        )
    )
    cumulative_counts, _ = compute_running_totals(
        counts_by_score, ["spam_score"], clean_so_far=F.col("clean")
    )
    auc_expr = "try_divide(sum(spam * (clean_so_far - clean / 2)), double(sum(spam)) * sum(clean))"
    return cumulative_counts.selectExpr(auc_expr).first()[0]
