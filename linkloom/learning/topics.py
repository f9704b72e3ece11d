"""Propagate manually assigned topic labels over the link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import Graph
from linkloom.operators.rank_variants import compute_topic_ranks
from linkloom.plans.lineage import checkpoint, materialize_with_size
from linkloom.plans.skew import lookup_join


def predict_topics(graph: Graph, labels: DataFrame, steps: int = 4) -> DataFrame:
    """Predict (page, predicted_topic, confidence) from the training split of the (page, topic, held_out) labels.

    Short random walks on the undirected graph start at each topic's labelled pages. A page is assigned the
    topic whose walks visit it most, with that topic's share of the visits as confidence. Topics are weighted
    by the cube root of their size, so that large topics do not dominate the graph through hubs.
    Pages that no walk reaches fall back to the most common topic with confidence 0.
    """
    train_labels = labels.filter("NOT held_out AND topic IS NOT NULL").select(
        "topic", "page"
    )
    seeds = checkpoint(lookup_join(train_labels, graph.vertices, "page", "left_semi"))
    topic_counts = materialize_with_size(seeds.groupBy("topic").count())
    most_common = topic_counts.frame.orderBy(F.desc("count"), "topic").first()

    topic_ranks = compute_topic_ranks(
        graph, graph.undirected().project("src", "dst", "1L AS weight"), seeds, steps
    )
    predictions = (
        lookup_join(topic_ranks, topic_counts, "topic")
        .withColumn("score", F.expr("rank * cbrt(count)"))
        .groupBy("id")
        .agg(
            # Compare in single precision so that tie-breaking does not depend on summation order.
            F.expr("max(struct(float(score), topic)).topic AS topic"),
            F.expr("double(float(max(score) / sum(score))) AS confidence"),
        )
    )
    fallback = F.lit(most_common and most_common.topic).cast("string")
    return graph.named(predictions).select(
        "page",
        F.coalesce("topic", fallback).alias("predicted_topic"),
        F.expr("coalesce(confidence, 0) AS confidence"),
    )


def held_out_accuracy(predictions: DataFrame, labels: DataFrame) -> float | None:
    """Return the accuracy on held-out pages with a topic label, or None if there are none."""
    holdout = predictions.join(labels.filter("held_out AND topic IS NOT NULL"), "page")
    return holdout.selectExpr("avg(int(predicted_topic <=> topic))").first()[0]
