"""Evaluate models on holdout data and check that holdout labels do not leak into training."""

import itertools
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from linkloom.learning import roles, spam, topics
from linkloom.queries.inputs import load_wiki_graph
from linkloom.sources.tables import SCHEMAS, read_table
from tests.brute_force import BruteForceWiki
from tests.helpers import collect_by_key, frame, make_graph, collect_sorted_rows


@pytest.fixture(scope="module")
def graph(spark, larger_tables):
    return load_wiki_graph(spark, larger_tables)


@pytest.fixture(scope="module")
def wiki(larger_tables):
    return BruteForceWiki.load(larger_tables)


@pytest.fixture(scope="module")
def labels(spark, larger_tables):
    return read_table(spark, larger_tables, "page_labels")


@pytest.fixture(scope="module")
def spoilt_labels(labels):
    corrupted_columns = {
        "topic": F.expr("if(held_out, 'other', topic)"),
        "is_spam": F.expr("is_spam != held_out"),
    }
    return labels.withColumns(corrupted_columns)


def held_out(labels, label_col, wiki):
    labels_by_page = collect_by_key(
        labels.filter(f"held_out AND {label_col} IS NOT NULL").select("page", label_col)
    )
    return {page: labels_by_page[page] for page in wiki.pages if page in labels_by_page}


def test_topic_predictions_meet_accuracy_threshold_without_leakage(
    graph, wiki, labels, spoilt_labels
):
    predictions_df = topics.predict_topics(graph, labels)
    predictions = collect_by_key(predictions_df)
    accuracy = np.mean(
        [
            predictions[page][0] == topic
            for page, topic in held_out(labels, "topic", wiki).items()
        ]
    )
    assert accuracy >= 0.65
    assert topics.held_out_accuracy(predictions_df, labels) == pytest.approx(accuracy)
    assert sorted(predictions) == wiki.pages
    assert all(
        topic and 0 <= confidence <= 1 for topic, confidence in predictions.values()
    )
    assert collect_by_key(topics.predict_topics(graph, spoilt_labels)) == predictions


def test_spam_scores_meet_auc_threshold_without_leakage(
    graph, wiki, labels, spoilt_labels
):
    scores_df = spam.predict_spam_scores(graph, labels)
    scores = collect_by_key(scores_df)
    holdout_labels = held_out(labels, "is_spam", wiki)
    positive_scores, negative_scores = (
        [scores[page] for page in holdout_labels if holdout_labels[page] is label]
        for label in (True, False)
    )
    auc = np.mean(
        [
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        ]
    )
    assert auc >= 0.9
    assert spam.held_out_auc(scores_df, labels) == pytest.approx(auc)
    assert sorted(scores) == wiki.pages
    assert collect_by_key(spam.predict_spam_scores(graph, spoilt_labels)) == scores


def test_unlabeled_graph_gets_default_predictions(spark):
    small_graph = make_graph(spark, "abc", ["ab"])
    labels = frame(spark, [("gone", "art", True, False)], SCHEMAS["page_labels"])
    assert collect_by_key(topics.predict_topics(small_graph, labels)) == dict.fromkeys(
        "abc", (None, 0.0)
    )
    assert collect_by_key(
        spam.predict_spam_scores(small_graph, labels)
    ) == dict.fromkeys("abc", 0.5)


def test_link_roles_cluster_pages_by_degree(graph, wiki):
    actual = collect_by_key(roles.cluster_link_roles(graph))
    degrees = [
        (
            len(wiki.into[page]),
            len(wiki.out[page]),
            len(wiki.into[page] & wiki.out[page]),
        )
        for page in wiki.pages
    ]
    assert [actual[page][:3] for page in wiki.pages] == degrees
    assert len(set(actual.values())) == len(set(degrees))
    features = np.log1p(degrees)
    clusters = np.array([actual[page][3] for page in wiki.pages])
    assert set(clusters) == set(range(6))
    within_cluster_variance = sum(
        features[clusters == cluster].var(axis=0).sum() * np.mean(clusters == cluster)
        for cluster in range(6)
    )
    assert within_cluster_variance <= 0.35 * features.var(axis=0).sum()


def test_all_roles_are_assigned_when_kmeans_leaves_empty_clusters(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr(roles, "KMeans", lambda k, **kwargs: KMeans(k=k - 2, **kwargs))
    roles_df = roles.cluster_link_roles(load_wiki_graph(spark, odd_tables))
    assert collect_sorted_rows(roles_df.select("cluster").distinct()) == list(
        zip(range(6))
    )
