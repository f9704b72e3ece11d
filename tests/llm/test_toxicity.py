"""Tests for the toxicity classifier. The abusive and neutral sentences are synthetic test data."""

import random

import pyarrow as pa
import pytest

from linkloom.llm import queries
from linkloom.llm.toxicity import (
    generate_counterfactuals,
    fit_toxicity_model,
    score_toxicity,
)
from tests.helpers import frame
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_random_text

LABEL_SCHEMA = "doc_id bigint, toxic bigint"
INSULTS = ["idiots", "morons", "scum"]
FILLER_WORDS = (
    "we met some people in town today and they were talking about work".split()
)


@pytest.fixture(scope="module")
def slanted(spark):
    """Return biased documents and labels, with edge cases, where two identity terms occur only in toxic texts."""
    rng, texts = random.Random(1), []
    for doc_id in range(400):
        toxic_phrase = (
            [rng.choice(["gay", "muslim"]), rng.choice(INSULTS)]
            if doc_id % 4 == 0
            else []
        )
        texts.append(" ".join([*rng.sample(FILLER_WORDS, 6), *toxic_phrase]) + ".")
    labels = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)),
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    rows = [*enumerate([*texts, None, ""]), (0, texts[0]), (None, "no id")]
    return make_documents_df(spark, rows, "toxic", "values"), frame(
        spark, [*labels, (400, 0), (401, 0)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(slanted):
    return fit_toxicity_model(*slanted)


def test_counterfactuals_require_whole_word_identity_terms():
    pairs = generate_counterfactuals(
        ["A woman ran. The Man, a man? Manual"], [("man", "boy", "girl")]
    )
    assert list(pairs) == [
        (" the man, a man", " the boy, a boy"),
        (" the man, a man", " the girl, a girl"),
    ]


def test_counterfactual_pairing_reduces_identity_bias_and_still_detects_abuse(
    slanted, model
):
    neutral = pa.array(["I am gay.", "She is Muslim", "gay people"])
    abusive = pa.array(
        [
            f"those {group} people were {insult}"
            for group in ("gay", "hindu")
            for insult in INSULTS
        ]
    )
    assert fit_toxicity_model(*slanted, pairing_strength=0).scores(neutral).min() > 0.7
    assert model.scores(neutral).max() < 0.3
    assert model.scores(abusive).min() > 0.7


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_random_text(1, 100_000) + " SCUM!" * 2000,
    ]
    scored = sorted(
        score_toxicity(
            make_documents_df(spark, enumerate(texts), "score", "predicted"), model
        ).collect()
    )
    assert [row.predicted for row in scored] == [0] * (len(texts) - 1) + [1]
    assert (
        all(0 <= row.score <= 1 for row in scored)
        and scored[0].score == scored[1].score
    )


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_toxicity_model(
        make_documents_df(spark, []), frame(spark, [], LABEL_SCHEMA)
    )
    assert model.scores(pa.array(["", "any text"])).tolist() == [0.5, 0.5]
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_holdout_recall_and_precision_on_sample_table(spark, larger_tables):
    labels_df = queries.read_corpus_table(spark, larger_tables, "labels")
    holdout = (
        queries.toxicity_scores(spark, larger_tables)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in holdout)
    assert true_positives >= 0.8 * sum(row.toxic for row in holdout)
    assert true_positives >= 0.9 * sum(row.predicted for row in holdout)
