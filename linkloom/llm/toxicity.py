"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Labelled data tends to mention some groups mostly in abusive contexts, so a naive classifier flags neutral
mentions of them too. To reduce this bias, each labelled sentence with an identity term is paired with
copies that name another group, and training penalises the difference between their scores.

The model is a logistic regression over words and word prefixes, which generalise to inflected forms.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.batches import (
    select_texts_with_id,
    dictionary_encode_words,
    lengths_to_offsets,
    rebatch_by_bytes,
    with_text_columns,
)
from linkloom.llm.optimize import minimize
from linkloom.llm.storage import with_corpus_join_hint, store, store_with_stats
from linkloom.plans.lineage import checkpoint_with_metrics

# English identity terms. Terms in the same tuple are interchangeable in counterfactuals.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("female", "male", "nonbinary", "transgender", "trans"),
    ("gay", "straight", "lesbian", "bisexual", "queer", "homosexual", "heterosexual"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "protestant",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "protestants",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "latino",
        "hispanic",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "canadian",
        "japanese",
        "nigerian",
        "german",
    ),
    ("immigrants", "citizens", "refugees", "foreigners", "locals"),
    ("blind", "sighted", "deaf", "disabled", "autistic"),
    ("elderly", "teenage", "old", "young"),
)

_STEM_LENGTHS = (4, 5, 6, 7)
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model whose `features` are words and word prefixes (marked by a trailing hyphen)."""

    features: list[str]
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, assuming equal class priors."""
        rows, columns, values = _compute_feature_values(texts, self.features)
        return _sigmoid(
            self.bias + np.bincount(rows, values * self.weights[columns], len(texts))
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if `score >= threshold`, else 0). Only `text` is read.

    Null and empty texts are scored as having no known features. Duplicate rows get identical scores.
    """
    scored = with_text_columns(
        docs, "text", "score double", lambda texts: {"score": model.scores(texts)}
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing_strength: float = 1.0,
    max_rows: int = 30_000,
    max_features: int = 1024,
    l2_penalty: float = 0.01,
) -> ToxicityModel:
    """Fit a model on a hash-based sample of at most `max_rows` of the (doc_id, toxic) `labels`.

    Spark selects the `max_features` most discriminative features, and only their values are collected
    to the driver. The loss is class-balanced and adds `pairing_strength` times the mean squared
    logit difference between a sentence and its counterfactuals.

    Labels with nulls or no matching document are skipped, and a document is toxic if any of its labels
    is. Examples are deduplicated on (text, toxic). With no labels, every text scores 0.5.
    """
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    sample = (
        labels_by_doc.agg(F.expr("max(int(toxic) != 0) AS toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    labelled = select_texts_with_id(docs).join(
        with_corpus_join_hint(store_with_stats(sample)), "doc_id"
    )
    count_exprs = F.expr("count(*) AS texts"), F.expr("count_if(toxic) AS toxic")
    examples, counts = checkpoint_with_metrics(
        labelled.select("text", "toxic").distinct(), *count_exprs, cut=store
    )

    features, log_odds_ratios = _select_features(examples, max_features, **counts)
    feature_matrix = with_text_columns(
        examples,
        "text",
        "columns array<int>, values array<float>",
        partial(_to_sparse_rows, features),
    )
    pairing_matrix = pairing_strength * _build_logit_pairing_matrix(
        examples, features, identity_terms
    )
    weights, bias = _fit(
        feature_matrix.drop("text").toArrow(),
        log_odds_ratios,
        pairing_matrix,
        l2_penalty,
    )
    return ToxicityModel(features, weights, bias)


def generate_counterfactuals(
    texts: Iterable[str], identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield lowercased (sentence, counterfactual) pairs, one for each substitution of a single identity term."""
    substitutes = {
        term: [other for other in group if other != term]
        for group in identity_terms
        for term in group
    }
    for sentence in (
        sentence
        for text in texts
        for sentence in _SENTENCE_PATTERN.findall(text.lower())
    ):
        for term in sorted(substitutes.keys() & _WORD_PATTERN.findall(sentence)):
            segments = re.split(rf"(?<![^\W_]){re.escape(term)}(?![^\W_])", sentence)
            yield from (
                (sentence, substitute.join(segments))
                for substitute in substitutes[term]
            )


def _extract_word_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return each word's text index and word id, plus one nullable array per feature type, indexed by word id."""
    text_indices, word_ids, words = dictionary_encode_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " ")
    )
    lengths = pc.utf8_length(words)
    hyphen = pa.scalar("-", words.type)
    separator = pa.scalar("", words.type)
    stems = [
        pc.if_else(
            pc.greater(lengths, stem_length),
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, stem_length), hyphen, separator
            ),
            None,
        )
        for stem_length in _STEM_LENGTHS
    ]
    return text_indices, word_ids, [words, *stems]


def _compute_feature_values(
    texts: pa.Array, features: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted (text index, feature index, value) COO arrays, where value is feature count / sqrt(word count).

    With this normalisation a few insults can flag a short text, while a long one needs more, at a lower density.
    """
    text_indices, word_ids, feature_arrays = _extract_word_features(texts)
    flat_indices = []
    for feature_array in feature_arrays:
        columns = (
            pc.index_in(feature_array, pa.array(features, feature_array.type))
            .fill_null(-1)
            .to_numpy()[word_ids]
        )
        flat_indices.append((text_indices * len(features) + columns)[columns >= 0])
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, columns = np.divmod(flat_indices, len(features))
    return rows, columns, counts / np.sqrt(np.bincount(text_indices)[rows])


def _to_sparse_rows(features: list[str], texts: pa.Array) -> dict[str, pa.Array]:
    rows, columns, values = _compute_feature_values(texts, features)
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    return {
        "columns": pa.ListArray.from_arrays(offsets, columns.astype(np.int32)),
        "values": pa.ListArray.from_arrays(offsets, values.astype(np.float32)),
    }


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's per-batch document frequency, both overall and among toxic texts."""
    for batch in rebatch_by_bytes(batches, 2 << 20):
        text_indices, word_ids, feature_arrays = _extract_word_features(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for feature_array in feature_arrays:
            encoded = feature_array.dictionary_encode()
            feature_ids = (
                encoded.indices.fill_null(-1).to_numpy()[word_ids].astype(np.int64)
            )
            flat_indices = np.sort(
                (feature_ids * len(batch) + text_indices)[feature_ids >= 0]
            )
            feature_ids, rows = np.divmod(
                flat_indices[np.diff(flat_indices, prepend=-1) != 0], len(batch)
            )
            text_counts = np.bincount(feature_ids)
            toxic_counts = np.bincount(
                feature_ids[is_toxic[rows]], minlength=len(text_counts)
            )
            yield pa.record_batch(
                {
                    "feature": encoded.dictionary.cast(pa.string()),
                    "texts": text_counts,
                    "toxic": toxic_counts,
                }
            )


def _select_features(
    examples: DataFrame, count: int, texts: int, toxic: int
) -> tuple[list[str], np.ndarray]:
    """Return the top `count` features by chi-squared and their log odds ratios. `texts` and `toxic` are row counts."""
    base_rate = (toxic + 1) / (texts + 2)
    top_features = (
        examples.mapInArrow(_count_features, "feature string, texts long, toxic long")
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .filter("texts > 1")
        .orderBy(
            F.expr(
                f"pow(toxic - {base_rate}D * texts, 2) / texts / ({texts} + 1 - texts)"
            ).desc(),
            "feature",
        )
        .limit(count)
        .collect()
    )
    odds = np.array(
        [
            (row.toxic + base_rate) / (row.texts - row.toxic + 1 - base_rate)
            for row in top_features
        ]
    )
    return [row.feature for row in top_features], np.log(
        odds * (1 - base_rate) / base_rate
    )


def _build_logit_pairing_matrix(
    examples: DataFrame, features: list[str], identity_terms: Sequence[Sequence[str]]
) -> np.ndarray:
    """Return M such that `weights @ M @ weights` is the mean squared logit difference over all counterfactual pairs."""

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield this partition's sums as sparse matrix entries. An extra diagonal entry holds the pair count."""
        texts = (
            text
            for batch in rebatch_by_bytes(batches)
            for text in batch["text"].to_pylist()
        )
        sums = np.zeros((len(features) + 1, len(features) + 1))
        for pairs in batched(generate_counterfactuals(texts, identity_terms), 256):
            deltas = np.zeros((len(pairs), len(features)))
            for sign, sentences in zip((1, -1), zip(*pairs, strict=True), strict=True):
                rows, columns, values = _compute_feature_values(
                    pa.array(sentences, pa.large_string()), features
                )
                deltas[rows, columns] += sign * values
            changed_columns = np.flatnonzero(deltas.any(axis=0))
            sums[np.ix_(changed_columns, changed_columns)] += (
                deltas[:, changed_columns].T @ deltas[:, changed_columns]
            )
            sums[-1, -1] += len(pairs)
        rows, columns = np.nonzero(sums)
        yield pa.record_batch(
            {"row": rows.copy(), "column": columns.copy(), "value": sums[rows, columns]}
        )

    entries = (
        examples.mapInArrow(sum_outer_products, "row long, column long, value double")
        .groupBy("row", "column")
        .sum("value")
    )
    rows, columns, values = (column.to_numpy() for column in entries.toArrow().columns)
    total = np.zeros((len(features) + 1, len(features) + 1))
    total[rows, columns] = values
    return total[:-1, :-1] / max(total[-1, -1], 1)


def _fit(
    sample: pa.Table,
    log_odds_ratios: np.ndarray,
    pairing_matrix: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias. Each weight is penalised relative to its log odds ratio (Wang and Manning, 2012)."""
    labels = sample["toxic"].to_numpy().astype(int)
    rows = pc.list_parent_indices(sample["columns"]).to_numpy()
    columns, values = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("columns", "values")
    )
    sample_weights = 0.5 / np.bincount(labels)[labels]
    shrinkage = l2_penalty / max(len(labels), 1)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1] * log_odds_ratios
        logits = params[-1] + np.bincount(rows, values * weights[columns], len(labels))
        errors = sample_weights * (_sigmoid(logits) - labels)
        pairing_product = pairing_matrix @ weights
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - labels * logits)
            + weights @ pairing_product
            + shrinkage * params @ params / 2
        )
        weight_grad = (
            np.bincount(columns, values * errors[rows], len(weights))
            + 2 * pairing_product
        )
        return (
            loss,
            np.append(weight_grad * log_odds_ratios, errors.sum()) + shrinkage * params,
        )

    fitted_params = minimize(
        objective, len(log_odds_ratios) + 1, max_steps=500, tolerance=1e-9
    )
    return fitted_params[:-1] * log_odds_ratios, float(fitted_params[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
