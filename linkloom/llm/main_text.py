"""Extract the main text of web pages with a graphical model over their DOM trees.

Each node has one of three states: a wrapper around the article (`_FRAME`), article content (`_CONTENT`), or
boilerplate such as menus, ads and comments (`_FURNITURE`). Parent-child potentials propagate evidence through
the tree, so a one-word paragraph is kept with its article and a long comment is dropped with its section.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.batches import sanitize_text, iter_text_slices, with_text_columns
from linkloom.llm.dom import parse_page
from linkloom.llm.dom_features import NUM_FEATURE_VALUES, Forest
from linkloom.llm.tree_model import Trees, fit_weights, compute_potentials

_STATES = _FRAME, _CONTENT, _FURNITURE = range(3)


@dataclass(frozen=True)
class ContentModel:
    """A content extraction model, defined by the weights of its parent-child potentials."""

    weights: np.ndarray

    def content_marginals(self, forest: Forest) -> np.ndarray:
        """Return the marginal probability that each node is content."""
        pairwise_marginals, _ = Trees(forest.parents, forest.depths).marginals(
            compute_potentials(self.weights, forest.features())
        )
        return pairwise_marginals[:, _CONTENT].sum(axis=0)


def extract_main_text(
    pages: DataFrame, model: ContentModel, threshold: float = 0.5
) -> DataFrame:
    """Add `text`, the blocks of `html` with a content probability of at least `threshold`, and its length `n_chars`.

    Blocks appear in document order, one per line; `<br>` ends a block. Character references are decoded and ASCII
    whitespace is collapsed within each block. Malformed HTML is parsed on a best-effort basis. Null pages and pages
    without content yield an empty string. Rows are processed independently, so duplicates get identical output.
    """

    def extract_batch(html_batch: pa.Array) -> dict[str, pa.Array]:
        forest = _parse_forest(html_batch)
        return {
            "text": pa.array(
                forest.texts(model.content_marginals(forest) >= threshold), pa.string()
            )
        }

    return with_text_columns(pages, "html", "text string", extract_batch).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def label_by_landmarks(pages: DataFrame) -> DataFrame:
    """Return weakly labelled (html, text) rows for pages with exactly one `<article>`, which must contain a headline."""

    def label_batch(html_batch: pa.Array) -> dict[str, pa.Array]:
        forest = _parse_forest(html_batch)
        is_article = forest.is_kind("article") & ~forest.in_furniture
        is_unambiguous = (forest.totals(is_article) == 1) & (
            forest.totals(is_article & (forest.headline > 0)) == 1
        )
        texts = forest.texts(
            forest.below(is_article) & ~forest.in_furniture & ~forest.is_menu_entry
        )
        return {
            "text": pa.array(
                texts, pa.string(), mask=~is_unambiguous[forest.page_bounds[:-1]]
            )
        }

    return with_text_columns(
        pages.select("html"), "html", "text string", label_batch
    ).filter("text != ''")


def sample_pages(
    pages: DataFrame, max_pages: int, max_page_bytes: int = 1 << 18
) -> DataFrame:
    """Sample up to `max_pages` training pages by a hash of `html`, skipping pages larger than `max_page_bytes`."""
    return (
        pages.filter(F.octet_length("html") <= max_page_bytes)
        .orderBy(F.xxhash64("html"))
        .limit(max_pages)
    )


def fit_content_model(
    labelled_pages: DataFrame, max_pages: int = 2000, penalty: float = 0.3
) -> ContentModel:
    """Fit the model on (html, text) rows drawn by `sample_pages`, where `text` holds the target blocks, one per line.

    Pages are parsed on the executors; only numeric node data is collected to the driver. Rows with a null `html` or
    `text` are skipped. If the sample is empty, all states are equally likely and the model extracts nothing.
    """
    sample = sample_pages(labelled_pages.filter(F.col("text").isNotNull()), max_pages)
    pages = sample.select(
        sanitize_text("html").alias("html"), sanitize_text().alias("text")
    ).repartition("html")
    nodes = pages.mapInArrow(
        _extract_training_nodes,
        "rise long, depth long, state long, features array<long>",
    ).toArrow()
    if not len(nodes):
        return ContentModel(np.zeros((len(_STATES), len(_STATES), NUM_FEATURE_VALUES)))
    trees = Trees(
        np.arange(len(nodes)) - nodes["rise"].to_numpy(), nodes["depth"].to_numpy()
    )
    features = pc.list_flatten(nodes["features"]).to_numpy().reshape(len(nodes), -1)
    states = nodes["state"].to_numpy()
    return ContentModel(
        fit_weights(
            trees,
            features,
            states,
            len(_STATES),
            NUM_FEATURE_VALUES,
            penalty,
            max_steps=120,
        )
    )


def _parse_forest(html_batch: pa.Array) -> Forest:
    return Forest([parse_page(html) for html in html_batch.to_pylist()])


def _extract_training_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per node in document order. `rise` is the row offset back to the node's parent."""
    for pages in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["html"])
    ):
        forest = _parse_forest(pages["html"])
        features = forest.features()
        offsets = np.arange(len(features) + 1) * features.shape[1]
        yield pa.record_batch(
            {
                "rise": np.arange(len(features)) - forest.parents,
                "depth": forest.depths,
                "state": _label_nodes(forest, pages["text"].to_pylist()),
                "features": pa.ListArray.from_arrays(offsets, features.ravel()),
            }
        )


def _label_nodes(forest: Forest, target_texts: list[str]) -> np.ndarray:
    """Derive node states from each page's target text. Ancestors of the deepest node containing all of it are `_FRAME`."""
    remaining_lines = [text.split("\n")[::-1] for text in target_texts]
    is_target = np.zeros(len(forest.nodes), bool)
    for node_idx in np.flatnonzero(forest.chars).tolist():
        lines = remaining_lines[forest.pages[node_idx]]
        if lines and lines[-1] == forest.nodes[node_idx].text:
            is_target[node_idx] = True
            lines.pop()
    target_counts = forest.totals(is_target)
    states = np.where(target_counts > 0, _CONTENT, _FURNITURE)
    states[
        forest.parents[
            (target_counts > 0)
            & (target_counts == target_counts[forest.roots])
            & (forest.depths > 0)
        ]
    ] = _FRAME
    return states
