"""Represent the DOM nodes of a batch of pages as arrays and compute categorical features for the content model."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from linkloom.llm.batches import lengths_to_offsets
from linkloom.llm.dom import KINDS, Page

# Upper bin edges for character counts and ratios.
_LENGTH_BINS = (1, 12, 30, 70, 150, 400, 1200)
_RATIO_BINS = (0.001, 0.05, 0.2, 0.5, 0.8, 0.95, 0.999)

# Boilerplate text keeps a small nonzero weight in case a page has no other text.
_BOILERPLATE_WEIGHT = 0.001
# Boost for text inside elements marked as content, and for subtrees that contain a headline.
_MARKED_WEIGHT = 3

# A node's position relative to the node with the highest text density on its page.
_RELATIVE_POSITIONS = (
    "itself",
    "above",
    "within",
    "just before",
    "just after",
    "before",
    "after",
)

# Cardinality of each categorical feature.
_FEATURE_SIZES = {
    "constant": 1,
    "kind": len(KINDS),
    "kind by article": 2 * len(KINDS),
    "names": 4,
    "length": len(_LENGTH_BINS) + 1,
    "link share by leaf": 3 * (len(_RATIO_BINS) + 1),
    "share of prose": len(_RATIO_BINS) + 1,
    "density": len(_RATIO_BINS) + 1,
    "furniture share": len(_RATIO_BINS) + 1,
    "place": len(_RELATIVE_POSITIONS),
    "place by headline": 3 * len(_RELATIVE_POSITIONS),
    "place by furniture": 2 * len(_RELATIVE_POSITIONS),
    "furniture by headline": 2 * 3,
    "prose by place": len(_RELATIVE_POSITIONS) * (len(_RATIO_BINS) + 1),
    "holds a menu by place": 2 * len(_RELATIVE_POSITIONS),
    "landmarks": 3,
    "headlines before": 3,
}
# Nodes inside boilerplate use a separate index range so that their paragraphs do not count as article evidence.
NUM_FEATURE_VALUES = 2 * sum(_FEATURE_SIZES.values())


class Forest:
    """Page trees concatenated into flat arrays. The subtree of node `i` spans indices `[i, ends[i])`."""

    def __init__(self, pages: Sequence[Page]) -> None:
        self.nodes = [node for page in pages for node in page.nodes]
        self.page_bounds = lengths_to_offsets(
            np.array([len(page.nodes) for page in pages])
        )
        self.pages = np.repeat(np.arange(len(pages)), np.diff(self.page_bounds))
        self.roots = self.page_bounds[self.pages]
        self.parents = self.roots + self._column("parent")
        self.ends = self.roots + self._column("end")
        self.depths = self._column("depth")
        self.chars = np.array([len(node.text) for node in self.nodes])
        self._kinds = np.array([KINDS.index(node.kind) for node in self.nodes])
        in_title = np.array(
            [
                _matches_title(node.text, page.title)
                for page in pages
                for node in page.nodes
            ]
        )

        has_low_link_density = 2 * self._column("link_chars") < self.chars
        self._in_paragraph = self.is_kind("paragraph", "headline", "heading")[
            self.parents
        ]
        self.is_menu_entry = (
            (self.chars > 0) & ~has_low_link_density & ~self._in_paragraph
        )
        is_h1_text = self.is_kind("headline")[self.parents] & has_low_link_density
        is_title_heading = self.is_kind("headline", "heading")[self.parents] & in_title
        # Per subtree: 0 = no headline, 1 = has a headline, 2 = has a heading that matches the page title.
        self.headline = np.where(
            self.totals(is_title_heading) > 0, 2, self.totals(is_h1_text) > 0
        )
        self._is_furniture = self.is_kind("furniture", "form", "header") | self._column(
            "named_furniture"
        )
        contains_article = (self.headline > 0) | (self.totals(self.is_kind("main")) > 0)
        self.in_furniture = self.below(self._is_furniture & ~contains_article)

    def is_kind(self, *kinds: str) -> np.ndarray:
        return np.isin(self._kinds, [KINDS.index(kind) for kind in kinds])

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum integer `values` over each node's subtree."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def below(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes in `mask` and all their descendants."""
        return np.maximum.accumulate(self.ends * mask) > np.arange(len(mask))

    def texts(self, mask: np.ndarray) -> list[str]:
        """Return one string per page with the text blocks selected by `mask`, joined by newlines."""
        blocks = [[] for _ in self.page_bounds[1:]]
        for node_idx in np.flatnonzero(mask & (self.chars > 0)).tolist():
            blocks[self.pages[node_idx]].append(self.nodes[node_idx].text)
        return ["\n".join(lines) for lines in blocks]

    def features(self) -> np.ndarray:
        """Return one row per node, with each feature encoded as an index below `NUM_FEATURE_VALUES`."""
        link_chars = self._column("link_chars")
        non_link_chars = self.chars - link_chars
        subtree_chars = self.totals(self.chars)
        prose_chars = self.totals(
            non_link_chars * ~self.in_furniture
        ) + _BOILERPLATE_WEIGHT * self.totals(non_link_chars * self.in_furniture)
        is_landmark = self.is_kind("article", "main") & ~self.in_furniture
        in_marked_content = self.below(is_landmark | self._column("named_content"))
        weights = np.select(
            [self.in_furniture, in_marked_content],
            [_BOILERPLATE_WEIGHT, _MARKED_WEIGHT],
            1,
        )
        density = self._density(non_link_chars * weights) * np.where(
            self.headline > 0, _MARKED_WEIGHT, 1
        )
        densest_idx = np.lexsort((-density, self.pages))[self.roots]
        position = self._places(densest_idx)
        headline_cumsum = lengths_to_offsets(
            (self.headline == self.headline[self.roots]) & (self.chars > 0)
        )
        leaf_kind = (self.chars > 0) * (1 + self._in_paragraph)

        def bin_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
            return np.digitize(numerator / np.maximum(denominator, 1e-9), _RATIO_BINS)

        feature_values = {
            "constant": np.zeros_like(position),
            "kind": self._kinds,
            "kind by article": 2 * self._kinds + self.below(is_landmark)[self.parents],
            "names": 2 * self._column("named_furniture")
            + self._column("named_content"),
            "length": np.digitize(subtree_chars, _LENGTH_BINS),
            "link share by leaf": 3 * bin_ratio(self.totals(link_chars), subtree_chars)
            + leaf_kind,
            "share of prose": bin_ratio(prose_chars, prose_chars[self.roots]),
            "density": bin_ratio(density, density[densest_idx]),
            "furniture share": bin_ratio(
                self.totals(self.chars * self.in_furniture), subtree_chars
            ),
            "place": position,
            "place by headline": 3 * position + self.headline,
            "place by furniture": 2 * position + self._is_furniture,
            "furniture by headline": 3 * self._is_furniture + self.headline,
            "prose by place": position * (len(_RATIO_BINS) + 1)
            + bin_ratio(prose_chars, prose_chars[self.roots]),
            "holds a menu by place": 2 * position
            + (self.totals(self.is_menu_entry & ~self.in_furniture) > 0),
            "landmarks": (self.totals(is_landmark)[self.roots] > 0)
            * (1 + self.below(is_landmark)),
            "headlines before": (self.headline[self.roots] > 0)
            * (1 + (headline_cumsum[self.ends] > headline_cumsum[self.roots])),
        }
        offsets = lengths_to_offsets(np.array(list(_FEATURE_SIZES.values())))[:-1]
        offsets = offsets + self.in_furniture[:, None] * (NUM_FEATURE_VALUES // 2)
        return (
            np.stack([feature_values[name] for name in _FEATURE_SIZES], axis=1)
            + offsets
        )

    def _column(self, name: str) -> np.ndarray:
        return np.array([getattr(node, name) for node in self.nodes])

    def _density(self, weighted_chars: np.ndarray) -> np.ndarray:
        """Sum `weighted_chars` over the text directly in each node or in its child paragraphs and headings."""
        containers = np.where(
            self._in_paragraph, self.parents[self.parents], self.parents
        )
        return np.bincount(containers, weighted_chars, len(weighted_chars))

    def _places(self, densest_idx: np.ndarray) -> np.ndarray:
        node_idx = np.arange(len(densest_idx))
        is_before = node_idx < densest_idx
        is_sibling = self.parents == self.parents[densest_idx]
        is_ancestor = is_before & (densest_idx < self.ends)
        in_subtree = ~is_before & (node_idx < self.ends[densest_idx])
        return np.argmax(
            [
                node_idx == densest_idx,
                is_ancestor,
                in_subtree,
                is_sibling & is_before,
                is_sibling,
                is_before,
                ~is_before,
            ],
            axis=0,
        )


def _matches_title(text: str, title: str) -> bool:
    """Return whether `text` is a substring covering at least a third of `title`, or starts with a (truncated) `title`."""
    return bool(text and title) and (
        text.startswith(title) or (3 * len(text) >= len(title) and text in title)
    )
