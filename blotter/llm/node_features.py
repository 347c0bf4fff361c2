"""Vectorized feature extraction and score decoding for the DOM nodes in a batch of pages."""

from collections.abc import Sequence
from operator import attrgetter

import numpy as np
import pandas as pd

from blotter.llm.arrays import lengths_to_offsets, find_run_starts
from blotter.llm.dom import TEXT_TAG, Hint, Node

_TAG_GROUPS = "p, h1, h2 h3 h4 h5 h6, ul ol li dl dd dt, table tbody tr td th, blockquote pre, div section".split(
    ", "
)
_GROUP_BY_TAG = {
    tag: group for group, tags in enumerate(_TAG_GROUPS) for tag in tags.split()
}
_NUMERIC_FIELDS = (
    "parent",
    "end",
    "depth",
    "hints",
    "link_chars",
    "hinted_chars",
    "inline_tags",
    "controls",
)
_MAX_DISTANCE = 99


class DomForest:
    """The DOM trees of multiple pages, with nodes indexed consecutively across pages."""

    def __init__(self, pages: Sequence[list[Node]]):
        self.nodes = [node for page in pages for node in page]
        sizes = [len(page) for page in pages]
        self.roots = lengths_to_offsets(sizes)[:-1]
        self.page = np.repeat(np.arange(len(pages)), sizes)
        self.root, self.index = self.roots[self.page], np.arange(len(self.nodes))
        self.own = dict(
            zip(
                _NUMERIC_FIELDS,
                np.array(list(map(attrgetter(*_NUMERIC_FIELDS), self.nodes))).T,
            )
        )
        self.parent, self.end = (
            self.own["parent"] + self.root,
            self.own["end"] + self.root,
        )
        by_depth = np.argsort(self.own["depth"], kind="stable")
        # Indices of non-root nodes, grouped by increasing depth.
        self.levels = np.split(by_depth, find_run_starts(self.own["depth"][by_depth]))[
            2:
        ]
        self.is_text = np.array([node.tag == TEXT_TAG for node in self.nodes])

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def labels(self) -> np.ndarray:
        """Return whether each node's subtree contains text annotated as main content."""
        return self.subtree_sums([node.annotated_main for node in self.nodes]) > 0

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """Return a mask of the most likely node selection in which every selected node's parent is also selected.

        A bottom-up pass scores each node as its log-odds plus the positive scores of its children. A top-down
        pass selects a node if its parent is selected and its score is positive.
        """
        scores = log_odds.astype(np.float64)
        for level in reversed(self.levels):
            np.add.at(scores, self.parent[level], np.maximum(scores[level], 0))
        selected = scores > 0
        for level in self.levels:
            selected[level] &= selected[self.parent[level]]
        return selected

    def features(self) -> np.ndarray:
        """Return one feature row per node: subtree densities, siblings, tag, depth, attribute hints and position."""
        text_chars = np.array([len(node.text) for node in self.nodes])
        non_link_chars = text_chars - self.own["link_chars"]
        tag_group = np.array([_GROUP_BY_TAG.get(node.tag, -1) for node in self.nodes])
        element = np.where(self.is_text, self.parent, self.index)
        text_fraction = self.subtree_sums(non_link_chars) / np.maximum(
            self.subtree_sums(non_link_chars)[self.root], 1
        )
        structural_features = [
            text_fraction,
            *self._densities(text_chars),
            *self._sibling_statistics(text_chars),
        ]
        title = self._title(tag_group == _GROUP_BY_TAG["h1"], non_link_chars)
        container = self.parent[element]
        columns = [
            self.is_text,
            self.own["depth"],
            *[tag_group[element] == group_id for group_id in range(len(_TAG_GROUPS))],
            *structural_features,
            *[values[container] for values in structural_features],
            *[values[self.parent[container]] for values in structural_features],
            *self._hint_features(text_fraction, title),
            *self._relation_to(title),
            *self._relation_to(self._densest(non_link_chars, title)),
        ]
        return np.array(columns, np.float32).T

    def _densities(self, text_chars: np.ndarray) -> list[np.ndarray]:
        chars = self.subtree_sums(text_chars)
        blocks = self.subtree_sums(self.is_text)
        sentences = self.subtree_sums(
            [node.text.endswith((".", "!", "?", "。")) for node in self.nodes]
        )
        return [
            chars,
            blocks,
            chars / np.maximum(blocks, 1),
            chars / self.subtree_sums(self.own["inline_tags"] + 1),
            self.subtree_sums(self.own["link_chars"]) / np.maximum(chars, 1),
            self.subtree_sums(self.own["hinted_chars"]) / np.maximum(chars, 1),
            self.subtree_sums(self.own["controls"]),
            sentences / np.maximum(blocks, 1),
        ]

    def _sibling_statistics(self, text_chars: np.ndarray) -> list[np.ndarray]:
        """Return each node's sibling count, count with the same tag and class, and fraction of the parent's text."""
        tag_class_id = pd.factorize(
            np.array([f"{node.tag} {node.classes}" for node in self.nodes], object)
        )[0]
        sibling_group = pd.factorize(self.parent << 32 | tag_class_id)[0]
        chars = self.subtree_sums(text_chars)
        text_fraction = chars / np.maximum(chars[self.parent], 1)
        return [
            np.bincount(self.parent)[self.parent],
            np.bincount(sibling_group)[sibling_group],
            text_fraction,
        ]

    def _has(self, hint: Hint) -> np.ndarray:
        return self.own["hints"] & int(hint) > 0

    def _nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return the index of each node's nearest ancestor-or-self in `mask`, or -1 if there is none."""
        nearest = np.where(mask, self.index, -1)
        for level in self.levels:
            nearest[level] = np.maximum(nearest[level], nearest[self.parent[level]])
        return nearest

    def _holds(self, target: np.ndarray) -> np.ndarray:
        return (self.index <= target) & (target < self.end)

    def _hint_features(
        self, text_fraction: np.ndarray, title: np.ndarray
    ) -> list[np.ndarray]:
        """For each hint, return the nearest hinted ancestor's distance, text fraction and whether it has the title."""
        columns = []
        depth = self.own["depth"]
        contains_title = self._holds(title)
        for hint in (*Hint, Hint.FURNITURE | Hint.HEADER | Hint.COMMENTS):
            nearest = self._nearest(self._has(hint))
            found = nearest >= 0
            columns += [
                np.where(found, depth - depth[nearest], _MAX_DISTANCE),
                np.where(found, text_fraction[nearest], 2),
            ]
            columns += [
                found & ~contains_title[nearest],
                found & contains_title[nearest],
            ]
        return [*columns, self.subtree_sums(self._has(Hint.ARTICLE))[self.root]]

    def _best(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the first node in its page with the highest positive score, or -1."""
        best = np.lexsort((-scores, self.page))[self.roots]
        return np.where(scores[best] > 0, best, -1)[self.page]

    def _title(self, is_h1: np.ndarray, non_link_chars: np.ndarray) -> np.ndarray:
        """Find the most likely title, preferring an `h1` in an article, outside boilerplate and with non-link text."""
        in_article = self._nearest(self._has(Hint.ARTICLE | Hint.CONTENT)) >= 0
        in_boilerplate = (
            self._nearest(self._has(Hint.FURNITURE | Hint.HEADER | Hint.COMMENTS)) >= 0
        )
        return self._best(
            is_h1
            * (
                2
                + 2 * in_article
                - in_boilerplate
                + (self.subtree_sums(non_link_chars) > 0)
            )
        )

    def _densest(self, non_link_chars: np.ndarray, title: np.ndarray) -> np.ndarray:
        """Find the element whose child paragraphs have the most non-link text, excluding hinted boilerplate."""
        excluded = (
            self._nearest(
                self._has(Hint.FURNITURE | Hint.COMMENTS) & ~self._holds(title)
            )
            >= 0
        )
        return self._best(
            np.bincount(
                self.parent[self.parent], non_link_chars * ~excluded, len(self.nodes)
            )
        )

    def _relation_to(self, target: np.ndarray) -> list[np.ndarray]:
        """Return each node's order relative to `target`, and the distances of both to their lowest common ancestor."""
        depth = self.own["depth"]
        common_ancestor = self._nearest(self._holds(target))
        has_target = target >= 0
        distances = (
            depth - depth[common_ancestor],
            depth[target] - depth[common_ancestor],
        )
        return [
            np.where(has_target, values, _MAX_DISTANCE)
            for values in (np.sign(self.index - target), *distances)
        ]
