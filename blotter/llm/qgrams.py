"""Approximate search for benchmark passages in one task's texts, using a q-gram filter and banded alignment.

By the q-gram lemma, a passage of m characters that matches with k edits shares at least m + 1 - q (k + 1)
q-grams with the text, and those lie on k + 1 adjacent diagonals. Shared q-grams are counted in overlapping
diagonal bands, using a sliding window over the item. Where the count reaches the threshold, the item is aligned in
both directions from the first hit, which verifies all passages through that anchor at once. The filter has no
false negatives. Items too short for approximate matching are matched exactly, using a trie.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from unicodedata import category, east_asian_width

import numpy as np
import pyarrow as pa

from blotter.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
    find_run_starts,
)

_SPACE = ord(" ")
# Separates concatenated texts and never counts as a match.
_SENTINEL = 0
_HITS_AT_ONCE = 2**19
_ALIGNMENTS_PER_CHUNK = 2**13
_POSITION_BITS = 31
_SYMBOL_BITS = sys.maxunicode.bit_length()
# Scripts without spaces between words: Thai and Lao, Burmese, Khmer, and the Han and kana blocks.
_UNSPACED_SCRIPT_RANGES = [
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x2E80, 0x9FFF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x20000, 0x3FFFF),
]


@dataclass(frozen=True)
class MatchRule:
    """Criteria for deciding whether a text contains a benchmark item.

    Both are lower-cased, and each run of characters other than letters, marks and digits collapses to one space.
    A passage is any substring of `passage_chars` characters of an item, or the whole item if it is shorter. If
    `excerpt_chars` is set, shorter substrings down to that length also count. A passage matches with up to
    `error_rate` times its length in insertions, deletions and substitutions. For short passages, the edit budget
    is capped so that at least one q-gram stays intact.

    Approximate matching would give false positives for items shorter than `min_chars`, so they must match exactly
    and in full, at word boundaries. Only items shorter than `min_exact_chars`, such as "yes", are skipped as too
    generic. For that limit, wide characters (as in Chinese, Japanese or Korean) count twice.
    """

    passage_chars: int = 100
    error_rate: float = 0.1
    q: int = 8
    min_chars: int = 30
    excerpt_chars: int | None = None
    min_exact_chars: int = 8

    def __post_init__(self):
        if not (
            1 <= self.q <= min(8, self.min_chars)
            and self.min_chars <= self.shortest_passage
        ):
            raise ValueError(
                "q must be between 1 and 8, and q <= min_chars <= passage_chars and excerpt_chars."
            )
        if not 0 <= self.error_rate * self.q < 1:
            raise ValueError(
                "The error rate must be under 1 / q, or a match need not share any q-gram."
            )

    @property
    def shortest_passage(self) -> int:
        return min(self.passage_chars, self.excerpt_chars or self.passage_chars)

    def edit_budget(self, length):
        return np.minimum(
            np.floor(length * self.error_rate + 1e-9).astype(np.int64),
            length // self.q - 1,
        )


# 60 characters is about 13 words, the usual threshold for treating an overlap as contamination.
EXCERPT_RULE = MatchRule(excerpt_chars=60)


class PassageIndex:
    """Hash index over the q-grams of a set of benchmark items."""

    def __init__(self, items: pa.Array, rule: MatchRule):
        self.rule = rule
        self.most_edits = int(rule.edit_budget(rule.passage_chars))
        self.band_bits = max(self.most_edits - 1, 1).bit_length() + 1
        self.symbols, self.start, self.length = _normalise_and_trim(items)
        self.short_items = ShortItemTrie(items, rule)

        lengths = np.arange(rule.passage_chars + 1)
        budgets = rule.edit_budget(lengths)
        self.length_allowing = np.searchsorted(budgets, np.arange(self.most_edits + 1))
        self.shortest = np.minimum(self.length, rule.shortest_passage)
        # An item's passages may differ in length, so use the lowest of their thresholds.
        min_hits = lengths + 1 - rule.q * (budgets + 1)
        min_hits[rule.shortest_passage] = min_hits[rule.shortest_passage :].min()

        n_grams = np.where(self.length >= rule.min_chars, self.length - rule.q + 1, 0)
        item_positions = concat_ranges(self.start, n_grams)
        self.needed = np.zeros(len(self.symbols), np.int32)
        self.needed[item_positions] = np.repeat(min_hits[self.shortest], n_grams)
        grams = self._grams(self.symbols)[item_positions]
        self.bucket_bits = min(max(len(grams), 1).bit_length() + 3, 24)
        buckets = self._buckets(grams)
        order = np.argsort(buckets)
        self.gram = grams[order]
        self.place = item_positions[order]
        self.bucket_start = lengths_to_offsets(
            np.bincount(buckets, minlength=2**self.bucket_bits)
        ).astype(np.int32)
        self.occupied = np.diff(self.bucket_start) > 0

    def search(self, texts: pa.Array) -> np.ndarray:
        """Return sorted rows of (text index, item index, edit distance of the best-matching passage)."""
        symbols, offsets = _normalise(texts, self.most_edits + 1)
        results = [
            np.zeros((0, 3), np.int64),
            *self.short_items.search(symbols, offsets),
        ]
        for anchors in self._anchors(symbols):
            for start in range(0, anchors.shape[1], _ALIGNMENTS_PER_CHUNK):
                results.append(
                    self._align(
                        symbols,
                        offsets,
                        *anchors[:, start : start + _ALIGNMENTS_PER_CHUNK],
                    )
                )
        matches = np.unique(np.concatenate(results), axis=0)
        return matches[find_run_starts(matches[:, 0] << 32 | matches[:, 1])]

    def _grams(self, symbols: np.ndarray) -> np.ndarray:
        """Hash each q-gram using the low byte of each character. Collisions only add candidates."""
        return sliding_uint64(symbols.astype(np.uint8)) * (
            GOLDEN_RATIO_64 << 64 - 8 * self.rule.q
        )

    def _buckets(self, grams: np.ndarray) -> np.ndarray:
        return (grams >> 64 - self.bucket_bits).view(np.int64)

    def _shared_grams(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of (text positions, item positions) at which the same q-gram starts."""
        grams = self._grams(symbols)
        buckets = self._buckets(grams)
        text_positions = np.flatnonzero(self.occupied[buckets])
        buckets = buckets[text_positions]
        starts = self.bucket_start[buckets]
        sizes = self.bucket_start[buckets + 1] - starts
        for chunk in chunk_by_size(sizes, _HITS_AT_ONCE):
            # Overlap chunks by the maximum match length, so that every match is fully contained in one chunk.
            chunk = slice(
                chunk.start, chunk.stop + self.rule.passage_chars + self.most_edits
            )
            entry = concat_ranges(starts[chunk], sizes[chunk])
            text_pos = np.repeat(text_positions[chunk], sizes[chunk])
            is_shared = self.gram[entry] == grams[text_pos]
            yield text_pos[is_shared], self.place[entry[is_shared]]

    def _anchors(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Yield stacked text and item positions that start an exact run followed by enough hits in its band."""
        bits, width = self.band_bits, 2**self.band_bits
        for text_positions, item_positions in self._shared_grams(symbols):
            anchors = []
            for shift in (len(self.symbols), len(self.symbols) + width // 2):
                diagonal = text_positions - item_positions + shift
                hits = np.sort(
                    (diagonal >> bits << _POSITION_BITS | item_positions) << bits
                    | diagonal & width - 1
                )
                hit_key = hits >> bits
                item_pos = hit_key & 2**_POSITION_BITS - 1
                # Hits are sorted by band and item position, so a window passes if it contains its last required hit.
                last_needed = np.arange(len(hits)) + self.needed[item_pos] - 1
                span = hit_key.take(last_needed, mode="clip") - hit_key
                passing = np.flatnonzero(
                    (last_needed < len(hits))
                    & (span <= self.rule.passage_chars - self.rule.q)
                )
                item_pos = item_pos[passing]
                text_pos = (
                    (
                        hit_key[passing] >> _POSITION_BITS << bits
                        | hits[passing] & width - 1
                    )
                    - shift
                    + item_pos
                )
                prev_symbol = self.symbols[item_pos - 1]
                extends_run = (symbols[text_pos - 1] == prev_symbol) & (
                    prev_symbol != _SENTINEL
                )
                anchors.append(
                    (text_pos << _POSITION_BITS | item_pos)[
                        ~extends_run & (symbols[text_pos] != _SENTINEL)
                    ]
                )
            anchors = np.sort(np.concatenate(anchors))
            yield np.stack(
                np.divmod(anchors[find_run_starts(anchors)], 2**_POSITION_BITS)
            )

    def _align(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        text_pos: np.ndarray,
        item_pos: np.ndarray,
    ) -> np.ndarray:
        """Return distinct rows of (text index, item index, minimum edits) for anchors within a matching passage."""
        item_idx = np.searchsorted(self.start, item_pos, "right") - 1
        left = self._reach(symbols, text_pos - 1, item_pos - 1, -1)
        right = self._reach(symbols, text_pos, item_pos, 1)
        longest = np.stack(
            [
                (left[: edits + 1] + right[edits::-1]).max(axis=0)
                for edits in range(len(left))
            ]
        )
        matched = longest >= np.maximum(
            self.length_allowing[:, None], self.shortest[item_idx]
        )
        text_idx = np.searchsorted(offsets, text_pos, "right") - 1
        return np.unique(
            np.column_stack([text_idx, item_idx, matched.argmax(axis=0)])[
                matched.any(axis=0)
            ],
            axis=0,
        )

    def _reach(
        self, symbols: np.ndarray, text_pos: np.ndarray, item_pos: np.ndarray, step: int
    ) -> np.ndarray:
        """Return how many item characters align in direction `step`, for each edit count and anchor."""
        max_edits = self.most_edits
        aligned_lengths = np.zeros((max_edits + 2, len(item_pos)), np.int32)
        active = np.arange(len(item_pos))
        diagonals = np.arange(-max_edits, max_edits + 1)[:, None]
        cost = np.tile(
            np.abs(diagonals).astype(np.min_scalar_type(4 * max_edits + 2)),
            len(item_pos),
        )
        text = symbols.take(text_pos + step * diagonals, mode="clip")
        for row in range(self.rule.passage_chars):
            item_symbol = self.symbols[item_pos[active] + step * row]
            prev_cost = cost
            cost = cost + (text != item_symbol)
            np.minimum(cost[:-1], prev_cost[1:] + 1, out=cost[:-1])
            for gap in (2**power for power in range(max_edits.bit_length())):
                np.minimum(cost[gap:], cost[:-gap] + gap, out=cost[gap:])
            edits = np.where(item_symbol == _SENTINEL, max_edits + 1, cost.min(axis=0))
            aligned_lengths[edits, active] = row + 1
            if not len(in_budget := np.flatnonzero(edits <= max_edits)):
                break
            if len(in_budget) < len(active):
                active = active[in_budget]
                cost = cost.take(in_budget, axis=1)
                text = text.take(in_budget, axis=1)
            text = np.vstack(
                [
                    text[1:],
                    symbols.take(
                        text_pos[active] + step * (row + 1 + max_edits), mode="clip"
                    ),
                ]
            )
        return np.maximum.accumulate(aligned_lengths[:-1], axis=0)


class ShortItemTrie:
    """Trie of the items shorter than `min_chars`. `n_skipped` counts the items too short to index."""

    def __init__(self, items: pa.Array, rule: MatchRule):
        symbols, start, length = _normalise_and_trim(items)
        short_idx = np.flatnonzero(length < rule.min_chars)
        widths = np.array(
            [
                _display_width(symbols[start[i] : start[i] + length[i]])
                for i in short_idx
            ]
        )
        item_idx = short_idx[widths >= max(rule.min_exact_chars, 1)]
        self.n_skipped = len(short_idx) - len(item_idx)

        # One entry per depth: the sorted edges (whose indices are the node ids), the terminal nodes and their items.
        self.levels = []
        node = np.zeros(len(item_idx), np.int64)
        while len(item_idx):
            depth = len(self.levels)
            edges, node = np.unique(
                node << _SYMBOL_BITS | symbols[start[item_idx] + depth],
                return_inverse=True,
            )
            is_terminal = length[item_idx] == depth + 1
            order = np.argsort(node[is_terminal])
            self.levels.append(
                (edges, node[is_terminal][order], item_idx[is_terminal][order])
            )
            item_idx = item_idx[~is_terminal]
            node = node[~is_terminal]

    def search(self, symbols: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield rows of (text index, item index, 0) for exact matches at word boundaries in the normalised texts."""
        if not self.levels:
            return
        is_boundary = _build_separator_table()[symbols]
        is_boundary[1:] |= is_boundary[:-1].copy()
        text_pos = np.flatnonzero(is_boundary & (symbols > _SPACE))
        node = np.zeros(len(text_pos), np.int64)
        for edges, terminal_nodes, terminal_items in self.levels:
            edge = node << _SYMBOL_BITS | symbols[text_pos]
            node = np.searchsorted(edges, edge)
            has_edge = edges.take(node, mode="clip") == edge
            text_pos = text_pos[has_edge] + 1
            node = node[has_edge]
            at_boundary = is_boundary[text_pos]
            text_idx = np.searchsorted(offsets, text_pos[at_boundary], "right") - 1
            text_idx, end_nodes = np.divmod(
                np.unique(text_idx << 32 | node[at_boundary]), 2**32
            )
            starts = np.searchsorted(terminal_nodes, end_nodes)
            counts = np.searchsorted(terminal_nodes, end_nodes, "right") - starts
            item_idx = terminal_items[concat_ranges(starts, counts)]
            yield np.column_stack(
                [np.repeat(text_idx, counts), item_idx, np.zeros_like(item_idx)]
            )


def _display_width(symbols: np.ndarray) -> int:
    return sum(
        2 if east_asian_width(chr(symbol)) == "W" else 1 for symbol in symbols.tolist()
    )


@cache
def _build_separator_table() -> np.ndarray:
    """Build a lookup table marking the code points that allow a word boundary on either side."""
    is_separator = np.zeros(sys.maxunicode + 1, bool)
    is_separator[[_SPACE, _SENTINEL]] = True
    for first, last in _UNSPACED_SCRIPT_RANGES:
        is_separator[first : last + 1] = True
    return is_separator


def _normalise_and_trim(items: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the items' normalised code points, starts and lengths. Leading and trailing spaces become sentinels."""
    symbols, offsets = _normalise(items, 1)
    start, end = offsets[:-1], offsets[1:] - 1
    endpoints = np.concatenate([start, end - 1])
    start = start + (symbols[start] == _SPACE)
    end = end - (symbols[end - 1] == _SPACE)
    symbols[endpoints[symbols[endpoints] == _SPACE]] = _SENTINEL
    return symbols, start, np.maximum(end - start, 0)


def _normalise(texts: pa.Array, n_sentinels: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised code points of all texts, with sentinel padding around each, and their start offsets."""
    strings = texts.to_pylist()
    padding = "x" * n_sentinels
    symbols = _build_folding_table()[
        np.frombuffer(padding.join(["", *strings, ""]).encode("utf-32-le"), "<u4")
    ]
    padding_starts = lengths_to_offsets([len(text) + n_sentinels for text in strings])
    symbols[
        concat_ranges(padding_starts, np.full(len(padding_starts), n_sentinels))
    ] = _SENTINEL
    keep_mask = symbols != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    symbols = symbols[keep_mask]
    return symbols, np.flatnonzero(symbols == _SENTINEL)[::n_sentinels] + n_sentinels


@cache
def _build_folding_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [ord(c.lower()[0]) if category(c)[0] in "LMN" else _SPACE for c in characters],
        np.uint32,
    )
