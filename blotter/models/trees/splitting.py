"""Split selection for classification trees, based on class counts per histogram bin (`cell`)."""

import math
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from blotter.models.arrays import splitmix64, hash_to_uniform
from blotter.models.trees.bins import FeatureBins
from blotter.models.trees.layout import (
    MAX_DEPTH,
    LEAF,
    TREE_STRIDE,
    TreeRouter,
    ancestors,
    left_child,
)

# In a bootstrap sample of a large table, the number of times a row is drawn is Poisson distributed with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
_DRAW_COUNT_BITS = len(_POISSON_CDF).bit_length()
# Up to this many histogram slots per counted value, marking non-empty slots in a dense mask is faster than sorting.
_PLACES_PER_CELL = 48
# Minimum rows and remaining levels for a node to be worth a full histogram that its children can reuse.
_LARGE_NODE_ROWS = 1_000
_LARGE_NODE_LEVELS = 3
# Rows per batch when building histograms and growing small nodes, chosen so that a batch stays in the CPU cache.
_HISTOGRAM_CHUNK_SIZE = 2**12
_GROWN_AT_ONCE = 2**16
_MAX_FEATURES_RULES = {
    "sqrt": math.isqrt,
    "log2": lambda n_features: n_features.bit_length() - 1,
    "all": int,
}


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters for a single decision tree on all rows or, if `randomised`, a random forest.

    Randomised trees train on bootstrap samples and consider `max_features` features per split: an integer, or
    'sqrt', 'log2' or 'all' of the number of encoded features, rounded down.
    """

    trees: int = 1
    randomised: bool = False
    max_depth: int | None = None
    min_samples_split: int = 2
    min_samples_leaf: int = 1
    criterion: str = "gini"
    class_weight: str = "none"
    max_features: str | int = "sqrt"

    def __post_init__(self) -> None:
        if self.criterion not in ("gini", "entropy") or self.class_weight not in (
            "none",
            "balanced",
        ):
            raise ValueError(f"Unknown criterion or class weight in {self}.")
        if self.depth > MAX_DEPTH:
            raise ValueError(f"Trees have at most {MAX_DEPTH} levels.")
        if self.max_features not in _MAX_FEATURES_RULES and not isinstance(
            self.max_features, int
        ):
            raise ValueError(
                f"max_features must be a number or one of {', '.join(_MAX_FEATURES_RULES)}."
            )

    @property
    def depth(self) -> int:
        return MAX_DEPTH if self.max_depth is None else self.max_depth

    def features_per_split(self, n_features: int) -> int:
        rule = _MAX_FEATURES_RULES.get(self.max_features)
        return min(max(rule(n_features) if rule else self.max_features, 1), n_features)

    def may_split(self, keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return (keys % TREE_STRIDE < 2**self.depth) & (rows >= self.min_samples_split)


class Histogram(NamedTuple):
    """Sparse histogram of non-empty bins, sorted by node and bin. `counts` has shape (n_classes, n_entries)."""

    node: np.ndarray
    cell: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> "Histogram":
        """Build a single node's histogram from dense `counts` of shape (n_classes, n_cells)."""
        cell = np.flatnonzero(counts.any(axis=0))
        return cls(np.zeros(len(cell), np.int64), cell, counts.take(cell, axis=1))


class SplitDecisions(NamedTuple):
    """Per-node results: the split bin (or `LEAF`), impurity decrease, class counts and right child's row count."""

    node: np.ndarray
    cell: np.ndarray
    gain: np.ndarray
    counts: np.ndarray
    right_rows: np.ndarray


def _make_leaves(keys: np.ndarray, totals: np.ndarray) -> SplitDecisions:
    cells = np.full(len(keys), LEAF, np.int32)
    zeros = np.zeros(len(keys))
    return SplitDecisions(
        keys, cells, zeros, totals.T.astype(np.int64), zeros.astype(np.int64)
    )


def _concat_sorted_by_key(levels: list[SplitDecisions]) -> SplitDecisions:
    decisions = SplitDecisions(*map(np.concatenate, zip(*levels)))
    sort_idx = decisions.node.argsort(kind="stable")
    return SplitDecisions(*(field.take(sort_idx, axis=0) for field in decisions))


def _batch_nodes(rows_by_node: dict[int, np.ndarray]) -> list[dict[int, np.ndarray]]:
    """Group nodes and their row indices into batches of about _GROWN_AT_ONCE rows."""
    batches, row_offset = {}, 0
    for key, rows in rows_by_node.items():
        batches.setdefault(row_offset // _GROWN_AT_ONCE, {})[key] = rows
        row_offset += len(rows)
    return list(batches.values())


@dataclass(frozen=True)
class _HistogramBuilder:
    """Builds dense histograms for subsets of a sample's rows. `shape` is (n_classes, n_cells)."""

    shape: tuple[int, int]
    cells: np.ndarray
    labels: np.ndarray
    draws: np.ndarray

    @cached_property
    def _places(self) -> np.ndarray:
        index_dtype = np.min_scalar_type(math.prod(self.shape))
        return (
            self.cells
            + (self.labels.astype(np.intp) * self.shape[1]).astype(index_dtype)
        ).T.copy()

    def of(self, rows: np.ndarray) -> np.ndarray:
        histogram = np.zeros(self.shape)
        weights = self.draws.take(rows).astype(np.float64)
        for chunk in (
            slice(start, start + _HISTOGRAM_CHUNK_SIZE)
            for start in range(0, len(rows), _HISTOGRAM_CHUNK_SIZE)
        ):
            flat_idx = self._places.take(rows[chunk], axis=0).T.astype(
                np.intp, order="C"
            )
            np.add.at(
                histogram.ravel(),
                flat_idx.ravel(),
                weights[None, chunk].repeat(len(flat_idx), axis=0).ravel(),
            )
        return histogram


@dataclass(frozen=True)
class Splitter:
    """Finds the splits of one tree. Randomness is hash-based, so results don't depend on which task handles a node."""

    bins: FeatureBins
    params: TreeParams
    class_weights: np.ndarray
    salt: int

    @property
    def family(self) -> tuple:
        """Grouping key shared by trees that differ only in their depth and node size limits."""
        params = self.params
        return (
            self.salt,
            params.randomised,
            params.max_features,
            params.criterion,
            self.class_weights.tobytes(),
        )

    def draws(self, row_hashes: np.ndarray) -> np.ndarray:
        """Return each row's bootstrap weight: the number of times it occurs in this tree's sample."""
        if not self.params.randomised:
            return np.ones(len(row_hashes), np.int8)
        uniforms = hash_to_uniform(row_hashes, self.salt)
        weights = np.zeros(len(row_hashes), np.int8)
        for bound in _POISSON_CDF[_POISSON_CDF < uniforms.max(initial=0)]:
            weights += uniforms > bound
        return weights

    def count(
        self,
        nodes: np.ndarray,
        cells: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> Histogram:
        """Count weighted rows by node, bin and class. `cells` has one bin per row, or one per input column and row."""
        n_cells = self.bins.n_cells
        n_classes = len(self.class_weights)
        flat_idx = nodes * n_cells + cells
        n_slots = (nodes.max(initial=0) + 1) * n_cells
        if n_slots * n_classes <= 2 * flat_idx.size:
            flat_idx += labels * n_slots
            counts = np.zeros((n_classes, n_slots))
            float_weights = weights.astype(np.float64)
            for column_flat_idx in np.atleast_2d(flat_idx):
                np.add.at(counts.ravel(), column_flat_idx, float_weights)
            entries = np.flatnonzero(counts.any(axis=0))
            counts = counts.take(entries, axis=1)
        elif n_slots <= _PLACES_PER_CELL * flat_idx.size:
            is_filled = np.zeros(n_slots, bool)
            entry_by_slot = np.empty(n_slots, np.int32)
            is_filled[flat_idx] = True
            entries = np.flatnonzero(is_filled)
            entry_by_slot[entries] = np.arange(len(entries))
            count_idx = entry_by_slot.take(flat_idx) + labels * np.intp(len(entries))
            counts = np.bincount(
                count_idx.ravel(),
                np.broadcast_to(weights, count_idx.shape).ravel(),
                n_classes * len(entries),
            )
        else:
            # Small nodes fill few bins, so find them by sorting. The label and weight are packed into the low bits.
            low_bits = _DRAW_COUNT_BITS + n_classes.bit_length()
            packed = np.sort(
                flat_idx << low_bits | (labels << _DRAW_COUNT_BITS | weights), axis=None
            )
            flat_idx = packed >> low_bits
            is_first = np.ones(len(packed), bool)
            is_first[1:] = flat_idx[1:] != flat_idx[:-1]
            entries = flat_idx.compress(is_first)
            count_idx = (
                ((packed & (2**low_bits - 1)) >> _DRAW_COUNT_BITS) * len(entries)
                + is_first.cumsum()
                - 1
            )
            counts = np.bincount(
                count_idx, packed & (2**_DRAW_COUNT_BITS - 1), n_classes * len(entries)
            )
        node = entries // n_cells
        return Histogram(node, entries - node * n_cells, counts.reshape(n_classes, -1))

    def decide(self, keys: np.ndarray, histogram: Histogram) -> SplitDecisions:
        """Find the best split of each node. Ties between features are broken at random."""
        sums = np.array(
            [
                np.bincount(histogram.node, counts, len(keys))
                for counts in histogram.counts
            ]
        )
        return self._best_splits(
            keys, sums / self.bins.n_columns, histogram, *self._feature_order(keys)
        )[0]

    def decide_by_draw(self, key: int, counts: np.ndarray) -> SplitDecisions | None:
        """Find a node's best split from the (n_classes, n_cells) counts of its sampled input columns.

        Returns None if the node is splittable but all of its sampled features are constant.
        """
        keys = np.array([key])
        is_sampled = self.drawn_splits(key)
        totals = counts.compress(
            self.bins.column == self.bins.column[is_sampled][0], axis=1
        ).sum(axis=1, keepdims=True)
        decisions, _, has_candidates = self._best_splits(
            keys, totals, Histogram.of(counts * is_sampled), *self._feature_order(keys)
        )
        return (
            decisions
            if has_candidates[0] or not self._is_open(keys, totals)[0]
            else None
        )

    def _is_open(self, keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
        node_sizes = totals.sum(axis=0)
        is_divisible = (totals.max(axis=0) < node_sizes) & (
            node_sizes >= 2 * self.params.min_samples_leaf
        )
        return self.params.may_split(keys, node_sizes) & is_divisible

    def _best_splits(
        self,
        keys: np.ndarray,
        totals: np.ndarray,
        histogram: Histogram,
        order: np.ndarray,
        cutoff: np.ndarray,
    ) -> tuple[SplitDecisions, np.ndarray, np.ndarray]:
        """Find each node's best split among the features in `histogram`.

        A randomised tree considers the features whose priority in `order` is at most `cutoff`. If those are all
        constant, it falls back to the first non-constant feature.
        Returns the decisions, the right children's class counts, and a mask of the nodes that had candidate splits.
        """
        bins, (node, cell, counts), node_sizes = (
            self.bins,
            histogram,
            totals.sum(axis=0),
        )
        # Entries form one contiguous segment per (node, feature). `prefix_sums` counts the rows of all earlier entries.
        segment = node * bins.width + bins.slot[cell]
        entries = np.arange(len(cell))
        segment_start = np.maximum.accumulate(
            entries * (np.diff(segment, prepend=-1) != 0)
        )
        prefix_sums = np.zeros((len(counts), len(cell) + 1))
        np.cumsum(counts, axis=1, out=prefix_sums[:, 1:])

        is_numeric = bins.is_number[cell]
        separates_rows = np.where(
            is_numeric, entries > segment_start, counts.sum(axis=0) < node_sizes[node]
        )
        candidates = np.flatnonzero(separates_rows & self._is_open(keys, totals)[node])
        priority = order.ravel()[segment[candidates]]
        if self.params.randomised:
            first_varying = np.full(len(keys), np.iinfo(np.uint64).max, np.uint64)
            np.minimum.at(first_varying, node[candidates], priority)
            is_sampled = priority <= np.maximum(cutoff, first_varying)[node[candidates]]
            candidates = candidates[is_sampled]
            priority = priority[is_sampled]

        # `side_counts` describes the left child for numeric features and the right child for indicator features.
        node_idx = node[candidates]
        is_numeric = is_numeric[candidates]
        first = np.where(is_numeric, segment_start[candidates], candidates)
        end = candidates + ~is_numeric
        side_counts = prefix_sums.take(end, axis=1) - prefix_sums.take(first, axis=1)
        side_rows = side_counts.sum(axis=0)
        child_impurity = self._impurity(side_counts) + self._impurity(
            totals.take(node_idx, axis=1) - side_counts
        )
        meets_min_leaf = (
            np.minimum(side_rows, node_sizes[node_idx] - side_rows)
            >= self.params.min_samples_leaf
        )
        gain = np.where(
            meets_min_leaf,
            np.maximum(self._impurity(totals)[node_idx] - child_impurity, 0),
            -1,
        )

        best_gain = np.zeros(len(keys))
        np.maximum.at(best_gain, node_idx, gain)
        tied = np.flatnonzero(gain >= best_gain[node_idx] - 1e-9)
        tied = tied[np.lexsort((priority[tied], node_idx[tied]))]
        best = tied[np.flatnonzero(np.diff(node_idx[tied], prepend=-1))]

        split_cells = np.full(len(keys), LEAF, np.int32)
        right_counts = np.zeros(totals.shape)
        best_entry = candidates[best]
        split_nodes = node_idx[best]
        side_counts = side_counts.take(best, axis=1)
        midpoint = (cell[best_entry - 1] + cell[best_entry]) // 2 + 1
        split_cells[split_nodes] = np.where(
            is_numeric[best], midpoint, cell[best_entry]
        )
        right_counts[:, split_nodes] = np.where(
            is_numeric[best],
            totals.take(split_nodes, axis=1) - side_counts,
            side_counts,
        )
        decisions = SplitDecisions(
            keys,
            split_cells,
            best_gain,
            totals.T.astype(np.int64),
            right_counts.sum(axis=0).astype(np.int64),
        )
        return decisions, right_counts, np.bincount(node_idx, minlength=len(keys)) > 0

    def grow(
        self, root: int, cells: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> SplitDecisions:
        """Grow the subtree at `root` from all sampled rows that reach it."""
        return _concat_sorted_by_key(
            self._grow_below({root: np.arange(len(labels))}, cells, labels, weights)
        )

    def regrow(
        self,
        root: int,
        reference: SplitDecisions,
        cells: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> SplitDecisions:
        """Grow the subtree at `root` like `grow`, reusing splits from `reference` where possible.

        `reference` must be the same subtree in a tree of this `family` with an equal or smaller `min_samples_leaf`.
        A best split stays optimal among fewer candidates, so only nodes without a valid split to reuse are regrown.
        """
        node_ids = reference.node % TREE_STRIDE
        totals = reference.counts.T
        keys = node_ids + (root - node_ids[0])
        is_splittable = self._is_open(keys, totals)
        min_child_rows = np.minimum(
            reference.right_rows, totals.sum(axis=0) - reference.right_rows
        )
        is_reusable = (
            is_splittable
            & (reference.cell != LEAF)
            & (min_child_rows >= self.params.min_samples_leaf)
        )
        ancestor_idx = np.searchsorted(node_ids, node_ids // 2)
        is_reachable = is_reusable[ancestor_idx] | (keys == root)
        for _ in range(MAX_DEPTH.bit_length()):
            is_reachable, ancestor_idx = (
                is_reachable & is_reachable[ancestor_idx],
                ancestor_idx[ancestor_idx],
            )

        reused = SplitDecisions(
            *(
                field[is_reachable & is_reusable]
                for field in reference._replace(node=keys)
            )
        )
        is_leaf = is_reachable & ~is_splittable
        levels = [reused, _make_leaves(keys[is_leaf], totals.compress(is_leaf, axis=1))]
        if len(regrow_keys := keys[is_reachable & is_splittable & ~is_reusable]):
            tree = root // TREE_STRIDE
            on_path = np.isin(reused.node, ancestors(regrow_keys))
            router = TreeRouter(
                self.bins,
                [tree],
                np.r_[reused.node[on_path], regrow_keys],
                np.r_[reused.cell[on_path], [LEAF] * len(regrow_keys)],
            )
            terminal_idx = router.route(tree, cells, start=root)
            rows = np.flatnonzero(np.isin(router.keys, regrow_keys).take(terminal_idx))
            rows = rows.take(terminal_idx.take(rows).argsort(kind="stable"))
            row_groups = np.split(
                rows, np.flatnonzero(np.diff(terminal_idx.take(rows))) + 1
            )
            levels += self._grow_below(
                dict(zip(regrow_keys.tolist(), row_groups, strict=True)),
                cells,
                labels,
                weights,
            )
        return _concat_sorted_by_key(levels)

    def _grow_below(
        self, rows_by_node: dict[int, np.ndarray], *sample: np.ndarray
    ) -> list[SplitDecisions]:
        """Grow the subtrees at the given nodes. `rows_by_node` holds their row indices in `sample` and is mutated.

        Large nodes keep a histogram of all features and use histogram subtraction: only the smaller child is
        counted, and the larger child's histogram is the difference from the parent's.
        """
        bins = self.bins
        builder = _HistogramBuilder(
            (len(self.class_weights), self.bins.n_cells), *sample
        )
        min_rows = max(_LARGE_NODE_ROWS, math.prod(builder.shape) // bins.n_columns)

        def is_large(key: int, min_remaining_levels: int = 1) -> bool:
            return (
                len(rows_by_node[key]) >= min_rows
                and key % TREE_STRIDE << min_remaining_levels < 2 << self.params.depth
            )

        levels = []
        histograms = {
            key: builder.of(rows_by_node[key])
            for key in rows_by_node
            if is_large(key, _LARGE_NODE_LEVELS)
        }
        while histograms:
            levels.append(
                self._decide_in_full(
                    np.array(list(histograms)),
                    np.stack(list(histograms.values()), axis=1),
                )
            )
            for key, split in zip(list(histograms), levels[-1].cell.tolist()):
                rows = rows_by_node.pop(key)
                parent_histogram = histograms.pop(key)
                left = left_child(key)
                if split == LEAF:
                    continue
                column_cells = builder.cells[bins.column[split]].take(rows)
                goes_right = (
                    column_cells >= split
                    if bins.is_number[split]
                    else column_cells == split
                )
                rows_by_node[left], rows_by_node[left + 1] = rows.compress(
                    ~goes_right
                ), rows.compress(goes_right)
                smaller, larger = sorted(
                    (left, left + 1), key=lambda child: len(rows_by_node[child])
                )
                if is_large(larger):
                    histograms[larger] = parent_histogram - (
                        smaller_histogram := builder.of(rows_by_node[smaller])
                    )
                    if is_large(smaller):
                        histograms[smaller] = smaller_histogram
        return levels + [
            level
            for batch in _batch_nodes(rows_by_node)
            for level in self._grow_small(batch, *sample)
        ]

    def _decide_in_full(self, keys: np.ndarray, counts: np.ndarray) -> SplitDecisions:
        """Find the best splits from dense (n_classes, n_nodes, n_cells) counts, evaluating only candidate bins."""
        bins, (order, cutoff) = self.bins, self._feature_order(keys)
        totals = counts.sum(axis=2) / bins.n_columns
        bin_sizes = counts.sum(axis=0)[:, :-1]
        priority = order.take(bins.slot[:-1], axis=1)
        varies = (bin_sizes > 0) & (bin_sizes < totals.sum(axis=0)[:, None])
        first_varying = np.where(varies, priority, np.iinfo(np.uint64).max).min(axis=1)
        node, cell = np.nonzero(
            varies & (priority <= np.maximum(cutoff, first_varying)[:, None])
        )
        histogram = Histogram(
            node,
            cell,
            counts.reshape(len(counts), -1).take(node * bins.n_cells + cell, axis=1),
        )
        return self._best_splits(keys, totals, histogram, order, cutoff)[0]

    def _grow_small(
        self,
        rows_by_node: dict[int, np.ndarray],
        cells: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> list[SplitDecisions]:
        """Grow the subtrees at many small nodes together, one level at a time.

        A split determines its children's class counts, so leaves are identified without scanning their rows. Those
        rows are assigned to a sentinel node after the level's last splittable node until there are enough to filter out.
        """
        keys = np.array(list(rows_by_node))
        sizes = np.array(list(map(len, rows_by_node.values())))
        rows, shape = np.concatenate(list(rows_by_node.values())), (
            len(self.class_weights),
            len(keys),
        )
        flat_idx = labels.take(rows) * np.intp(len(keys)) + np.arange(len(keys)).repeat(
            sizes
        )
        totals = np.bincount(flat_idx, weights.take(rows), math.prod(shape)).reshape(
            shape
        )
        is_splittable = self._is_open(keys, totals)
        levels = [
            _make_leaves(keys[~is_splittable], totals.compress(~is_splittable, axis=1))
        ]
        keys, totals, rows = (
            keys[is_splittable],
            totals.compress(is_splittable, axis=1),
            rows.compress(is_splittable.repeat(sizes)),
        )
        nodes, retained_weight = (
            np.arange(len(keys)).repeat(sizes[is_splittable]),
            totals.sum(),
        )
        cells, labels, weights = (
            array.take(rows, axis=-1) for array in (cells, labels, weights)
        )
        while len(keys):
            decisions, right_counts = self._split_level(
                keys, totals, nodes, cells, labels, weights
            )
            keys = (left_child(keys)[:, None] + (0, 1)).ravel()
            totals = np.stack([totals - right_counts, right_counts], axis=2).reshape(
                len(totals), -1
            )
            exists = (decisions.cell != LEAF).repeat(2)
            is_splittable = exists & self._is_open(keys, totals)
            levels += [
                decisions,
                _make_leaves(
                    keys[exists & ~is_splittable],
                    totals.compress(exists & ~is_splittable, axis=1),
                ),
            ]
            keys = keys[is_splittable]
            totals = totals.compress(is_splittable, axis=1)
            if not len(keys):
                break
            next_node_idx = np.append(
                np.where(is_splittable, is_splittable.cumsum() - 1, len(keys)),
                [len(keys)] * 2,
            )
            nodes = next_node_idx.take(self._children(decisions.cell, nodes, cells))
            if totals.sum() < 0.8 * retained_weight:
                active_rows, retained_weight = (
                    np.flatnonzero(nodes < len(keys)),
                    totals.sum(),
                )
                nodes, cells, labels, weights = (
                    array.take(active_rows, axis=-1)
                    for array in (nodes, cells, labels, weights)
                )
        return levels

    def _children(
        self, splits: np.ndarray, nodes: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        """Return each row's child index: 2 * node, plus 1 if it goes right. The side is arbitrary for unsplit nodes."""
        splits = np.append(splits, LEAF)
        indices = (self.bins.column[splits] * len(nodes)).take(nodes)
        indices += np.arange(len(nodes))
        bin_offset = cells.take(indices)
        bin_offset -= splits.astype(cells.dtype).take(nodes)
        np.add(nodes, nodes, out=indices)
        indices += bin_offset <= (self.bins.last[splits] - splits).astype(
            cells.dtype
        ).take(nodes)
        return indices

    def _split_level(
        self,
        keys: np.ndarray,
        totals: np.ndarray,
        nodes: np.ndarray,
        *sample: np.ndarray,
    ) -> tuple[SplitDecisions, np.ndarray]:
        """Return the decisions and right children's class counts for one level of splittable nodes.

        A randomised tree counts all features only for nodes whose sampled features are all constant.
        """
        order, cutoff = self._feature_order(keys)

        def split_on_all_features(
            node_idx: np.ndarray,
        ) -> tuple[SplitDecisions, np.ndarray]:
            subset_idx = np.full(len(keys) + 1, -1)
            subset_idx[node_idx] = np.arange(len(node_idx))
            rows = np.flatnonzero((subset_idx >= 0).take(nodes))
            histogram = self.count(
                subset_idx.take(nodes.take(rows)),
                *(array.take(rows, axis=-1) for array in sample),
            )
            return self._best_splits(
                keys[node_idx],
                totals.take(node_idx, axis=1),
                histogram,
                order[node_idx],
                cutoff[node_idx],
            )[:2]

        if not self.params.randomised:
            return split_on_all_features(np.arange(len(keys)))
        rows, cells = self._drawn_cells(
            np.pad(order <= cutoff[:, None], ((0, 1), (0, 0))), nodes, sample[0]
        )
        histogram = self.count(
            nodes.take(rows), cells, *(array.take(rows) for array in sample[1:])
        )
        decisions, right_counts, has_candidates = self._best_splits(
            keys, totals, histogram, order, cutoff
        )
        if len(retry_idx := np.flatnonzero(~has_candidates)):
            retry_decisions, right_counts[:, retry_idx] = split_on_all_features(
                retry_idx
            )
            for field, retry_values in zip(decisions, retry_decisions):
                field[retry_idx] = retry_values
        return decisions, right_counts

    def _drawn_cells(
        self, is_sampled: np.ndarray, nodes: np.ndarray, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and bin indices of all values whose feature is sampled at the row's node.

        `is_sampled` is a mask of shape (n_nodes, n_features).
        """
        n_numeric = len(self.bins.cuts)
        flags = [
            byte.take(nodes)
            for byte in np.packbits(
                is_sampled[:, :n_numeric], axis=1, bitorder="little"
            ).T
        ]
        rows = [
            np.flatnonzero(flags[slot // 8] & (1 << slot % 8) != 0)
            for slot in range(n_numeric)
        ]
        mask_offsets = nodes * self.bins.width
        mask_offsets += n_numeric - self.bins.starts[-1]
        rows += [
            np.flatnonzero(is_sampled.ravel().take(mask_offsets + categorical_cells))
            for categorical_cells in cells[n_numeric:]
        ]
        return np.concatenate(rows), np.concatenate(
            [
                column_cells.take(column_rows)
                for column_cells, column_rows in zip(cells, rows)
            ]
        )

    def drawn_splits(self, key: int) -> np.ndarray:
        """Return a mask of the bins whose feature is sampled at node `key`."""
        (order,), (cutoff,) = self._feature_order(np.array([key]))
        return np.append(order <= cutoff, False)[self.bins.slot]

    def _feature_order(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's random feature priorities and the inclusive cutoff that selects its sampled features."""
        n_features = self.bins.width
        order = splitmix64(
            splitmix64(keys % TREE_STRIDE, self.salt)[:, None], np.arange(n_features)
        )
        if not self.params.randomised:
            return order, order.max(axis=1)
        cutoff_rank = self.params.features_per_split(n_features) - 1
        return order, np.partition(order, cutoff_rank)[:, cutoff_rank]

    def _impurity(self, counts: np.ndarray) -> np.ndarray:
        """Return the Gini impurity or entropy, scaled by total weight, for each column of class counts."""
        weights = counts * self.class_weights[:, None]
        total = weights.sum(axis=0)
        if self.params.criterion == "gini":
            return total - (weights * weights).sum(axis=0) / total
        return total * np.log2(total) - (
            weights * np.log2(np.maximum(weights, 1e-300))
        ).sum(axis=0)
