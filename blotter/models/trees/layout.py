"""Node numbering, storage and task partitioning for classification trees.

A node key holds the tree index in its upper 32 bits and the node ID in its lower 32 bits. The root has ID 1, and
the children of node i are 2i and 2i + 1. The top tree consists of the root and every node with more than
`max_subtree_rows` rows. Each child outside the top tree is the root of a subtree whose rows and nodes fit in one task.
"""

import math
import pickle
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.models.trees.bins import FeatureBins

MAX_DEPTH = 30
TREE_STRIDE = 2**32
SUBTREE_ROWS = 500_000
MAX_BROADCAST_NODES = 2_000_000
ROWS_PER_TASK = 4_000_000
# Rows are routed in blocks. Rows of a block that reach the same subtree are shuffled as a single value.
ROUTED_ROWS = 250_000
# Limit on rows times trees in one shuffle (about 2 GB).
MAX_SHUFFLED_ROWS = 250_000_000
# Below this size, growing a subtree is faster than the extra pass needed to split it.
SMALLEST_SUBTREE_ROWS = 50_000
# Number of levels that rows descend between checks for rows that have finished routing.
_LEVELS_PER_STEP = 2
# Per-task cache size for the bitmaps that record which rows go right at each split.
_BITMAP_BYTES = 2**26

# `subtree` is the key of the subtree's root, or TOP_TREE_ID. `cell` is the split's bin index, or LEAF.
NODE_SCHEMA = "subtree long, node long, cell int, gain double, counts array<long>, right_rows long"
TOP_TREE_ID = -1
LEAF = -1

Trees = TypeVar("Trees", range, list[int])


def roots(trees: Sequence[int]) -> np.ndarray:
    return np.array(trees) * TREE_STRIDE + 1


def left_child(keys: np.ndarray) -> np.ndarray:
    return keys + keys % TREE_STRIDE


def nodes_of(nodes: DataFrame, trees: range, depth: int = MAX_DEPTH) -> DataFrame:
    """Return the nodes of `trees` that are at most `depth` levels below their roots."""
    in_trees = F.col("node").between(
        trees.start * TREE_STRIDE, trees.stop * TREE_STRIDE
    )
    return nodes.filter(in_trees & (F.col("node") % TREE_STRIDE < 2 ** (depth + 1)))


def ancestors(keys: np.ndarray) -> np.ndarray:
    """Return the distinct keys of all ancestors of the given nodes."""
    node_ids = keys[:, None] % TREE_STRIDE
    ancestor_ids = node_ids >> np.arange(1, MAX_DEPTH + 1)
    return np.unique((keys[:, None] - node_ids + ancestor_ids)[ancestor_ids > 0])


def batch_trees_for_broadcast(trees: Trees, n_rows: int) -> list[Trees]:
    """Split `trees` into batches whose top trees fit in one broadcast.

    Each level of a top tree has at most n_rows / SUBTREE_ROWS nodes.
    """
    return _chunk_trees(
        trees, MAX_BROADCAST_NODES // (1 + MAX_DEPTH * (n_rows // SUBTREE_ROWS))
    )


def batch_trees_for_shuffle(trees: Trees, n_rows: int) -> list[Trees]:
    """Split `trees` into batches whose rows fit in one shuffle and whose top trees fit in one broadcast.

    A tree that exceeds these limits by itself gets its own batch.
    """
    return [
        batch
        for broadcast_batch in batch_trees_for_broadcast(trees, n_rows)
        for batch in _chunk_trees(broadcast_batch, MAX_SHUFFLED_ROWS // max(n_rows, 1))
    ]


def _chunk_trees(trees: Trees, size: int) -> list[Trees]:
    return [
        trees[start : start + max(size, 1)]
        for start in range(0, len(trees), max(size, 1))
    ]


def max_subtree_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the row limit per subtree, aiming for at least one subtree per core.

    `n_rows` is the total across all trees.
    """
    return min(
        SUBTREE_ROWS,
        max(SMALLEST_SUBTREE_ROWS, n_rows // spark.sparkContext.defaultParallelism),
    )


def choose_num_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return the number of partitions for subtree work.

    Adaptive query execution would coalesce the partitions by size in bytes, but the work is CPU-bound.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))


def rebatch(batches: Iterator[pa.RecordBatch], block_rows: int) -> Iterator[pa.Table]:
    """Regroup `batches` into tables of `block_rows` rows. The last table may be smaller."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        while sum(map(len, buffered)) >= block_rows:
            table = pa.Table.from_batches(buffered)
            yield table.slice(0, block_rows)
            buffered = table.slice(block_rows).to_batches()
    if sum(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize non-empty integer arrays into one compressed value, which is far smaller to shuffle than rows."""
    parts = []
    for values in arrays:
        minimum = values.min(axis=-1, keepdims=True)
        offsets = values - minimum
        parts.append(
            (minimum, offsets.astype(np.min_scalar_type(offsets.max()), order="C"))
        )
    payload = pickle.dumps(parts, pickle.HIGHEST_PROTOCOL)
    return len(payload).to_bytes(8) + pa.compress(payload, "zstd", asbytes=True)


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    parts = pickle.loads(pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd"))
    return [minimum + offsets.astype(minimum.dtype) for minimum, offsets in parts]


class TreeRouter:
    """Routes rows through the upper levels of a set of trees, defined by their node `keys` and `splits`.

    Missing roots and children are added as `undecided` leaves. `source` holds each node's index in the input
    arrays, or -1 for added nodes.
    """

    def __init__(
        self,
        bins: FeatureBins,
        trees: Sequence[int],
        keys: np.ndarray,
        splits: np.ndarray,
    ) -> None:
        children = left_child(keys[splits != LEAF])
        self.bins = bins
        self.keys, first_idx = np.unique(
            np.r_[keys, roots(trees), children, children + 1], return_index=True
        )
        self.source = np.where(first_idx < len(keys), first_idx, -1).astype(np.int32)
        self.undecided = self.source < 0
        self.splits = np.append(splits, LEAF)[self.source]
        self.is_split = self.splits != LEAF
        self._left = np.searchsorted(self.keys, left_child(self.keys))

    def groups(
        self, trees: Sequence[int], cells: np.ndarray, is_target: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the key and row indices of each non-empty leaf selected by `is_target`.

        Intended for top trees, which have few nodes and many rows.
        """

        @lru_cache(_BITMAP_BYTES * 8 // max(cells.shape[1], 1))
        def compute_right_bitmap(split: int) -> np.ndarray:
            column_cells = cells[self.bins.column[split]]
            return np.packbits(
                (column_cells >= split) & (column_cells <= int(self.bins.last[split]))
            )

        all_rows_bitmap = np.packbits(np.ones(cells.shape[1], bool))
        stack = [
            (node_idx, all_rows_bitmap)
            for node_idx in np.searchsorted(self.keys, roots(trees))
        ]
        while stack:
            node_idx, bitmap = stack.pop()
            if self.is_split[node_idx]:
                right_bitmap = bitmap & compute_right_bitmap(int(self.splits[node_idx]))
                stack += [
                    (self._left[node_idx], bitmap ^ right_bitmap),
                    (self._left[node_idx] + 1, right_bitmap),
                ]
            elif is_target[node_idx] and len(
                rows := np.flatnonzero(np.unpackbits(bitmap).view(bool))
            ):
                yield int(self.keys[node_idx]), rows

    def route(
        self,
        tree: int,
        cells: np.ndarray,
        can_descend: np.ndarray | None = None,
        start: int = 0,
    ) -> np.ndarray:
        """Return the index in `keys` of each row's terminal node: a leaf, or a split where `can_descend` is false.

        Routing begins at the root, or at the node with key `start` if given.
        """
        can_descend = self.is_split if can_descend is None else can_descend
        first, end = np.searchsorted(self.keys, roots([tree, tree + 1]))
        n_rows = cells.shape[1]
        can_descend = can_descend[first:end]
        splits = self.splits[first:end]
        # Terminal nodes are their own left child, so finished rows stay in place until there are enough to filter out.
        left = np.where(
            can_descend, self._left[first:end] - first, np.arange(end - first)
        )
        lower_bound = np.where(can_descend, splits, self.bins.n_cells).astype(
            cells.dtype
        )
        span = np.where(can_descend, self.bins.last[splits] - splits, 0).astype(
            cells.dtype
        )
        column_start = self.bins.column[splits] * n_rows
        terminal_idx = np.zeros(n_rows, np.intp)
        rows = np.arange(n_rows)
        node_idx = np.full(n_rows, np.searchsorted(self.keys[first:end], start))
        while len(rows):
            for _ in range(_LEVELS_PER_STEP):
                bin_offset = cells.take(
                    column_start.take(node_idx) + rows
                ) - lower_bound.take(node_idx)
                node_idx = left.take(node_idx) + (bin_offset <= span.take(node_idx))
            if np.count_nonzero(is_active := can_descend.take(node_idx)) < 0.8 * len(
                rows
            ):
                terminal_idx[rows] = node_idx
                rows = rows.compress(is_active)
                node_idx = node_idx.compress(is_active)
        return terminal_idx + first
