"""Hamming-distance self-join of 64-bit fingerprints using binary tries.

Trie nodes are traversed in pairs, and a pair is pruned once the Hamming distance between its prefixes exceeds
the maximum. Nothing would be pruned near the root, so the bits are split into more blocks than the maximum
distance. By the pigeonhole principle, some blocks of a close pair then match exactly. One trie is built per
combination of such blocks, with those blocks as the leading bits, where no mismatch is allowed.

Subtries that fit in a task are joined locally. Oversized subtries are traversed in Spark until both nodes of a
pair fit. Each task returns a spanning forest of its edges, so a dense cluster never emits all of its pairs.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.arrays import rebatch_by_group
from blotter.llm.frames import Batches, map_batches, materialize, union_all

MAX_NODE_LEAVES = 8192

_TASK_KEY = ("trie", "depth", "owner", "share")
_BITS_PER_DESCENT = 4
_LEAVES_PER_SUBTRIE = 64
_PAIRS_PER_CHUNK = 2**18


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_leaves: int = MAX_NODE_LEAVES
) -> DataFrame:
    """Return edges (`a`, `b`) that form the same connected components as all pairs within `max_distance`.

    The `fingerprint` values must be distinct. Each task self-joins at most 3 * `max_leaves` fingerprints.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("The Hamming distance must be between 0 and 31.")
    n_blocks = _choose_block_count(fingerprints.count(), max_distance)
    depth = 64 // n_blocks * (n_blocks - max_distance)
    keys = _trie_keys(F.col("fingerprint"), n_blocks, n_blocks - max_distance)
    leaves = fingerprints.select("fingerprint", F.posexplode(keys).alias("trie", "key"))

    subtries = _with_trie_node(leaves, depth)
    hot_nodes = materialize(
        subtries.groupBy("trie", "node").count().filter(F.col("count") > max_leaves),
        "crowded-nodes",
    )
    split_tasks = []
    if not hot_nodes.isEmpty():
        hot_leaves = materialize(
            subtries.join(hot_nodes, ["trie", "node"], "semi").drop("node"),
            "crowded-leaves",
        )
        split_tasks = list(
            _descend_tries(hot_leaves, hot_nodes, depth, max_distance, max_leaves)
        )
        subtries = subtries.join(hot_nodes, ["trie", "node"], "anti")
    unsplit_tasks = subtries.withColumnRenamed("node", "owner").withColumns(
        {"depth": F.lit(depth), "share": F.lit(0)}
    )

    def join_partition(batches: Batches):
        for rows, offsets in rebatch_by_group(batches, _TASK_KEY):
            roots = np.arange(len(rows))
            for left, right in find_close_pairs(
                rows["key"].to_numpy().view(np.uint64), offsets, max_distance
            ):
                roots = _union_sets(roots, left, right)
            non_roots = np.flatnonzero(roots != np.arange(len(rows)))
            yield rows["fingerprint"].take(non_roots), rows["fingerprint"].take(
                roots[non_roots]
            )

    tasks = union_all([unsplit_tasks, *split_tasks]).repartition(*_TASK_KEY)
    return map_batches(
        tasks.sortWithinPartitions(*_TASK_KEY, "key"), join_partition, "a long, b long"
    )


def _choose_block_count(n_fingerprints: int, max_distance: int) -> int:
    """Choose the block count. More blocks mean more tries but smaller subtries; the matches are unaffected."""
    required_bits = math.log2(max(n_fingerprints / _LEAVES_PER_SUBTRIE, 1))
    candidates = range(max_distance + 2, max_distance + 5)
    return next(
        (n for n in candidates if 64 // n * (n - max_distance) >= required_bits),
        candidates[-1],
    )


def _trie_keys(fingerprint: Column, n_blocks: int, n_exact: int) -> Column:
    """Return one permutation of the fingerprint's blocks for each combination of `n_exact` leading blocks."""
    bounds = [64 * block // n_blocks for block in range(n_blocks + 1)]

    def append_block(key: Column, block: int) -> Column:
        width = bounds[block + 1] - bounds[block]
        bits = F.shiftrightunsigned(fingerprint, bounds[block]).bitwiseAND(2**width - 1)
        return F.shiftleft(key, width).bitwiseOR(bits)

    orders = [
        [*prefix, *sorted({*range(n_blocks)} - {*prefix})]
        for prefix in combinations(range(n_blocks), n_exact)
    ]
    return F.array(
        *[reduce(append_block, order, F.lit(0).cast("long")) for order in orders]
    )


def _with_trie_node(leaves: DataFrame, depth: int) -> DataFrame:
    return leaves.withColumn("node", F.shiftrightunsigned("key", 64 - depth))


def _descend_tries(
    leaves: DataFrame, roots: DataFrame, depth: int, max_distance: int, max_leaves: int
) -> Iterator[DataFrame]:
    """Split pairs of oversized nodes until both fit `max_leaves`, and yield their leaves with task keys."""
    frontier = roots.select(
        "trie", F.col("node").alias("a_parent"), F.col("node").alias("b_parent")
    )
    while not frontier.isEmpty():
        step = min(_BITS_PER_DESCENT, 64 - depth)
        depth += step
        node_leaves = _with_trie_node(leaves, depth)
        nodes = (
            node_leaves.groupBy("trie", "node")
            .count()
            .withColumn("parent", F.shiftrightunsigned("node", step))
        )
        for side in "ab":
            children = nodes.toDF("trie", side, f"{side}_size", f"{side}_parent")
            frontier = frontier.join(children, ["trie", f"{side}_parent"])
        within_distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
        pairs = materialize(
            frontier.filter("a_parent != b_parent OR a <= b").filter(within_distance),
            "node-pairs",
        )
        fits_task = F.greatest("a_size", "b_size") <= max_leaves
        assignments = _assign_tasks(pairs.filter(fits_task), max_leaves)
        yield node_leaves.join(assignments, ["trie", "node"]).drop("node").withColumn(
            "depth", F.lit(depth)
        )
        frontier = pairs.filter(~fits_task).select(
            "trie", F.col("a").alias("a_parent"), F.col("b").alias("b_parent")
        )


def _assign_tasks(pairs: DataFrame, max_leaves: int) -> DataFrame:
    """Assign nodes to tasks, keyed by each pair's larger node (`owner`) and a size-bounded bucket (`share`)."""
    a_is_owner = F.col("a_size") >= F.col("b_size")
    pairs_with_owner = pairs.withColumn(
        "owner", F.when(a_is_owner, F.col("a")).otherwise(F.col("b"))
    )
    running_size = F.sum(F.least("a_size", "b_size")).over(
        Window.partitionBy("trie", "owner").orderBy("a", "b")
    )
    bucketed_pairs = pairs_with_owner.withColumn(
        "share", F.floor(running_size / max_leaves)
    )
    return bucketed_pairs.select(
        "trie", "owner", "share", F.explode(F.array("a", "b")).alias("node")
    ).distinct()


def find_close_pairs(
    keys: np.ndarray, offsets: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in chunks, the indices of all key pairs in the same group that differ in at most `max_distance` bits.

    `offsets` gives the group boundaries. Keys must be distinct and sorted within each group.
    """
    first_leaf, suffix_bits, first_child = _build_tries(keys, offsets)
    prefix = keys[first_leaf]
    left_children = first_child[suffix_bits > 0]
    stack = [(left_children, left_children + 1)]
    while stack:
        a, b = stack.pop()
        remaining_bits = np.maximum(suffix_bits[a], suffix_bits[b])
        is_candidate = (
            np.bitwise_count((prefix[a] ^ prefix[b]) >> remaining_bits) <= max_distance
        )
        is_match = is_candidate & (remaining_bits == 0)
        needs_split = is_candidate & (remaining_bits > 0)
        yield first_leaf[a[is_match]], first_leaf[b[is_match]]
        a, b = a[needs_split], b[needs_split]
        split_a = suffix_bits[a] >= suffix_bits[b]
        child = first_child[np.where(split_a, a, b)]
        other = np.where(split_a, b, a)
        a = np.concatenate([child, child + 1])
        b = np.tile(other, 2)
        for start in range(0, len(a), _PAIRS_PER_CHUNK):
            stack.append(
                (
                    a[start : start + _PAIRS_PER_CHUNK],
                    b[start : start + _PAIRS_PER_CHUNK],
                )
            )


def _build_tries(
    keys: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build path-compressed binary tries. Return each node's first leaf, suffix length in bits and first child."""
    diff_mask = np.append(keys[1:] ^ keys[:-1], np.uint64(0))
    for shift in (1, 2, 4, 8, 16, 32):
        diff_mask |= diff_mask >> shift
    # A node splits between the two adjacent leaves that differ in the most significant bit.
    packed_splits = np.bitwise_count(diff_mask).astype(np.int64) << 32 | np.arange(
        len(keys)
    )

    first, last = offsets[:-1], offsets[1:] - 1
    levels, n_nodes = [], 0
    while len(first):
        is_internal = last > first
        height, split = np.divmod(
            np.maximum.reduceat(packed_splits, np.column_stack([first, last]).ravel())[
                ::2
            ],
            2**32,
        )
        n_nodes += len(first)
        levels.append(
            (
                first,
                (height * is_internal).astype(np.uint8),
                n_nodes + 2 * (np.cumsum(is_internal) - 1),
            )
        )
        first = np.column_stack([first, split + 1])[is_internal].ravel()
        last = np.column_stack([split, last])[is_internal].ravel()
    return tuple(map(np.concatenate, zip(*levels)))


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair (union-find). `roots` maps every element directly to its set's minimum."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
