"""Vote aggregation for classification trees: broadcast small forests, or shuffle rows to the subtrees of large ones."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from blotter.models.arrays import to_matrix, to_list_array
from blotter.models.classifier import score_batches
from blotter.models.encoding import NUMERIC_COL, INDICES_COL
from blotter.models.trees import layout
from blotter.models.trees.bins import FeatureBins
from blotter.models.trees.layout import TOP_TREE_ID, TREE_STRIDE, TreeRouter
from blotter.models.trees.pieces import to_node_chunks, count_nodes, opened
from blotter.models.trees.splitting import TreeParams
from blotter.operators.bounded import create_local_df
from blotter.session import ship_library
from blotter.sources.storage import stage

# Votes are fixed-point integers, so sums and ties don't depend on summation order.
_VOTE_SCALE = 2**44
# Target upper bound on rows * voters * classes in one block of scored rows.
_VOTES_PER_BLOCK = 2**23


class VotingModel(NamedTuple):
    """A voter: a model defined by its tree range, pruning parameters and class weights."""

    trees: range
    params: TreeParams
    class_weights: np.ndarray


class _Nodes:
    """An in-memory set of tree nodes with their class counts."""

    def __init__(
        self,
        bins: FeatureBins,
        trees: range,
        keys: np.ndarray,
        splits: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        self.trees = trees
        self.router = TreeRouter(bins, trees, keys, splits)
        self.counts = np.pad(counts, ((0, 1), (0, 0)))[self.router.source]
        self.rows = self.counts.sum(axis=1)

    @classmethod
    def broadcast(cls, bins: FeatureBins, trees: range, nodes: DataFrame) -> Broadcast:
        chunks = to_node_chunks(nodes).select("nodes").toArrow()["nodes"]
        return nodes.sparkSession.sparkContext.broadcast(
            cls(bins, trees, *_concat_nodes(chunks))
        )

    def down_to(self, subtree_key: int, subtree: pa.ChunkedArray) -> "_Nodes":
        """Return the subtree at `subtree_key` plus its path from the root, since a pruned model may stop in either."""
        router, (tree, node_id) = self.router, divmod(subtree_key, TREE_STRIDE)
        path_indices = np.searchsorted(
            router.keys,
            tree * TREE_STRIDE + (node_id >> np.arange(node_id.bit_length())),
        )
        path_indices = path_indices[~router.undecided[path_indices]]
        path_nodes = (
            router.keys[path_indices],
            router.splits[path_indices],
            self.counts[path_indices],
        )
        return _Nodes(
            router.bins, range(tree, tree + 1), *_concat_nodes(subtree, path_nodes)
        )

    def votes(self, voter: VotingModel, cells: np.ndarray) -> np.ndarray:
        """Sum the votes per row and class over the voter's trees in this node set."""
        can_descend = self.router.is_split & voter.params.may_split(
            self.router.keys, self.rows
        )
        votes = np.zeros((cells.shape[1], len(voter.class_weights)), np.int64)
        for tree in filter(voter.trees.__contains__, self.trees):
            votes += _to_fixed_point_votes(
                self.counts[self.router.route(tree, cells, can_descend)]
                * voter.class_weights
            )
        return votes

    def stops(self, voters: Sequence[VotingModel]) -> np.ndarray:
        """For each node of a single tree and each voter, return the index of the last unpruned node on its path."""
        keys = self.router.keys
        node_ids = self.router.keys % TREE_STRIDE
        can_descend = np.column_stack(
            [voter.params.may_split(keys, self.rows) for voter in voters]
        )
        parents = np.searchsorted(node_ids, node_ids // 2)
        stop_nodes = np.repeat(
            np.arange(len(keys), dtype=np.int32)[:, None], len(voters), axis=1
        )
        # If a node is too deep or too small to split, so are its descendants, so checking the parent is enough.
        for start, end in pairwise(
            np.searchsorted(node_ids, 2 ** np.arange(1, layout.MAX_DEPTH + 2))
        ):
            level_parents = parents[start:end]
            stop_nodes[start:end] = np.where(
                can_descend[level_parents],
                stop_nodes[start:end],
                stop_nodes[level_parents],
            )
        return stop_nodes


def _concat_nodes(
    chunks: pa.ChunkedArray, *decoded_nodes: tuple[np.ndarray, ...]
) -> list[np.ndarray]:
    """Concatenate the keys, splits and counts of `decoded_nodes` and the nodes serialized in `chunks`."""
    return list(map(np.concatenate, zip(*decoded_nodes, *map(opened, chunks))))


def _to_fixed_point_votes(weights: np.ndarray) -> np.ndarray:
    probabilities = weights / weights.sum(axis=-1, keepdims=True).clip(min=1e-300)
    return np.rint(probabilities * _VOTE_SCALE).astype(np.int64)


def with_votes(
    encoded_df: DataFrame,
    voters: Sequence[VotingModel],
    nodes: DataFrame,
    bins: FeatureBins,
    n_train_rows: int,
) -> DataFrame:
    """Return one row per input row and voter, with the voter's index as `candidate` and its class votes as `scores`.

    `nodes` may be chunked. Levels deeper than the voters' maximum depth are ignored.
    """
    trees = range(
        min(voter.trees.start for voter in voters),
        max(voter.trees.stop for voter in voters),
    )
    nodes = layout.nodes_of(nodes, trees, max(voter.params.depth for voter in voters))
    # Each voter traverses a broadcast forest separately, whereas a shuffled row is routed once for all voters.
    if count_nodes(nodes) * len(voters) <= layout.MAX_BROADCAST_NODES:
        forest = _Nodes.broadcast(bins, trees, nodes)
        return score_batches(
            encoded_df, [partial(_score_batch, forest, voter) for voter in voters]
        )

    ship_library(encoded_df.sparkSession)
    max_block_rows = max(
        1, _VOTES_PER_BLOCK // (len(voters) * len(voters[0].class_weights))
    )
    pack = partial(
        _pack_rows, bins, min(max_block_rows, layout.ROUTED_ROWS, layout.SUBTREE_ROWS)
    )
    blocks = encoded_df.mapInArrow(pack, "n_rows long, cells binary, content binary")
    blocks = stage(
        blocks.withColumn("block", F.monotonically_increasing_id()), "scored-rows"
    )
    n_scored_rows = blocks.agg(F.sum("n_rows")).first()[0] or 0
    partial_vote_dfs = [
        _compute_partial_votes(
            blocks.select("block", "cells"),
            voters,
            layout.nodes_of(nodes, tree_batch),
            bins,
            tree_batch,
            n_scored_rows,
            n_train_rows,
        )
        for tree_batch in layout.batch_trees_for_shuffle(trees, n_train_rows)
    ]
    n_partitions = layout.choose_num_tasks(
        encoded_df.sparkSession,
        n_scored_rows * sum(len(voter.trees) for voter in voters),
    )
    row_groups = (
        blocks.select("block", "content")
        .repartition(n_partitions, "block")
        .groupBy("block")
    )
    vote_groups = (
        reduce(DataFrame.union, partial_vote_dfs)
        .repartition(n_partitions, "voted_on")
        .groupBy("voted_on")
    )
    schema = StructType(
        [*encoded_df.schema, StructField("_votes", ArrayType(ArrayType(DoubleType())))]
    )
    votes_df = row_groups.cogroup(vote_groups).applyInArrow(
        lambda block, partial_votes: _aggregate_votes(
            voters, block, partial_votes
        ).cast(to_arrow_schema(schema)),
        schema,
    )
    return votes_df.select(
        "*", F.posexplode_outer("_votes").alias("candidate", "scores")
    ).drop("_votes")


def _score_batch(
    forest: Broadcast, voter: VotingModel, numbers: np.ndarray, slots: np.ndarray
) -> np.ndarray:
    return forest.value.votes(
        voter, forest.value.router.bins.cells_of(numbers, slots)
    ).astype(np.float64)


def _compute_partial_votes(
    blocks: DataFrame,
    voters: Sequence[VotingModel],
    nodes: DataFrame,
    bins: FeatureBins,
    trees: range,
    n_scored_rows: int,
    n_train_rows: int,
) -> DataFrame:
    """Return one partial vote per block and subtree reached. Only the trees' top levels (`crown`) are broadcast."""
    spark = blocks.sparkSession
    crown = _Nodes.broadcast(bins, trees, nodes.where(F.col("subtree") == TOP_TREE_ID))
    routed_df = blocks.mapInArrow(
        partial(_route_rows_to_subtrees, crown),
        "outlet long, voted_on long, rows binary",
    )

    # Rows may be skewed toward one subtree. Replicate such subtrees and salt the blocks across the replicas.
    skewed_subtrees = []
    if n_scored_rows > layout.SUBTREE_ROWS:
        sizes_df = blocks.mapInArrow(
            partial(_count_rows_by_subtree, crown), "outlet long, n_rows long"
        )
        skewed_df = (
            sizes_df.groupBy("outlet")
            .agg(F.sum("n_rows").alias("n"))
            .where(F.col("n") > layout.SUBTREE_ROWS)
        )
        skewed_subtrees = [
            (subtree_key, math.ceil(count / layout.SUBTREE_ROWS))
            for subtree_key, count in skewed_df.collect()
        ]
    replica_counts = F.broadcast(
        create_local_df(spark, skewed_subtrees, "crowded long, copies int")
    )
    salted_df = routed_df.join(
        replica_counts, F.expr("outlet = crowded"), "left"
    ).selectExpr(
        "outlet",
        "int(pmod(xxhash64(voted_on), coalesce(copies, 1))) AS share",
        "voted_on",
        "rows",
    )
    subtrees_df = to_node_chunks(nodes.where(F.col("subtree") != TOP_TREE_ID)).join(
        replica_counts, F.expr("subtree = crowded"), "left"
    )
    replicated_df = subtrees_df.selectExpr(
        "subtree", "nodes", "explode(sequence(0, coalesce(copies, 1) - 1)) AS copy"
    )

    n_partitions = layout.choose_num_tasks(
        spark, (n_scored_rows + n_train_rows) * len(trees)
    )
    row_groups = salted_df.repartition(n_partitions, "outlet", "share").groupBy(
        "outlet", "share"
    )
    node_groups = replicated_df.repartition(n_partitions, "subtree", "copy").groupBy(
        "subtree", "copy"
    )
    return row_groups.cogroup(node_groups).applyInArrow(
        lambda routed_rows, subtree: _score_subtree(
            voters, crown, routed_rows, subtree
        ),
        "voted_on long, tree long, ballot binary",
    )


def _pack_rows(
    bins: FeatureBins, block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in layout.rebatch(batches, block_rows):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_table(rows)
        cells = layout.pack_arrays(
            bins.cells_of(to_matrix(rows[NUMERIC_COL]), to_matrix(rows[INDICES_COL]))
        )
        yield pa.record_batch(
            {
                "n_rows": [len(rows)],
                "cells": [cells],
                "content": [sink.getvalue().to_pybytes()],
            }
        )


def _iter_rows_by_subtree(
    crown: _Nodes, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, np.ndarray, int, np.ndarray]]:
    """Yield (block ID, binned features, subtree key, row indices) for each subtree that a block's rows reach."""
    for batch in batches:
        for block_id, packed in zip(batch["block"], batch["cells"]):
            (cells,) = layout.unpack_arrays(packed.as_py())
            for subtree_key, row_indices in crown.router.groups(
                crown.trees, cells, ~crown.router.is_split
            ):
                yield block_id.as_py(), cells, subtree_key, row_indices


def _count_rows_by_subtree(
    crown: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sizes = Counter()
    for _, _, subtree_key, row_indices in _iter_rows_by_subtree(crown.value, batches):
        sizes[subtree_key] += len(row_indices)
    if sizes:
        yield pa.record_batch({"outlet": list(sizes), "n_rows": list(sizes.values())})


def _route_rows_to_subtrees(
    crown: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's rows grouped by subtree. Row indices are delta-encoded to take fewer bits."""
    for block_id, cells, subtree_key, row_indices in _iter_rows_by_subtree(
        crown.value, batches
    ):
        packed = layout.pack_arrays(
            np.diff(row_indices, prepend=0), cells.take(row_indices, axis=1)
        )
        yield pa.record_batch(
            {"outlet": [subtree_key], "voted_on": [block_id], "rows": [packed]}
        )


def _score_subtree(
    voters: Sequence[VotingModel],
    crown: Broadcast,
    routed_rows: pa.Table,
    subtree: pa.Table,
) -> pa.Table:
    """Return a partial vote per block: row index deltas, each row's leaf, and post-pruning class counts per leaf and voter."""
    if not routed_rows.num_rows:
        return pa.table({})
    nodes = crown.value.down_to(routed_rows["outlet"][0].as_py(), subtree["nodes"])
    if not (
        tree_voters := [voter for voter in voters if nodes.trees[0] in voter.trees]
    ):
        return pa.table({})
    deltas, cells = zip(
        *(layout.unpack_arrays(packed.as_py()) for packed in routed_rows["rows"])
    )
    leaves = nodes.router.route(nodes.trees[0], np.concatenate(cells, axis=1))
    stop_nodes = nodes.stops(tree_voters)
    partial_votes = []
    dense_leaf_ids = np.empty(len(stop_nodes), np.int64)
    for block_deltas, block_leaves in zip(
        deltas, np.split(leaves, np.cumsum(list(map(len, deltas))))
    ):
        sorted_leaves = np.sort(block_leaves)
        unique_leaves = sorted_leaves.compress(np.diff(sorted_leaves, prepend=-1) > 0)
        dense_leaf_ids[unique_leaves] = np.arange(len(unique_leaves))
        partial_votes.append(
            layout.pack_arrays(
                block_deltas,
                dense_leaf_ids.take(block_leaves),
                nodes.counts.take(stop_nodes[unique_leaves], axis=0).ravel(),
            )
        )
    return pa.table(
        {
            "voted_on": routed_rows["voted_on"],
            "tree": [nodes.trees[0]] * len(partial_votes),
            "ballot": partial_votes,
        }
    )


def _aggregate_votes(
    voters: Sequence[VotingModel], block: pa.Table, partial_votes: pa.Table
) -> pa.Table:
    """Sum a block's partial votes per row and voter, and append them to its rows as `_votes`."""
    rows = pa.ipc.open_stream(block["content"][0].as_py()).read_all()
    weights = np.array([voter.class_weights for voter in voters])
    payloads_by_voters = {}
    for tree, payload in zip(
        partial_votes["tree"].to_pylist(), partial_votes["ballot"]
    ):
        voter_indices = tuple(
            i for i, voter in enumerate(voters) if tree in voter.trees
        )
        payloads_by_voters.setdefault(voter_indices, []).append(payload)
    votes = np.zeros((len(rows), *weights.shape), np.int64)
    for voter_indices, payloads in payloads_by_voters.items():
        group_weights = weights[list(voter_indices)]
        sums = np.zeros((len(rows), *group_weights.shape), np.int64)
        for deltas, leaves, counts in (
            layout.unpack_arrays(payload.as_py()) for payload in payloads
        ):
            row_indices = deltas.cumsum()
            leaf_votes = _to_fixed_point_votes(
                counts.reshape(-1, *group_weights.shape) * group_weights
            )
            sums[row_indices] = sums.take(row_indices, axis=0) + leaf_votes.take(
                leaves, axis=0
            )
        votes[:, voter_indices] += sums
    return rows.append_column("_votes", to_list_array(votes.astype(np.float64)))
