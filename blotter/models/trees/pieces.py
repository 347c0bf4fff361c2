"""Storage of tree nodes as compressed subtree chunks, which is much faster and smaller than one row per node.

A chunk holds consecutive nodes of one tree, sorted by key. Its `node` column is the first key, so tree and depth
filters written for a node table also retain every chunk that contains a matching node. Prediction reads only the
`nodes` column.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.models.arrays import to_matrix, to_list_array
from blotter.models.trees import layout
from blotter.models.trees.layout import NODE_SCHEMA, TREE_STRIDE
from blotter.models.trees.splitting import SplitDecisions
from blotter.session import ship_library

NODE_CHUNK_SCHEMA = (
    "subtree long, node long, n_nodes long, nodes binary, details binary"
)
NODES_PER_PIECE = 2**14


def build_node_table(subtree: int, decisions: SplitDecisions) -> pa.Table:
    columns = decisions._asdict() | {"counts": to_list_array(decisions.counts)}
    return pa.table({"subtree": np.full(len(decisions.node), subtree), **columns})


def pack(nodes: pa.Table) -> pa.Table:
    """Pack a non-empty node table into compressed chunks."""
    nodes = nodes.take(
        np.lexsort((nodes["node"].to_numpy(), nodes["subtree"].to_numpy()))
    )
    subtrees, keys, splits, gains, right_rows = (
        nodes[name].to_numpy()
        for name in ("subtree", "node", "cell", "gain", "right_rows")
    )
    counts = to_matrix(nodes["counts"]).T.copy()
    chunks = []
    boundaries = (
        np.flatnonzero((np.diff(subtrees) != 0) | (np.diff(keys // TREE_STRIDE) != 0))
        + 1
    )
    for first, end in pairwise([0, *boundaries, len(keys)]):
        for start in range(first, end, NODES_PER_PIECE):
            chunk_keys = keys[span := slice(start, min(start + NODES_PER_PIECE, end))]
            chunks.append(
                {
                    "subtree": subtrees[start],
                    "node": chunk_keys[0],
                    "n_nodes": len(chunk_keys),
                    "nodes": layout.pack_arrays(
                        chunk_keys[:1],
                        np.diff(chunk_keys, prepend=chunk_keys[0]),
                        splits[span],
                        counts[:, span],
                    ),
                    "details": layout.pack_arrays(
                        np.abs(gains[span]).view(np.int64), right_rows[span]
                    ),
                }
            )
    return pa.Table.from_pylist(chunks)


def opened(nodes: pa.BinaryScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a chunk's `nodes` value into keys, splits and class counts."""
    first_key, key_deltas, splits, counts = layout.unpack_arrays(nodes.as_py())
    return first_key + key_deltas.cumsum(), splits, counts.T


def to_node_chunks(nodes: DataFrame) -> DataFrame:
    """Convert node rows to chunks. Input that is already chunked is returned unchanged."""
    ship_library(nodes.sparkSession)
    return (
        nodes
        if "n_nodes" in nodes.columns
        else nodes.mapInArrow(_pack_batches, NODE_CHUNK_SCHEMA)
    )


def count_nodes(nodes: DataFrame) -> int:
    """Count the nodes in a DataFrame of either node rows or chunks."""
    return (
        nodes.groupBy().sum("n_nodes").first()[0]
        if "n_nodes" in nodes.columns
        else nodes.count()
    )


def to_node_rows(pieces: DataFrame) -> DataFrame:
    """Unpack chunks into one row per node."""
    return pieces.mapInArrow(_unpack_batches, NODE_SCHEMA)


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for nodes in layout.rebatch(batches, NODES_PER_PIECE):
        yield from pack(nodes).to_batches()


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for subtree, nodes, details in zip(
            batch["subtree"].to_pylist(), batch["nodes"], batch["details"]
        ):
            (keys, splits, counts), (gains, right_rows) = opened(
                nodes
            ), layout.unpack_arrays(details.as_py())
            decisions = SplitDecisions(
                keys, splits, gains.view(np.float64), counts, right_rows
            )
            yield from build_node_table(subtree, decisions).to_batches()
