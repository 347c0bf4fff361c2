"""Distributed training of classification trees on Spark.

The upper levels of each tree (the top tree) are grown level by level from aggregated class counts. Rows are then
shuffled by subtree root, and each size-bounded group grows one subtree. Rows are binned once and stay in blocks.
Trees that differ only in their depth and node size limits share most of their large nodes. These equivalent nodes
are deduplicated, so they are aggregated, shuffled and grown only once.
"""

import pickle
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from blotter.models.arrays import to_matrix
from blotter.models.blocks import keep_freed_memory
from blotter.models.encoding import NUMERIC_COL, INDICES_COL
from blotter.models.trees import layout
from blotter.models.trees.bins import FeatureBins
from blotter.models.trees.layout import (
    TOP_TREE_ID,
    LEAF,
    NODE_SCHEMA,
    TREE_STRIDE,
    TreeRouter,
)
from blotter.models.trees.pieces import NODE_CHUNK_SCHEMA, build_node_table, pack
from blotter.models.trees.splitting import Histogram, Splitter
from blotter.operators.bounded import SizeLimitError
from blotter.sources.storage import stage

# Batching keeps top trees far below this limit unless a single tree has on the order of a trillion rows.
MAX_TOP_TREE_NODES = 8_000_000
# Bootstrap weights are computed in chunks of this many rows so that they stay in the CPU cache.
_DRAWS_PER_CHUNK = 2**14

Splitters = Mapping[int, Splitter]
EquivalentNodes = Mapping[int, list[int]]


def build_binned_blocks(rows: DataFrame, bins: FeatureBins) -> DataFrame:
    """Bin encoded rows and serialize them as blocks of bin indices, labels and row hashes.

    `rows` must have a `label` column and a `ticket` (row hash) column.
    """
    return rows.mapInArrow(partial(_bin_rows, bins, layout.ROUTED_ROWS), "block binary")


def grow_trees(
    rows: DataFrame, n_rows: int, trees: range, splitters: Sequence[Splitter]
) -> list[DataFrame]:
    """Grow `trees` on the output of `build_binned_blocks` and stage their nodes as tables of node chunks.

    All top trees share the same passes over the data. Only the subtrees, which need a shuffle, are grown in batches.
    """
    spark = rows.sparkSession
    tree_splitters = {tree: splitters[tree] for tree in trees}
    top_nodes = _grow_top_trees(
        rows,
        tree_splitters,
        layout.max_subtree_rows(
            spark, n_rows * len(layout.batch_trees_for_shuffle(trees, n_rows)[0])
        ),
    )
    router = _build_router(tree_splitters, top_nodes)
    staged_dfs = []
    subtree_roots, equivalent_nodes = _group_equivalent_nodes(
        tree_splitters, top_nodes, router.keys[router.undecided]
    )
    tree_batches = layout.batch_trees_for_shuffle(
        np.unique(subtree_roots // TREE_STRIDE).tolist() or trees[:1], n_rows
    )
    for tree_batch, top_trees_to_stage in zip(
        tree_batches, np.array_split(trees, len(tree_batches))
    ):
        batch_roots = subtree_roots[np.isin(subtree_roots // TREE_STRIDE, tree_batch)]
        router = _build_router(
            {tree: tree_splitters[tree] for tree in tree_batch},
            _filter_by_trees(top_nodes, tree_batch),
        )
        top_tree_broadcast = spark.sparkContext.broadcast((router, batch_roots))
        subtrees_df = (
            rows.mapInArrow(
                partial(_route_rows_to_subtrees, tree_splitters, top_tree_broadcast),
                "subtree long, sample binary",
            )
            .repartition(
                layout.choose_num_tasks(spark, n_rows * len(tree_batch)), "subtree"
            )
            .groupBy("subtree")
            .applyInArrow(
                lambda group: _grow_subtree(tree_splitters, equivalent_nodes, group),
                NODE_CHUNK_SCHEMA,
            )
        )
        top_trees_df = spark.createDataFrame(
            pack(_filter_by_trees(top_nodes, top_trees_to_stage)), subtrees_df.schema
        ).coalesce(1)
        staged_dfs.append(stage(subtrees_df.union(top_trees_df), "tree-nodes"))
        top_tree_broadcast.destroy()
    return staged_dfs


def _filter_by_trees(nodes: pa.Table, trees: Sequence[int]) -> pa.Table:
    return nodes.filter(
        np.isin(nodes["node"].to_numpy() // TREE_STRIDE, trees)
    ).combine_chunks()


def _group_equivalent_nodes(
    splitters: Splitters, ancestor_nodes: pa.Table, keys: np.ndarray
) -> tuple[np.ndarray, EquivalentNodes]:
    """Group nodes that have the same tree family and ancestor splits, and therefore the same rows.

    Each group is sorted by ascending `min_samples_leaf`, and its first node is the representative.
    Returns the representatives' keys and a mapping from each representative to the rest of its group.
    """
    split_by_key = dict(
        zip(
            ancestor_nodes["node"].to_numpy().tolist(),
            ancestor_nodes["cell"].to_numpy().tolist(),
        )
    )
    groups = {}
    families = {tree: splitter.family for tree, splitter in splitters.items()}
    for key in sorted(
        keys.tolist(),
        key=lambda key: splitters[key // TREE_STRIDE].params.min_samples_leaf,
    ):
        tree, node_id = divmod(key, TREE_STRIDE)
        path_splits = (
            split_by_key[key - node_id + (node_id >> levels_up)]
            for levels_up in range(1, node_id.bit_length())
        )
        groups.setdefault((families[tree], node_id, *path_splits), []).append(key)
    representatives = np.array([group[0] for group in groups.values()], np.int64)
    return representatives, {
        first: others for first, *others in groups.values() if others
    }


def _build_router(splitters: Splitters, nodes: pa.Table) -> TreeRouter:
    bins = next(iter(splitters.values())).bins
    return TreeRouter(
        bins, list(splitters), nodes["node"].to_numpy(), nodes["cell"].to_numpy()
    )


def _grow_top_trees(
    rows: DataFrame, splitters: Splitters, subtree_rows: int
) -> pa.Table:
    """Grow the top trees level by level and return their nodes.

    A node's histogram covers only the input columns of its sampled features. If that is not enough to decide the
    node, it is retried with all columns in the next pass.
    """
    spark = rows.sparkSession
    frontier = layout.roots(list(splitters))
    levels = []
    retry_keys = frontier[:0]
    ancestor_nodes = pa.table({"node": frontier[:0], "cell": frontier[:0]})
    while len(frontier):
        representatives, equivalent_nodes = _group_equivalent_nodes(
            splitters, ancestor_nodes, frontier
        )
        top_tree_broadcast = spark.sparkContext.broadcast(
            (
                router := _build_router(splitters, ancestor_nodes),
                representatives,
                set(retry_keys),
            )
        )
        compute_histograms = partial(
            _compute_node_histograms, splitters, top_tree_broadcast
        )
        decisions_df = (
            rows.mapInArrow(
                compute_histograms, "node long, whole boolean, counts binary"
            )
            .repartition(
                layout.choose_num_tasks(spark, len(frontier) * router.bins.n_cells),
                "node",
            )
            .groupBy("node")
            .applyInArrow(
                lambda parts: _choose_node_split(splitters, equivalent_nodes, parts),
                NODE_SCHEMA,
            )
        )
        levels.append(decisions_df.toArrow())
        top_tree_broadcast.destroy()
        # A root that is still undecided after a pass over all columns has an empty sample and is not retried.
        retry_keys = np.setdiff1d(
            frontier, np.append(levels[-1]["node"].to_numpy(), retry_keys)
        )
        top_nodes = pa.concat_tables(levels)
        frontier = np.append(retry_keys, _large_children(levels[-1], subtree_rows))
        if top_nodes.num_rows + len(frontier) > MAX_TOP_TREE_NODES:
            raise SizeLimitError(
                f"A tree has more than {MAX_TOP_TREE_NODES:,} large nodes; give it a depth limit."
            )
        ancestor_nodes = top_nodes.filter(
            np.isin(top_nodes["node"].to_numpy(), layout.ancestors(frontier))
        )
    return top_nodes


def _large_children(level: pa.Table, subtree_rows: int) -> np.ndarray:
    right_rows = level["right_rows"].to_numpy()
    child_sizes = np.column_stack(
        [to_matrix(level["counts"]).sum(axis=1) - right_rows, right_rows]
    )
    children = layout.left_child(level["node"].to_numpy())[:, None] + (0, 1)
    return children[
        (level["cell"].to_numpy() != LEAF)[:, None] & (child_sizes > subtree_rows)
    ]


def _bin_rows(
    bins: FeatureBins, block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in layout.rebatch(batches, block_rows):
        cells = bins.cells_of(
            to_matrix(rows[NUMERIC_COL]), to_matrix(rows[INDICES_COL])
        )
        yield pa.record_batch(
            {
                "block": [
                    pickle.dumps(
                        (cells, rows["label"].to_numpy(), rows["ticket"].to_numpy())
                    )
                ]
            }
        )


def _iter_node_samples(
    splitters: Splitters,
    router: TreeRouter,
    target_keys: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (key, cells, row indices, labels, bootstrap weights) for the sampled rows at each target node.

    `cells` holds the bin indices of the whole partition, and the row indices point into it.
    """
    if not (
        blocks := [
            pickle.loads(block.as_buffer())
            for batch in batches
            for block in batch["block"]
        ]
    ):
        return
    cells, labels, row_hashes = (
        np.concatenate(parts, axis=-1) for parts in zip(*blocks)
    )
    blocks.clear()
    keep_freed_memory()
    for key, rows in router.groups(
        np.unique(target_keys // TREE_STRIDE), cells, np.isin(router.keys, target_keys)
    ):
        chunks = np.array_split(rows, len(rows) // _DRAWS_PER_CHUNK + 1)
        weights = np.concatenate(
            [
                splitters[key // TREE_STRIDE].draws(row_hashes.take(chunk))
                for chunk in chunks
            ]
        )
        if len(in_bag := np.flatnonzero(weights > 0)):
            rows = rows.take(in_bag)
            yield key, cells, rows, labels.take(rows), weights.take(in_bag)


def _compute_node_histograms(
    splitters: Splitters, crown: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's (n_classes, n_cells) histogram for each large node.

    `crown` is the broadcast top-tree state. Only the input columns of a node's sampled features are counted,
    except for retried nodes, which count all columns and are flagged as `whole`.
    """
    router, target_keys, retry_keys = crown.value
    for key, cells, rows, labels, weights in _iter_node_samples(
        splitters, router, target_keys, batches
    ):
        splitter = splitters[key // TREE_STRIDE]
        bins = router.bins
        use_all_columns = key in retry_keys
        histogram = np.zeros((len(splitter.class_weights), bins.n_cells), np.int64)
        class_offsets = labels.astype(np.intp) * bins.n_cells
        weights = weights.astype(np.int64)
        for column in np.unique(
            bins.column[splitter.drawn_splits(key) | use_all_columns]
        ):
            np.add.at(
                histogram.ravel(), class_offsets + cells[column].take(rows), weights
            )
        yield pa.record_batch(
            {
                "node": [key],
                "whole": [use_all_columns],
                "counts": [layout.pack_arrays(histogram)],
            }
        )


def _choose_node_split(
    splitters: Splitters, equivalent_nodes: EquivalentNodes, parts: pa.Table
) -> pa.Table:
    representative = parts["node"][0].as_py()
    counts = sum(layout.unpack_arrays(part.as_py())[0] for part in parts["counts"])
    counts = counts.astype(np.float64)
    node_tables = []
    for key in (representative, *equivalent_nodes.get(representative, ())):
        splitter = splitters[key // TREE_STRIDE]
        if parts["whole"][0].as_py():
            node_tables.append(
                build_node_table(
                    TOP_TREE_ID, splitter.decide(np.array([key]), Histogram.of(counts))
                )
            )
        elif decisions := splitter.decide_by_draw(key, counts):
            node_tables.append(build_node_table(TOP_TREE_ID, decisions))
    return pa.concat_tables(node_tables) if node_tables else pa.table({})


def _route_rows_to_subtrees(
    splitters: Splitters, crown: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for key, cells, rows, *labels_and_weights in _iter_node_samples(
        splitters, *crown.value, batches
    ):
        yield pa.record_batch(
            {
                "subtree": [key],
                "sample": [
                    layout.pack_arrays(cells.take(rows, axis=1), *labels_and_weights)
                ],
            }
        )


def _grow_subtree(
    splitters: Splitters, equivalent_nodes: EquivalentNodes, parts: pa.Table
) -> pa.Table:
    root = parts["subtree"][0].as_py()
    sample_parts = (layout.unpack_arrays(part.as_py()) for part in parts["sample"])
    sample = [np.concatenate(arrays, axis=-1) for arrays in zip(*sample_parts)]
    keep_freed_memory()
    node_tables = [
        build_node_table(
            root, decisions := splitters[root // TREE_STRIDE].grow(root, *sample)
        )
    ]
    for other_root in equivalent_nodes.get(root, ()):
        node_tables.append(
            build_node_table(
                other_root,
                decisions := splitters[other_root // TREE_STRIDE].regrow(
                    other_root, decisions, *sample
                ),
            )
        )
    return pa.concat_tables(map(pack, node_tables))
