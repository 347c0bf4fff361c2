"""Decision trees and random forests whose nodes are stored in a Spark DataFrame.

Trees with single-row leaves grow with the data. Unlike Spark ML's trees, these never have to fit in one process.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import ClassVar, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.lottery import seeded_hash
from blotter.models.classifier import Classifier
from blotter.models.encoding import NUMERIC_COL, INDICES_COL
from blotter.models.training_set import KEY, TrainingSet, choose_num_partitions
from blotter.models.trees.bins import FeatureBins
from blotter.models.trees.growing import build_binned_blocks, grow_trees
from blotter.models.trees.layout import (
    LEAF,
    TREE_STRIDE,
    batch_trees_for_broadcast,
    nodes_of,
    choose_num_tasks,
)
from blotter.models.trees.pieces import to_node_rows
from blotter.models.trees.splitting import Splitter, TreeParams
from blotter.models.trees.voting import VotingModel, with_votes
from blotter.session import ship_library


@dataclass(frozen=True, eq=False)
class Forest(Classifier):
    """A forest of the trees in `nodes` starting at `first_tree`, pruned to the depth and split size in `params`.

    Probabilities are the leaves' weighted class proportions, averaged over the trees. A newly fitted forest stores
    its nodes in packed form in `pieces`, and `nodes` unpacks them lazily.
    """

    params: TreeParams
    class_weights: np.ndarray
    n_rows: int
    first_tree: int
    nodes: DataFrame
    pieces: DataFrame | None = None

    scales_numbers: ClassVar[bool] = False

    @property
    def bins(self) -> FeatureBins:
        return FeatureBins(self.encoder)

    @property
    def trees(self) -> range:
        return range(self.first_tree, self.first_tree + self.params.trees)

    def standalone(self) -> Self:
        """Return a copy without the trees and levels used only by other candidates from the same fit."""
        prune = partial(nodes_of, trees=self.trees, depth=self.params.depth)
        return replace(
            self,
            nodes=prune(
                self.nodes if self.pieces is None else to_node_rows(prune(self.pieces))
            ),
            pieces=None,
        )

    def own_nodes(self) -> DataFrame:
        """Return this model's nodes as (zero-based tree, number, cell, gain, counts); `cell` is null at its leaves."""
        node_number = F.col("node") % TREE_STRIDE
        row_count = F.expr(" + ".join(f"counts[{c}]" for c in range(len(self.classes))))
        is_split = (F.col("cell") != LEAF) & (node_number < 2**self.params.depth)
        return self.standalone().nodes.select(
            F.expr(f"int(node DIV {TREE_STRIDE}) - {self.first_tree} AS tree"),
            node_number.alias("number"),
            F.when(
                is_split & (row_count >= self.params.min_samples_split), F.col("cell")
            ).alias("cell"),
            "gain",
            "counts",
        )

    @classmethod
    def score_each(cls, models: Sequence[Self], encoded_df: DataFrame) -> DataFrame:
        voting_models = [
            VotingModel(model.trees, model.params, model.class_weights)
            for model in models
        ]
        nodes_df = models[0].nodes if models[0].pieces is None else models[0].pieces
        return with_votes(
            encoded_df, voting_models, nodes_df, models[0].bins, models[0].n_rows
        )

    def _with_probabilities(self, scored_df: DataFrame) -> DataFrame:
        votes = [f"scores[{c}]" for c in range(len(self.classes))]
        probabilities = [F.expr(f"{vote} / ({' + '.join(votes)})") for vote in votes]
        return scored_df.withColumn("probabilities", F.array(*probabilities))


def fit_forests(train: TrainingSet, candidates: Sequence[TreeParams]) -> list[Forest]:
    """Fit one forest per candidate, growing all trees together.

    `max_depth` and `min_samples_split` only prune a tree, and a smaller forest is a prefix of a larger one,
    so candidates that differ only in those limits or in tree count share their trees.
    """
    train.require_rows()
    ship_library(train.rows.sparkSession)
    encoder = train.encoder
    class_sizes = np.array(list(train.class_sizes.values()))
    weights = {
        "none": np.ones(len(class_sizes)),
        "balanced": train.n_rows / (len(class_sizes) * class_sizes),
    }
    groups: dict[TreeParams, list[TreeParams]] = {}
    for params in candidates:
        groups.setdefault(
            replace(params, trees=1, max_depth=None, min_samples_split=2), []
        ).append(params)

    bins, splitters, first_tree = FeatureBins(encoder), [], {}
    for base_params, group in groups.items():
        growth_params = replace(
            base_params,
            max_depth=max(params.depth for params in group),
            min_samples_split=min(params.min_samples_split for params in group),
        )
        first_tree |= dict.fromkeys(group, len(splitters))
        salts = np.random.default_rng(train.seed).integers(
            2**62, size=max(params.trees for params in group)
        )
        splitters += [
            Splitter(bins, growth_params, weights[base_params.class_weight], int(salt))
            for salt in salts
        ]

    train_df = encoder.encode(train.rows, scaled=False).select(
        seeded_hash(KEY, "bootstrap", train.seed).alias("ticket"),
        train.label_index().alias("label"),
        NUMERIC_COL,
        INDICES_COL,
    )
    n_partitions = min(
        choose_num_partitions(train.n_rows),
        choose_num_tasks(train_df.sparkSession, train.n_rows),
    )
    train_df = build_binned_blocks(
        train_df.repartition(n_partitions, "ticket"), bins
    ).persist()
    try:
        packed_dfs = [
            packed_df
            for tree_batch in batch_trees_for_broadcast(
                range(len(splitters)), train.n_rows
            )
            for packed_df in grow_trees(train_df, train.n_rows, tree_batch, splitters)
        ]
    finally:
        train_df.unpersist()
    nodes_df = to_node_rows(packed_df := reduce(DataFrame.union, packed_dfs))
    return [
        Forest(
            encoder,
            train.classes,
            p,
            weights[p.class_weight],
            train.n_rows,
            first_tree[p],
            nodes_df,
            packed_df,
        )
        for p in candidates
    ]
