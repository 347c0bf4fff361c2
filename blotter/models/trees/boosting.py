"""Multiclass gradient-boosted trees with L1/L2 regularisation, row and feature subsampling, and early stopping.

Spark ML only supports binary boosting. Here each round adds one tree per class, fitted to the gradients and
hessians of the softmax loss. All trees of all candidates are grown together, one level per pass: each block
aggregates its derivatives into histograms, and splits are chosen from the merged histograms.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import count
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.evaluation.metrics import summarize_cells
from blotter.models.blocks import Blocks, partitions_by_cores
from blotter.models.classifier import BatchClassifier, Scorer
from blotter.models.encoding import NUM_QUANTILE_BINS
from blotter.models.training_set import TrainingSet
from blotter.models.trees.bins import FeatureBins
from blotter.models.trees.gradients import (
    BOOSTED_BLOCK_ROWS,
    FIXED_POINT_SCALE,
    BoostingBlock,
    CellSums,
    add_leaves,
    add_scores,
    confusion_counts,
    prepare_rows,
    prepare_scores,
    raw_scores,
    start_round,
    sum_derivatives,
)
from blotter.operators.bounded import create_local_df
from blotter.settings import TARGET

_MIN_SPLIT_GAIN = 1e-6
# Histogram cells per chunk when ranking splits, sized to fit in the CPU cache.
_CELLS_PER_CHUNK = 2**16
# Maximum histogram cells returned by all tasks in one pass, at 12 to 20 bytes each. Wider levels take more passes.
MAX_HISTOGRAM_CELLS = 2**22
# Number of leaves (about 1 MB) that a hyperparameter search buffers before adding them to the holdout scores.
LEAVES_PER_INSTALMENT = 2**15


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting.

    If `patience` is set, training stops that many rounds after the lowest validation loss.
    Numeric features are discretised into `bins_per_number` quantile bins, a power of two up to 256.
    """

    rounds: int = 800
    patience: int | None = 50
    max_depth: int = 5
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    min_child_weight: float = 5
    min_split_gain: float = 1.0
    l1: float = 0.5
    l2: float = 2.0
    bins_per_number: int = NUM_QUANTILE_BINS

    def __post_init__(self) -> None:
        if self.bins_per_number < 2 or NUM_QUANTILE_BINS % self.bins_per_number:
            raise ValueError(
                f"The bins per number must be a power of two from 2 to {NUM_QUANTILE_BINS}."
            )


@dataclass(frozen=True, eq=False)
class BoostedTrees(BatchClassifier):
    """A fitted ensemble truncated at `best_round`, with the training and validation `losses` of every round run.

    For each leaf, `labels` holds the class it scores, `values` its output, `paths` its branches from the root, and
    `shares` the fraction of training weight that took each branch. `split_gains` is the mean gain per feature.
    """

    labels: np.ndarray
    values: np.ndarray
    paths: np.ndarray
    shares: np.ndarray
    split_gains: np.ndarray
    losses: np.ndarray
    best_round: int
    # Backward compatibility: models saved without this field used 64 bins.
    bins_per_number: int = 64

    scales_numbers: ClassVar[bool] = False

    @property
    def bins(self) -> FeatureBins:
        return FeatureBins(self.encoder, self.bins_per_number)

    def scorer(self) -> Scorer:
        return partial(
            raw_scores,
            self.bins,
            len(self.classes),
            self.labels,
            self.paths,
            self.values,
        )

    def loss_curve(self, spark: SparkSession) -> DataFrame:
        rows = [
            (round_no, *losses, round_no == self.best_round)
            for round_no, losses in enumerate(self.losses, 1)
        ]
        return create_local_df(
            spark,
            rows,
            "round_no int, train_loss double, val_loss double, is_best boolean",
        )


def fit_boosting(
    train: TrainingSet, candidates: Sequence[BoostingParams]
) -> list[BoostedTrees]:
    """Fit one model per candidate. Candidates with the same bin count and use of early stopping share data passes."""
    return _map_candidates(train, candidates, _JointFit.models)


def assess_boosting(
    train: TrainingSet, candidates: Sequence[BoostingParams], rows: DataFrame
) -> list[float]:
    """Return each candidate's holdout macro F1, without keeping the trees of every round in memory.

    Equivalent to `compute_holdout_f1` on the models from `fit_boosting`. Running scores for the labelled `rows`
    stay on the executors. Trees are added to those scores in batches and then discarded.
    """
    train.require_rows()
    if not (holdout := TrainingSet(rows, train.seed)).n_rows:
        return [0.0] * len(candidates)
    return _map_candidates(train, candidates, lambda fit: fit.macro_f1(holdout))


def _map_candidates(
    train: TrainingSet,
    candidates: Sequence[BoostingParams],
    run_fit: Callable[["_JointFit"], list],
) -> list:
    groups: dict[tuple[int, bool], list[BoostingParams]] = {}
    for params in candidates:
        groups.setdefault((params.bins_per_number, bool(params.patience)), []).append(
            params
        )
    results = {}
    for group_key, group in groups.items():
        results.update(zip(group, run_fit(_JointFit(train, group, *group_key))))
    return [results[params] for params in candidates]


class _JointFit:
    """Trains a group of candidates in shared passes over the data."""

    def __init__(
        self,
        train: TrainingSet,
        candidates: Sequence[BoostingParams],
        bins_per_number: int,
        use_validation: bool,
    ) -> None:
        if use_validation:
            self.rows = train.carved
            self.held = F.col("role") == "validation"
            self.encoder = TrainingSet(self.rows.filter(~self.held)).encoder
        else:
            self.rows = train.rows
            self.held = None
            self.encoder = train.encoder
        self.train, self.bins_per_number, self.bins = (
            train,
            bins_per_number,
            FeatureBins(self.encoder, bins_per_number),
        )
        self.boosters = [_BoosterState(params) for params in candidates]

    def models(self) -> list[BoostedTrees]:
        self._boost()
        return [
            BoostedTrees(
                self.encoder,
                self.train.classes,
                *booster.arrays(self.bins),
                self.bins_per_number,
            )
            for booster in self.boosters
        ]

    def macro_f1(self, holdout: TrainingSet) -> list[float]:
        counts = self._confusion(holdout)
        cells = [
            (
                model,
                holdout.classes[label],
                self.train.classes[predicted],
                counts[model, label, predicted],
                0.0,
            )
            for model, label, predicted in np.argwhere(counts)
        ]
        schema = (
            f"candidate int, {TARGET} string, predicted string, count long, loss double"
        )
        metrics_df = summarize_cells(
            create_local_df(holdout.rows.sparkSession, cells, schema), ["candidate"]
        )
        return [
            f1 for _, f1 in sorted(metrics_df.select("candidate", "macro_f1").collect())
        ]

    def _confusion(self, holdout: TrainingSet) -> np.ndarray:
        """Train the candidates and count the `holdout` rows by candidate, true class and predicted class."""
        n_classes = len(self.train.classes)
        count_rows = partial(confusion_counts, len(holdout.classes))
        pending = []

        def flush_leaves(min_leaves: int) -> None:
            for model, booster in enumerate(self.boosters):
                pending.extend(
                    (model * n_classes + labels, *rest)
                    for labels, *rest in booster.settled_rounds()
                )
            if sum(len(trees) for trees, _, _ in pending) >= min_leaves:
                blocks.update(
                    partial(add_scores, self.bins, *map(np.concatenate, zip(*pending)))
                )
                pending.clear()
                blocks.total(count_rows)

        prepare = partial(prepare_scores, self.bins, len(self.boosters), n_classes)
        encoded_df = self.encoder.encode(holdout.rows, scaled=False)
        with Blocks(
            holdout,
            encoded_df,
            prepare=prepare,
            partitions=partitions_by_cores(holdout),
        ) as blocks:
            self._boost(partial(flush_leaves, LEAVES_PER_INSTALMENT))
            flush_leaves(1)
            return blocks.total(count_rows)

    def _boost(self, on_round_end: Callable[[], None] = lambda: None) -> None:
        train, boosters = self.train, self.boosters
        grower = _TreeGrower(self.bins, [booster.params for booster in boosters], train)
        prepare = partial(prepare_rows, self.bins, len(boosters), len(train.classes))
        encoded_df = self.encoder.encode(self.rows, scaled=False)
        with Blocks(
            train,
            encoded_df,
            self.held,
            prepare,
            BOOSTED_BLOCK_ROWS,
            partitions_by_cores(train),
        ) as blocks:
            active = list(range(len(boosters)))
            for round_no in count(1):
                # The root histogram pass also applies the previous round's leaves and computes its losses.
                roots = grower.roots(active)
                sums, (losses, row_counts) = blocks.total(
                    partial(start_round, grower.measure(roots, round_no))
                )
                if round_no > 1:
                    active = [
                        m
                        for m in active
                        if boosters[m].goes_on(losses[m] / np.maximum(row_counts, 1))
                    ]
                if not active:
                    break
                is_active = np.isin(roots["model"], active)
                leaves, splits = grower.grow(
                    blocks,
                    roots[is_active],
                    grower.histograms(sums)[:, is_active],
                    round_no,
                )
                for m in active:
                    boosters[m].add_round(
                        leaves.compress(leaves["model"] == m),
                        splits.compress(splits["model"] == m),
                    )
                blocks.update(grower.application(leaves))
                on_round_end()


@dataclass
class _BoosterState:
    """Training state of a single candidate."""

    params: BoostingParams
    leaves: list[list[np.ndarray]] = field(default_factory=list)
    splits: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    losses: list[np.ndarray] = field(default_factory=list)
    best_round: int = 1
    given_up: int = 0

    def add_round(self, leaves: np.ndarray, splits: np.ndarray) -> None:
        self.leaves.append(
            [leaves[name].copy() for name in ("label", "value", "path", "share")]
        )
        self.splits.append((splits["cell"].copy(), splits["gain"].copy()))

    def goes_on(self, train_and_val_loss: np.ndarray) -> bool:
        """Record the latest round's losses and return whether training should continue."""
        self.losses.append(train_and_val_loss)
        n_rounds = len(self.losses)
        patience = self.params.patience
        if not patience or self.losses[-1][1] < self.losses[self.best_round - 1][1]:
            self.best_round = n_rounds
        return n_rounds < self.params.rounds and (
            not patience or n_rounds < self.best_round + patience
        )

    def settled_rounds(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pop and yield (labels, paths, values) for each round up to the best, which early stopping cannot discard."""
        while self.given_up < min(self.best_round, len(self.losses)):
            labels, values, paths, _ = self.leaves.pop(0)
            del self.splits[0]
            self.given_up += 1
            yield labels, paths, values

    def arrays(self, bins: FeatureBins) -> tuple:
        """Return the `BoostedTrees` fields truncated at the best round, clearing the stored rounds to save memory."""
        leaf_arrays = list(map(np.concatenate, zip(*self.leaves[: self.best_round])))
        cells, gains = map(np.concatenate, zip(*self.splits[: self.best_round]))
        features = bins.slot[cells]
        mean_gains = np.bincount(features, gains, bins.width) / np.bincount(
            features, None, bins.width
        ).clip(1)
        self.leaves, self.splits = [], []
        return *leaf_arrays, mean_gains, np.array(self.losses), self.best_round


class _TreeGrower:
    """Grows trees by choosing splits from the aggregated output of `sum_derivatives`."""

    def __init__(
        self,
        bins: FeatureBins,
        candidates: Sequence[BoostingParams],
        train: TrainingSet,
    ) -> None:
        self.bins = bins
        self.n_classes = len(train.classes)
        self.seed = train.seed
        # Use the narrowest integer type that holds every sum without overflow.
        self.sum_type = (
            np.int32 if train.n_rows * FIXED_POINT_SCALE < 2**31 else np.int64
        )
        self.params = {
            name: np.array([vars(p)[name] for p in candidates])
            for name in vars(candidates[0])
        }
        path_shape = (self.params["max_depth"].max(),)
        self.node = np.dtype(
            [
                ("model", np.int32),
                ("label", np.int32),
                ("path", np.uint16, path_shape),
                ("share", np.float64, path_shape),
                ("value", np.float64),
                ("cell", np.int32),
                ("gain", np.float64),
            ],
            align=True,
        )

    def roots(self, models: Sequence[int]) -> np.ndarray:
        roots = np.zeros((len(models), self.n_classes), self.node)
        roots["model"], roots["label"], roots["share"] = (
            np.c_[models],
            np.arange(self.n_classes),
            1,
        )
        return roots.ravel()

    def measure(
        self, nodes: np.ndarray, round_no: int
    ) -> Callable[[BoostingBlock], CellSums]:
        node_keys = nodes["model"], nodes["label"], nodes["path"]
        return partial(
            sum_derivatives, self.bins, round_no, self.params["row_share"], *node_keys
        )

    def application(
        self, leaves: np.ndarray
    ) -> Callable[[BoostingBlock], BoostingBlock]:
        """Return a function that applies one round's leaves to a block.

        Each tree's highest-weight leaf provides the default value, which avoids looking up that leaf's rows.
        """
        trees = leaves["model"] * self.n_classes + leaves["label"]
        values = leaves["value"]
        by_weight = np.argsort(-leaves["share"].prod(axis=1), kind="stable")
        default_leaves = by_weight[np.unique(trees[by_weight], return_index=True)[1]]
        defaults = np.zeros(len(self.params["rounds"]) * self.n_classes)
        defaults[trees[default_leaves]] = values[default_leaves]
        rest = (
            np.delete(array, default_leaves, axis=0)
            for array in (trees, leaves["path"], values - defaults[trees])
        )
        return partial(add_leaves, self.bins, defaults, *rest)

    def histograms(self, sums: CellSums) -> np.ndarray:
        """Return the right-child hessian and gradient sums per node and split, with node totals in the last cell."""
        histograms = sums.table(self.sum_type)
        # One cumulative sum covers all numeric features: subtracting the total at a feature's lowest bin resets it.
        histograms[:, :, self.bins.starts[:-1]] -= histograms[:, :, -1:]
        reversed_bins = histograms[:, :, : self.bins.starts[-1]][:, :, ::-1]
        np.cumsum(reversed_bins, axis=2, dtype=self.sum_type, out=reversed_bins)
        return histograms

    def grow(
        self, blocks: Blocks, nodes: np.ndarray, histograms: np.ndarray, round_no: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Grow one round's trees from their roots and return their leaves and split nodes."""
        feature_rank = np.random.default_rng([self.seed, round_no]).permutation(
            self.bins.width
        )
        n_features = np.maximum(
            1, self.params["feature_share"] * self.bins.width
        ).astype(int)
        feature_mask = (
            np.append(feature_rank, self.bins.width)[self.bins.slot]
            < n_features[:, None]
        )
        nodes["value"] = self._value(nodes, histograms[:, :, -1].T / FIXED_POINT_SCALE)

        leaves, splits = [], []
        for depth in count():
            child_sums = self._choose_splits(nodes, histograms, feature_mask)
            should_split = nodes["gain"] >= np.maximum(
                self._of(nodes, "min_split_gain"), _MIN_SPLIT_GAIN
            )
            leaves.append(nodes.compress(~should_split))
            nodes = nodes.compress(should_split)
            child_sums = child_sums[should_split]
            splits.append(nodes)

            children = self._children(nodes, child_sums, depth)
            has_enough_weight = child_sums[:, :, 0].max(axis=1) >= 2 * self._of(
                nodes, "min_child_weight"
            )
            can_grow = has_enough_weight & (depth + 1 < self._of(nodes, "max_depth"))
            leaves.append(children.compress(~can_grow, axis=0).ravel())
            if not can_grow.any():
                return np.concatenate(leaves), np.concatenate(splits)

            # Histogram subtraction: aggregate only the lower-weight child and derive its sibling from the parent.
            parents = np.flatnonzero(can_grow)
            smaller_children = 2 * parents + child_sums[parents, :, 0].argmin(axis=1)
            nodes = children.take(np.append(smaller_children, smaller_children ^ 1))
            smaller_histograms = self._measured(blocks, nodes[: len(parents)], round_no)
            sibling_histograms = histograms.take(
                np.flatnonzero(should_split)[parents], axis=1
            )
            sibling_histograms -= smaller_histograms
            histograms = np.append(smaller_histograms, sibling_histograms, axis=1)

    def _measured(self, blocks: Blocks, nodes: np.ndarray, round_no: int) -> np.ndarray:
        max_nodes = max(
            1, MAX_HISTOGRAM_CELLS // (blocks.results_per_pass * self.bins.n_cells)
        )
        batches = np.array_split(nodes, -(-len(nodes) // max_nodes))
        return np.concatenate(
            [
                self.histograms(blocks.total(self.measure(batch, round_no)))
                for batch in batches
            ],
            axis=1,
        )

    def _of(self, nodes: np.ndarray, param_name: str) -> np.ndarray:
        return self.params[param_name][nodes["model"]]

    def _choose_splits(
        self, nodes: np.ndarray, histograms: np.ndarray, feature_mask: np.ndarray
    ) -> np.ndarray:
        """Set each node's best split `cell` and `gain` in place, and return the derivative sums of both children."""
        l1, l2, min_weight = (
            self._of(nodes, name)[:, None] for name in ("l1", "l2", "min_child_weight")
        )
        # Single precision is enough to rank the splits; the best split's gain is recomputed in double precision.
        scaled = (
            np.array([l1, l2, min_weight.clip(min=1 / FIXED_POINT_SCALE)])
            * FIXED_POINT_SCALE
        ).astype(np.float32)
        totals = histograms[:, :, -1:]
        chunk_size = max(1, _CELLS_PER_CHUNK // self.bins.n_cells)
        best_cells = np.empty(len(nodes), np.intp)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(nodes), chunk_size)
        ):
            right = histograms[:, chunk]
            left = (totals[:, chunk] - right).astype(np.float32)
            right = right.astype(np.float32)
            *penalties, scaled_min_weight = scaled[:, chunk]
            allowed = feature_mask[nodes["model"][chunk]] & (
                np.minimum(left[0], right[0]) >= scaled_min_weight
            )
            gains = _compute_leaf_gain(*left, *penalties)
            gains += _compute_leaf_gain(*right, *penalties)
            gains *= allowed
            best_cells[chunk] = gains.argmax(axis=1)

        right = histograms[:, np.arange(len(nodes)), best_cells, None]
        sums = (
            np.concatenate([totals - right, right, totals], axis=2) / FIXED_POINT_SCALE
        )
        is_valid = feature_mask[nodes["model"], best_cells] & (
            sums[0].min(axis=1) >= min_weight[:, 0]
        )
        nodes["cell"], nodes["gain"] = (
            best_cells,
            _compute_leaf_gain(*sums, l1, l2) @ (1, 1, -1) * is_valid,
        )
        return sums[:, :, :2].transpose(1, 2, 0)

    def _children(
        self, nodes: np.ndarray, child_sums: np.ndarray, depth: int
    ) -> np.ndarray:
        children = np.stack([nodes, nodes], axis=1)
        children["path"][:, :, depth] = 2 * nodes["cell"][:, None] + (1, 2)
        children["share"][:, :, depth] = child_sums[:, :, 0] / child_sums[:, :, 0].sum(
            axis=1, keepdims=True
        )
        children["value"] = self._value(children, child_sums)
        return children

    def _value(self, nodes: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Return each node's leaf value: the regularised Newton step scaled by the learning rate."""
        hessian, gradient = sums[..., 0], sums[..., 1]
        numerator = -np.sign(gradient) * np.maximum(
            np.abs(gradient) - self._of(nodes, "l1"), 0
        )
        return (
            self._of(nodes, "learning_rate")
            * numerator
            / np.maximum(hessian + self._of(nodes, "l2"), 1e-12)
        )


def _compute_leaf_gain(
    hessian: np.ndarray, gradient: np.ndarray, l1: np.ndarray, l2: np.ndarray
) -> np.ndarray:
    """Return the loss reduction from the optimal regularised leaf value, given the hessian and gradient sums."""
    gain = np.square(np.maximum(np.abs(gradient) - l1, 0) if l1.any() else gradient)
    gain /= hessian + np.maximum(l2, 1e-12)
    return gain
