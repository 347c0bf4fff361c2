"""A feed-forward neural network with ReLU hidden layers, dropout, Adam and early stopping.

Spark ML's multilayer perceptron supports none of these. Training uses local SGD: replicas start from the same
weights, each takes a fixed number of Adam steps on its own partition, and the results are averaged. An epoch
repeats this until every row has been used, so steps per epoch grow with the row count and no shuffle is needed.
Averaging runs on the executors, and the weights are collected to the driver once per epoch.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate, chain, pairwise, starmap
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.models.arrays import to_dense_features, log_softmax
from blotter.models.blocks import FAN_IN, Block, Blocks
from blotter.models.classifier import BatchClassifier, Scorer
from blotter.models.training_set import TrainingSet
from blotter.operators.bounded import create_local_df
from blotter.session import run_in_parallel

# Standard Adam defaults: beta1, beta2 and the epsilon that prevents division by zero.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8
# Add replicas only while an epoch still has this many averaging rounds per replica; with fewer steps the model underfits.
_SYNCS_PER_REPLICA = 8


@dataclass(frozen=True)
class NetworkParams:
    """Hyperparameters for the neural network.

    Training stops after `patience` epochs that don't lower the validation loss by `min_improvement`.

    At least `replicas` tasks train in parallel and are averaged after about `steps_per_average` batches each.
    More replicas make an epoch faster but reduce its sequential steps, so on large tables both the replica
    count and the steps per epoch grow with the square root of the row count. Neither depends on cluster size.
    """

    learning_rate: float = 1e-3
    hidden_layers: tuple[int, ...] = (128, 64)
    dropout: float = 0.3
    batch_size: int = 256
    max_epochs: int = 50
    patience: int = 5
    min_improvement: float = 1e-4
    replicas: int = 2
    steps_per_average: int = 128


@dataclass(frozen=True, eq=False)
class Network(BatchClassifier):
    """A fitted network: layer `sizes`, the best epoch's flattened `weights`, and per-epoch losses and accuracy."""

    sizes: list[int]
    weights: np.ndarray
    history: np.ndarray
    best_epoch: int

    def scorer(self) -> Scorer:
        return partial(_scores, self.sizes, self.weights.astype(np.float64))

    def loss_curve(self, spark: SparkSession) -> DataFrame:
        rows = [
            (epoch, *metrics, epoch == self.best_epoch)
            for epoch, metrics in enumerate(self.history, 1)
        ]
        schema = "epoch int, train_loss double, val_loss double, val_accuracy double, is_best boolean"
        return create_local_df(spark, rows, schema)


def fit_networks(
    train: TrainingSet, candidates: Sequence[NetworkParams]
) -> list[Network]:
    """Train the candidates in parallel, using the same validation set for early stopping.

    When replicas outnumber the cores, compatible candidates are grouped to share cached data and tasks.
    Grouping does not affect the fitted weights.
    """
    train.require_rows()
    spark, candidates_by_plan, groups = train.rows.sparkSession, {}, []
    for params in candidates:
        candidates_by_plan.setdefault(
            (*_plan_partitions(train.n_rows, params), params.batch_size), []
        ).append(params)
    for (replicas, *_), compatible in candidates_by_plan.items():
        group_size = max(
            1, len(compatible) * replicas // spark.sparkContext.defaultParallelism
        )
        groups += [
            compatible[start : start + group_size]
            for start in range(0, len(compatible), group_size)
        ]
    networks = run_in_parallel(
        spark, [partial(_fit_candidate_group, train, group) for group in groups]
    )
    models_by_params = dict(zip(chain(*groups), chain(*networks)))
    return [models_by_params[params] for params in candidates]


def _plan_partitions(n_rows: int, params: NetworkParams) -> tuple[int, int]:
    """Return the replica and partition counts. A partition holds one replica's rows for one averaging round."""
    min_partitions = math.ceil(n_rows / (params.steps_per_average * params.batch_size))
    replicas = max(params.replicas, math.isqrt(min_partitions // _SYNCS_PER_REPLICA))
    return replicas, replicas * math.ceil(min_partitions / replicas)


@dataclass
class _CandidateState:
    """One candidate's training progress. `columns` is its slice of the group's combined state array."""

    params: NetworkParams
    sizes: list[int]
    columns: slice
    best_weights: np.ndarray
    best_epoch: int = 0
    history: list[tuple[float, float, float]] = field(default_factory=list)

    @property
    def goes_on(self) -> bool:
        return len(self.history) < min(
            self.params.max_epochs, self.best_epoch + self.params.patience
        )

    def add_epoch(
        self, weights: np.ndarray, train_loss: float, val_loss: float, accuracy: float
    ) -> None:
        self.history.append((train_loss, val_loss, accuracy))
        if (
            not self.best_epoch
            or val_loss
            < self.history[self.best_epoch - 1][1] - self.params.min_improvement
        ):
            self.best_epoch, self.best_weights = (
                len(self.history),
                weights[self.columns].copy(),
            )


def _fit_candidate_group(
    train: TrainingSet, team: Sequence[NetworkParams]
) -> list[Network]:
    encoder, (replicas, partitions) = train.encoder, _plan_partitions(
        train.n_rows, team[0]
    )
    sizes = [
        [encoder.width, *params.hidden_layers, len(train.classes)] for params in team
    ]
    # Each state array stacks the weights and Adam's first and second moment estimates.
    states = [_init_state(layer_sizes, train.seed) for layer_sizes in sizes]
    steps = 0.0
    column_slices = starmap(
        slice, pairwise(accumulate((state.shape[1] for state in states), initial=0))
    )
    runs = list(
        map(_CandidateState, team, sizes, column_slices, map(itemgetter(0), states))
    )

    is_val = F.col("role") == "validation"
    with Blocks(
        train,
        encoder.encode(train.carved),
        is_val,
        block_rows=train.n_rows,
        partitions=partitions,
    ) as blocks:
        blocks.carry(np.hstack(states))
        while active_runs := [run for run in runs if run.goes_on]:
            networks = [(run.params, run.sizes, run.columns) for run in active_runs]
            train_loss, n_train = np.zeros(len(active_runs)), 0
            for first_partition in range(0, partitions, replicas):
                train_fn = partial(
                    _train_replica,
                    networks,
                    steps,
                    (train.seed, len(active_runs[0].history)),
                )
                n_rows, _, *totals = blocks.subtotal(
                    train_fn, range(first_partition, first_partition + replicas)
                )
                if n_rows:
                    steps, train_loss, n_train = (
                        float(totals[0] / n_rows),
                        train_loss + totals[1],
                        n_train + n_rows,
                    )
            weights = blocks.carried(itemgetter(0))
            validate_fn = partial(
                _evaluate_networks,
                [(run.sizes, weights[run.columns]) for run in active_runs],
            )
            val_totals = blocks.total(validate_fn, max(FAN_IN, replicas))
            for run, loss, (n_val, val_loss, n_correct) in zip(
                active_runs, train_loss, val_totals
            ):
                run.add_epoch(
                    weights, loss / max(n_train, 1), val_loss / n_val, n_correct / n_val
                )
    return [
        Network(
            encoder,
            train.classes,
            run.sizes,
            run.best_weights,
            np.array(run.history),
            run.best_epoch,
        )
        for run in runs
    ]


def _unflatten_weights(
    sizes: Sequence[int], flat_weights: np.ndarray
) -> list[np.ndarray]:
    """Return views of the flattened weights as one matrix per layer, with the bias in the last row."""
    shapes = [(fan_in + 1, fan_out) for fan_in, fan_out in pairwise(sizes)]
    ends = np.cumsum([n_rows * n_cols for n_rows, n_cols in shapes])
    return [
        chunk.reshape(shape)
        for chunk, shape in zip(np.split(flat_weights, ends[:-1]), shapes)
    ]


def _init_state(sizes: Sequence[int], seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    weights = np.concatenate(
        [
            rng.uniform(-1, 1, (fan_in + 1) * fan_out) / np.sqrt(fan_in)
            for fan_in, fan_out in pairwise(sizes)
        ]
    )
    return np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)]).astype(
        np.float32
    )


def _scores(
    sizes: Sequence[int], weights: np.ndarray, numbers: np.ndarray, slots: np.ndarray
) -> np.ndarray:
    *hidden_layers, output_layer = _unflatten_weights(sizes, weights)
    activations = to_dense_features(numbers, slots, sizes[0], weights.dtype)
    for layer in hidden_layers:
        activations = np.maximum(activations @ layer[:-1] + layer[-1], 0)
    return activations @ output_layer[:-1] + output_layer[-1]


def _evaluate_network(sizes: Sequence[int], weights: np.ndarray, block: Block) -> tuple:
    """Return the row count, summed log loss and number of correct predictions for a block's validation rows."""
    is_val = block.held
    logits = _scores(sizes, weights, block.numbers[is_val], block.slots[is_val])
    labels = block.labels[is_val]
    loss = -log_softmax(logits)[np.arange(len(labels)), labels].sum(dtype=np.float64)
    return len(labels), loss, (logits.argmax(axis=1) == labels).sum()


def _evaluate_networks(
    networks: Sequence[tuple[Sequence[int], np.ndarray]], block: Block
) -> list[tuple]:
    return [_evaluate_network(sizes, weights, block) for sizes, weights in networks]


def _train_replica(
    networks: Sequence[tuple[NetworkParams, Sequence[int], slice]],
    steps: float,
    seeds: tuple[int, int],
    state: np.ndarray,
    block: Block,
) -> tuple:
    """Train each network on a block's training rows.

    Returns the row count, the updated state, the updated step count and each network's summed loss. The state
    and step count are multiplied by the row count so that replicas can be combined as a weighted average.
    """
    is_train = ~block.held
    state = state.copy()
    losses = []
    features = to_dense_features(
        block.numbers[is_train], block.slots[is_train], networks[0][1][0], np.float32
    )
    for params, sizes, columns in networks:
        rng = np.random.default_rng([*seeds, int(block.tickets[0]) % 2**64])
        net_state = state[:, columns].copy()
        state[:, columns], new_steps, loss = _run_adam(
            params, sizes, net_state, steps, features, block.labels[is_train], rng
        )
        losses.append(loss)
    return (
        len(features),
        state * len(features),
        new_steps * len(features),
        np.array(losses),
    )


def _run_adam(
    params: NetworkParams,
    sizes: Sequence[int],
    state: np.ndarray,
    steps: float,
    features: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, float, float]:
    """Update `state` in place with Adam on shuffled mini-batches; return it, the step count and the loss."""
    weights, first_moment, second_moment = state
    gradient = np.empty_like(weights)
    layers = _unflatten_weights(sizes, weights)
    layer_gradients = _unflatten_weights(sizes, gradient)
    indices, loss = rng.permutation(len(labels)), 0.0
    for start in range(0, len(indices), params.batch_size):
        batch = indices[start : start + params.batch_size]
        loss += backpropagate(
            layers, layer_gradients, features[batch], labels[batch], params.dropout, rng
        )
        steps += 1
        first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
        step_size = params.learning_rate / (1 - _MEAN_DECAY**steps)
        weights -= (
            step_size
            * first_moment
            / (np.sqrt(second_moment / (1 - _SQUARE_DECAY**steps)) + _EPSILON)
        )
    return state, steps, loss


def backpropagate(
    layers: list[np.ndarray],
    gradients: list[np.ndarray],
    features: np.ndarray,
    labels: np.ndarray,
    dropout: float,
    rng: np.random.Generator,
) -> float:
    """Write the gradient of a batch's mean log loss into `gradients`, and return its summed log loss."""
    activations = [features]
    dropout_scale = 1 / (1 - dropout)
    for layer in layers[:-1]:
        hidden = np.maximum(activations[-1] @ layer[:-1] + layer[-1], 0)
        activations.append(
            hidden * (rng.random(hidden.shape, np.float32) >= dropout) * dropout_scale
        )
    log_probs = log_softmax(activations[-1] @ layers[-1][:-1] + layers[-1][-1])
    label_indices = np.arange(len(labels)), labels

    delta = np.exp(log_probs)
    delta[label_indices] -= 1
    delta /= len(labels)
    for layer_idx in reversed(range(len(layers))):
        gradients[layer_idx][:-1] = activations[layer_idx].T @ delta
        gradients[layer_idx][-1] = delta.sum(axis=0)
        if layer_idx:
            delta = (
                delta
                @ layers[layer_idx][:-1].T
                * (activations[layer_idx] > 0)
                * dropout_scale
            )
    return -float(log_probs[label_indices].sum())
