"""Newton's method for softmax models.

With a few hundred coefficients the Hessian is cheap to aggregate across the cluster, and a fit takes about ten
passes over the data, compared with hundreds for a quasi-Newton method. Multiple fits can share each pass.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np

from blotter.models.arrays import SparseDesign, log_softmax
from blotter.models.blocks import Block, Blocks
from blotter.operators.bounded import SizeLimitError

MAX_PASSES = 100
INITIAL_STEP_LIMIT = 4.0
MAX_COEFFICIENTS = 4_000


class Derivatives(NamedTuple):
    """The summed log loss, and its gradient and Hessian with respect to the flattened coefficients."""

    loss: float
    gradient: np.ndarray
    hessian: np.ndarray


@dataclass
class NewtonSolver:
    """Solver state for one fit. Coefficients have one row per class, with the intercept in the last column.

    `direction` computes the next step from the derivatives and flattened coefficients, or returns None to stop
    without converging.
    """

    trial: np.ndarray
    direction: Callable[[Derivatives, np.ndarray], np.ndarray | None]
    tolerance: float
    penalty: Callable[[np.ndarray], float] | None = None
    coefficients: np.ndarray = field(init=False)
    derivatives: Derivatives = field(init=False)
    objective: float = field(default=np.inf, init=False)
    reach: float = field(default=INITIAL_STEP_LIMIT, init=False)
    converged: bool = field(default=False, init=False)
    finished: bool = field(default=False, init=False)

    def observe(self, derivatives: Derivatives) -> None:
        """Accept the trial point and compute the next one, or halve the step if the objective increased.

        Steps are scaled so that no coefficient changes by more than `reach`, since full Newton steps overshoot
        for rare classes.
        """
        objective = derivatives.loss + (
            self.penalty(self.trial) if self.penalty else 0.0
        )
        if not objective <= self.objective * (1 + 1e-12):
            self.trial = (self.trial + self.coefficients) / 2
            self.reach = np.abs(self.trial - self.coefficients).max()
            return
        self.coefficients, self.derivatives, self.objective = (
            self.trial,
            derivatives,
            objective,
        )
        step = self.direction(derivatives, self.coefficients.ravel())
        self.converged = step is not None and bool(np.abs(step).max() < self.tolerance)
        self.finished = step is None or self.converged
        if not self.finished:
            step_size = min(1.0, self.reach / np.abs(step).max())
            self.trial = self.coefficients + step_size * step.reshape(
                self.coefficients.shape
            )
            self.reach *= 2 if step_size < 1 else 1


def run_solvers(
    blocks: Blocks, solvers: Sequence[NewtonSolver], outcomes: np.ndarray | None = None
) -> None:
    """Run the solvers until all finish or `MAX_PASSES` is reached. `outcomes` optionally remaps label indices."""
    if solvers[0].trial.size > MAX_COEFFICIENTS:
        raise SizeLimitError(
            f"The model has more than {MAX_COEFFICIENTS:,} coefficients; group rare levels first."
        )
    for _ in range(MAX_PASSES):
        running = [solver for solver in solvers if not solver.finished]
        if not running:
            return
        totals = blocks.total(
            partial(_evaluate_trials, [solver.trial for solver in running], outcomes),
            bulky=True,
        )
        for solver, total in zip(running, totals):
            solver.observe(_unpack_derivatives(solver.trial.shape, *total))


def _evaluate_trials(
    trials: list[np.ndarray], outcomes: np.ndarray | None, block: Block
) -> list[tuple]:
    design = SparseDesign(block.numbers, block.slots, trials[0].shape[1] - 1)
    labels = block.labels if outcomes is None else outcomes[block.labels]
    return [
        _compute_derivatives(design, labels, coefficients) for coefficients in trials
    ]


def _compute_derivatives(
    design: SparseDesign, labels: np.ndarray, coefficients: np.ndarray
) -> tuple:
    """Return the loss, its gradient, and the Hessian packed as one upper triangle per pair of classes."""
    n_classes, n_terms = coefficients.shape
    log_probs = log_softmax(design.scores(coefficients), axis=0)
    probs = np.exp(log_probs)
    one_hot_labels = labels == np.arange(n_classes)[:, None]
    upper_mask = np.triu(np.ones((n_terms, n_terms), bool))
    class_pairs = combinations(range(n_classes), 2)
    triangles = [
        design.cross_products(probs[a] * probs[b])[upper_mask] for a, b in class_pairs
    ]
    gradient = np.concatenate(
        [design.sums(residuals) for residuals in probs - one_hot_labels]
    )
    return -log_probs[one_hot_labels].sum(), gradient, triangles


def _unpack_derivatives(
    shape: tuple[int, int],
    loss: float,
    gradient: np.ndarray,
    triangles: list[np.ndarray],
) -> Derivatives:
    n_classes, n_terms = shape
    hessian = np.zeros((*shape, *shape))
    pair_block = np.empty((n_terms, n_terms))
    rows, columns = np.triu_indices(n_terms)
    for (a, b), triangle in zip(combinations(range(n_classes), 2), triangles):
        pair_block[rows, columns] = pair_block[columns, rows] = triangle
        hessian[a, :, b] = hessian[b, :, a] = -pair_block
        hessian[a, :, a] += pair_block
        hessian[b, :, b] += pair_block
    return Derivatives(loss, gradient, hessian.reshape(gradient.size, gradient.size))
