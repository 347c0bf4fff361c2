"""Multinomial logistic regression with an L1 or L2 penalty."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import functions as F

from blotter.models import newton
from blotter.models.blocks import Blocks
from blotter.models.classifier import AdditiveClassifier
from blotter.models.encoding import INDICES_COL
from blotter.models.newton import Derivatives, NewtonSolver, run_solvers
from blotter.models.training_set import TrainingSet

log = logging.getLogger(__name__)

TOLERANCE = 1e-4


@dataclass(frozen=True)
class LogisticParams:
    """Hyperparameters for logistic regression.

    The objective is `c` times the summed log loss plus the penalty. Intercepts are not penalised.
    'l1' is the sum of absolute coefficients and 'l2' is half the sum of their squares.
    """

    c: float = 1.0
    penalty: str = "l2"

    def __post_init__(self) -> None:
        if self.penalty not in ("l1", "l2"):
            raise ValueError(f"Unknown penalty {self.penalty!r}; use 'l1' or 'l2'.")


def fit_logistic(
    train: TrainingSet, candidates: Sequence[LogisticParams]
) -> list[AdditiveClassifier]:
    """Fit one logistic regression model per candidate.

    Uses Newton's method, falling back to Spark ML's quasi-Newton solvers when a dense Hessian would be too
    large. The objective is convex, so both converge to the same optimum.
    """
    encoder = train.encoder
    n_classes = len(train.classes)
    fit = (
        _fit_newton
        if n_classes * (encoder.width + 1) <= newton.MAX_COEFFICIENTS
        else _fit_quasi_newton
    )
    zeros = np.zeros((n_classes, len(encoder.numbers)))
    return [
        AdditiveClassifier(encoder, train.classes, w[:, -1], w[:, :-1], zeros, zeros)
        for w in fit(train, candidates)
    ]


def _fit_quasi_newton(
    train: TrainingSet, candidates: Sequence[LogisticParams]
) -> list[np.ndarray]:
    encoder = train.encoder
    level_cols, offset = [], len(encoder.numbers)
    for position, (name, levels) in enumerate(encoder.levels.items()):
        level_cols.append(
            (F.col(INDICES_COL)[position] - offset).alias(f"{name}_level")
        )
        offset += len(levels)
    df = encoder.encode(train.rows).select(
        train.label_index().alias("label"), *encoder.named_numbers(), *level_cols
    )
    stages = [
        OneHotEncoder(inputCol=f"{name}_level", outputCol=name, dropLast=False)
        for name in encoder.levels
    ]
    assembler = VectorAssembler(inputCols=encoder.inputs, outputCol="features")
    features_df = Pipeline(stages=[*stages, assembler]).fit(df).transform(df)

    def fit(params: LogisticParams) -> np.ndarray:
        model = LogisticRegression(
            family="multinomial",
            regParam=1 / (params.c * train.n_rows),
            elasticNetParam=float(params.penalty == "l1"),
            standardization=False,
            tol=1e-10,
            maxIter=1_000,
        ).fit(features_df)
        return np.column_stack(
            [
                model.coefficientMatrix.toArray(),
                np.nan_to_num(model.interceptVector.toArray()),
            ]
        )

    return [fit(params) for params in candidates]


def _fit_newton(
    train: TrainingSet, candidates: Sequence[LogisticParams]
) -> list[np.ndarray]:
    """Fit all candidates with Newton's method, sharing each pass over the data."""
    encoder = train.encoder
    with Blocks(train, encoder.encode(train.rows)) as blocks:
        start = np.zeros((len(train.classes), encoder.width + 1))
        start[:, -1] = np.log(
            [size / train.n_rows for size in train.class_sizes.values()]
        )
        solvers = [_create_solver(params, start) for params in candidates]
        run_solvers(blocks, solvers)

    for params, solver in zip(candidates, solvers):
        if not solver.converged:
            log.warning("%s stopped before it converged", params)
    return [solver.coefficients for solver in solvers]


def _create_solver(params: LogisticParams, start: np.ndarray) -> NewtonSolver:
    strength = np.full(start.shape, 1 / params.c)
    strength[:, -1] = 0
    # Intercepts are only identifiable up to a constant, so hold the first one fixed.
    movable = np.ones(start.shape, bool)
    movable[0, -1] = False
    if params.penalty == "l1":
        step_fn, penalty_fn = _lasso_step, np.abs
    else:
        step_fn, penalty_fn = _ridge_step, lambda coefficients: coefficients**2 / 2
    direction = partial(step_fn, strength.ravel(), movable.ravel())
    return NewtonSolver(
        start,
        direction,
        TOLERANCE,
        lambda coefficients: (strength * penalty_fn(coefficients)).sum(),
    )


def _newton_step(
    hessian: np.ndarray, gradient: np.ndarray, active: np.ndarray
) -> np.ndarray:
    step = np.zeros(len(gradient))
    step[active] = np.linalg.solve(hessian[active][:, active], -gradient[active])
    return step


def _ridge_step(
    strength: np.ndarray, movable: np.ndarray, at: Derivatives, start: np.ndarray
) -> np.ndarray:
    return _newton_step(
        at.hessian + np.diag(strength), at.gradient + strength * start, movable
    )


def _lasso_step(
    strength: np.ndarray, movable: np.ndarray, at: Derivatives, start: np.ndarray
) -> np.ndarray:
    """Return the step that minimises the quadratic approximation of the loss plus the L1 penalty.

    Uses an active-set method. With signs fixed the subproblem is quadratic, so each iteration moves towards
    its minimum, stopping early if a coefficient reaches zero. At that minimum, zero coefficients whose
    absolute gradient exceeds the penalty strength enter the active set.
    """
    # A categorical feature's one-hot columns are collinear with the intercept, so damp the Hessian to make it invertible.
    hessian = at.hessian + np.diag(1e-4 * strength.max() + 1e-10 * np.diag(at.hessian))
    penalised = strength > 0
    coefs, at_minimum = start.copy(), False
    for _ in range(10 * len(start)):
        gradient = at.gradient + hessian @ (coefs - start)
        entering = (
            at_minimum
            & penalised
            & (coefs == 0)
            & (np.abs(gradient) > strength * (1 + 1e-6))
        )
        if at_minimum and not entering.any():
            break
        signs = np.where(entering, -np.sign(gradient), np.sign(coefs))
        while True:
            active = movable & (~penalised | (coefs != 0) | entering)
            step = _newton_step(hessian, gradient + strength * signs, active)
            wrong_sign = entering & (step * signs < 0)
            if not wrong_sign.any():
                break
            entering &= ~wrong_sign
        shrinking = penalised & (step * coefs < 0)
        zero_crossings = np.divide(
            -coefs, step, out=np.full(len(step), np.inf), where=shrinking
        )
        step_size = min(1.0, zero_crossings.min())
        coefs = np.where(zero_crossings <= step_size, 0.0, coefs + step_size * step)
        at_minimum = step_size == 1.0
    return coefs - start
