"""Unpenalised multinomial logit with Wald tests and backward elimination."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from blotter.diagnostics.collinearity import Collinearity
from blotter.diagnostics.design import DesignMatrix, get_classes_by_frequency
from blotter.models.blocks import Blocks
from blotter.models.newton import Derivatives, NewtonSolver, run_solvers
from blotter.operators.bounded import create_local_df

log = logging.getLogger(__name__)

SIGNIFICANCE_LEVEL = 0.05
MAX_DROPS = 15
INTERCEPT = "const"

_TOLERANCE = 1e-8
_MIN_P_VALUE = 1e-300

# The information matrix, scaled by its initial diagonal, is treated as singular if an eigenvalue falls below
# this. The likelihood is then flat in that direction: either predictors are collinear, or they perfectly
# separate a class and its coefficients diverge.
_SINGULARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LogitFit:
    """A logit fitted on the predictor indices in `slots`.

    `coefficients` has one row per class and one column per design matrix column, followed by the intercept.
    Only the entries selected by the `free` mask are estimated. `covariance` covers those entries, and is None
    if the likelihood has no unique finite maximum.
    """

    slots: list[int]
    free: np.ndarray
    coefficients: np.ndarray
    covariance: np.ndarray | None
    log_likelihood: float

    @property
    def converged(self) -> bool:
        return self.covariance is not None

    def wald_tests(self) -> np.ndarray:
        """Return the estimate, standard error, z-score and two-sided p-value for each entry of `coefficients`."""
        wald_stats = np.full((*self.free.shape, 4), np.nan)
        if self.converged:
            estimates = self.coefficients[self.free]
            std_errors = np.sqrt(self.covariance.diagonal())
            z = estimates / std_errors
            p_values = np.array([math.erfc(abs(value) / math.sqrt(2)) for value in z])
            wald_stats[self.free] = np.column_stack(
                [
                    estimates,
                    std_errors,
                    z,
                    np.where(p_values < _MIN_P_VALUE, 0, p_values),
                ]
            )
        return wald_stats

    def start_without(self, slot: int) -> np.ndarray:
        """Return warm-start coefficients for a refit without the predictor at `slot`.

        They maximise the quadratic approximation of the log-likelihood with that predictor fixed at 0.
        """
        drop_mask = np.nonzero(self.free)[1] == slot
        estimates = self.coefficients[self.free]
        cross_cov = self.covariance[:, drop_mask]
        warm_start = np.zeros(self.free.shape)
        warm_start[self.free] = estimates - cross_cov @ np.linalg.solve(
            cross_cov[drop_mask], estimates[drop_mask]
        )
        warm_start[:, slot] = 0
        return warm_start


def maximize_likelihood(
    blocks: Blocks,
    initial_coefs: np.ndarray,
    reference_idx: int,
    slots: Sequence[int],
    outcomes: np.ndarray | None = None,
) -> LogitFit:
    """Estimate the intercepts and the coefficients of `slots` for every class except the reference class."""
    free_mask = np.zeros(initial_coefs.shape, bool)
    free_mask[:, [*slots, -1]] = True
    free_mask[reference_idx] = False
    flat_mask, scale = free_mask.ravel(), None

    def newton_step(derivatives: Derivatives, _: np.ndarray) -> np.ndarray | None:
        nonlocal scale
        information = derivatives.hessian[np.ix_(flat_mask, flat_mask)]
        if scale is None:
            scale = np.sqrt(information.diagonal()).clip(min=1e-100)
        try:
            np.linalg.cholesky(
                information / np.outer(scale, scale)
                - _SINGULARITY_TOLERANCE * np.eye(len(scale))
            )
        except np.linalg.LinAlgError:
            return None
        step = np.zeros(len(flat_mask))
        step[flat_mask] = np.linalg.solve(information, -derivatives.gradient[flat_mask])
        return step

    solver = NewtonSolver(initial_coefs, newton_step, _TOLERANCE)
    run_solvers(blocks, [solver], outcomes)
    covariance = (
        np.linalg.inv(solver.derivatives.hessian[np.ix_(flat_mask, flat_mask)])
        if solver.converged
        else None
    )
    return LogitFit(
        list(slots),
        free_mask,
        solver.coefficients,
        covariance,
        -float(solver.derivatives.loss),
    )


def fit_logit(
    design: DesignMatrix,
    blocks: Blocks,
    slots: Sequence[int] | None = None,
    initial_coefs: np.ndarray | None = None,
) -> LogitFit:
    """Fit the logit on the predictors in `slots` (default: all), with the majority class as the reference."""
    classes = design.data.classes
    n_predictors = design.encoder.width
    return maximize_likelihood(
        blocks,
        (
            np.zeros((len(classes), n_predictors + 1))
            if initial_coefs is None
            else initial_coefs
        ),
        classes.index(get_classes_by_frequency(design.data)[0]),
        range(n_predictors) if slots is None else slots,
    )


def build_coefficient_table(
    spark: SparkSession, design: DesignMatrix, fit: LogitFit
) -> DataFrame:
    """Return each estimated coefficient with its Wald test. The statistics are null if the fit did not converge."""
    names = [*design.predictors, INTERCEPT]
    reference_class = get_classes_by_frequency(design.data)[0]
    wald_stats = fit.wald_tests()
    rows = [
        (
            names[slot],
            f"{design.data.classes[class_idx]} vs {reference_class}",
            *(wald_stats[class_idx, slot] if fit.converged else [None] * 4),
            fit.converged,
        )
        for class_idx, slot in np.argwhere(fit.free)
    ]
    return create_local_df(
        spark,
        rows,
        "feature string, class_vs_reference string, coef double, std_err double, z double, p_value double,"
        " converged boolean",
    )


def build_model_summary(
    spark: SparkSession, design: DesignMatrix, fit: LogitFit
) -> DataFrame:
    """Return one row of goodness-of-fit statistics, relative to the intercept-only (null) model."""
    data, n_params = design.data, int(fit.free.sum())
    null_log_likelihood = sum(
        size * math.log(size / data.n_rows) for size in data.class_sizes.values()
    )
    summary = {
        "reference_class string": get_classes_by_frequency(data)[0],
        "n_rows bigint": data.n_rows,
        "predictors_initial int": len(design.predictors),
        "predictors_used int": len(fit.slots),
        "converged boolean": fit.converged,
        "log_likelihood double": fit.log_likelihood,
        "null_log_likelihood double": null_log_likelihood,
        "pseudo_r_squared double": (
            1 - fit.log_likelihood / null_log_likelihood
            if null_log_likelihood
            else None
        ),
        "likelihood_ratio double": 2 * (fit.log_likelihood - null_log_likelihood),
        "degrees_of_freedom int": n_params - (len(data.classes) - 1),
    }
    return create_local_df(spark, [summary.values()], ", ".join(summary))


@dataclass(frozen=True)
class EliminationResult:
    """The steps of a backward elimination and the final fit on the remaining predictors."""

    steps: list[tuple]
    fit: LogitFit

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = "iteration int, action string, feature_dropped string, best_p_value double, vif double"
        return create_local_df(spark, self.steps, schema).coalesce(1)


def eliminate_backward(
    design: DesignMatrix,
    blocks: Blocks,
    collinearity: Collinearity,
    significance: float = SIGNIFICANCE_LEVEL,
    max_drops: int = MAX_DROPS,
) -> EliminationResult:
    """Drop the least significant predictor and refit, until all are significant or `max_drops` is reached.

    Predictors are ranked by their minimum p-value across classes. If a refit fails to converge, the error is
    logged and the last converged fit is kept.
    """
    fit, steps = fit_logit(design, blocks), []
    if not fit.converged:
        log.error(
            "The logit on all predictors has no single finite maximum, so none is dropped"
        )
    while fit.converged and fit.free[:, fit.slots].any() and len(steps) < max_drops:
        min_p_values = dict(
            zip(fit.slots, np.nanmin(fit.wald_tests()[:, fit.slots, 3], axis=0))
        )
        drop_slot = min(
            fit.slots, key=lambda slot: (-min_p_values[slot], design.predictors[slot])
        )
        if min_p_values[drop_slot] < significance:
            steps.append((len(steps) + 1, "STOP - all significant", None, None, None))
            break
        name = design.predictors[drop_slot]
        vif = collinearity.factors(fit.slots)[drop_slot]
        steps.append((len(steps) + 1, "DROP", name, min_p_values[drop_slot], vif))
        refit = fit_logit(
            design,
            blocks,
            [s for s in fit.slots if s != drop_slot],
            fit.start_without(drop_slot),
        )
        if not refit.converged:
            log.error(
                "The logit without %s failed to converge; keeping the fit before it",
                name,
            )
            break
        fit = refit
    return EliminationResult(steps, fit)
