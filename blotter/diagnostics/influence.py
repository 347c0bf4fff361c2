"""Detect influential observations using Pregibon's (1981) one-step approximation of Cook's distance.

The measure is defined for binary outcomes, so it is computed on an auxiliary one-vs-rest logit for the second
most frequent class.
"""

import logging
from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.diagnostics.design import DesignMatrix, get_classes_by_frequency
from blotter.diagnostics.logit import maximize_likelihood
from blotter.functions.numbers import nullify_non_finite
from blotter.models.arrays import to_matrix, to_list_array
from blotter.models.blocks import Blocks
from blotter.models.encoding import NUMERIC_COL, INDICES_COL
from blotter.settings import TARGET

log = logging.getLogger(__name__)


def find_influential_rows(
    design: DesignMatrix, blocks: Blocks, slots: Sequence[int] | None = None
) -> DataFrame:
    """Return the rows whose `cooks_distance` exceeds 4 / n, with their `leverage`; empty if the fit fails."""
    return filter_flagged_rows(compute_row_influence(design, blocks, slots))


def filter_flagged_rows(influence_df: DataFrame) -> DataFrame:
    return influence_df.filter("flagged").drop("threshold", "flagged")


def compute_row_influence(
    design: DesignMatrix, blocks: Blocks, slots: Sequence[int] | None = None
) -> DataFrame:
    """Add `cooks_distance` and `leverage` to every row, `flagged` where the distance exceeds `threshold` (4 / n).

    Returns an empty DataFrame if the fit does not converge.
    """
    data, encoder = design.data, design.encoder
    slots = list(range(encoder.width) if slots is None else slots)
    positive_class = get_classes_by_frequency(data)[:2][-1]
    outcomes = np.array([label == positive_class for label in data.classes], np.int32)
    fit = maximize_likelihood(
        blocks, np.zeros((2, encoder.width + 1)), 0, slots, outcomes
    )
    df = nullify_non_finite(data.rows)
    threshold = F.lit(4 / data.n_rows)
    flag_columns = {
        "threshold": threshold,
        "flagged": F.zeroifnull("cooks_distance") > threshold,
    }
    if not fit.converged:
        log.error(
            "The auxiliary logit of %r has no single finite maximum, so no rows are flagged",
            positive_class,
        )
        placeholder_df = df.selectExpr(
            "*", "double(NULL) AS cooks_distance", "double(NULL) AS leverage"
        )
        return placeholder_df.withColumns(flag_columns).filter("false")

    # Index `encoder.width` is a padding slot that stays zero, so the intercept goes after it.
    intercept_idx = encoder.width + 1
    coefficients = np.zeros(intercept_idx + 1)
    covariance = np.zeros((intercept_idx + 1, intercept_idx + 1))
    coefficients[[*slots, intercept_idx]] = fit.coefficients[fit.free]
    covariance[np.ix_([*slots, intercept_idx], [*slots, intercept_idx])] = (
        fit.covariance
    )

    @F.arrow_udf("array<double>")
    def predict_udf(numeric: pa.Array, indices: pa.Array) -> pa.Array:
        return to_list_array(
            _log_odds_and_variance(
                coefficients, covariance, to_matrix(numeric), to_matrix(indices)
            )
        )

    # Mark the UDF non-deterministic so that Catalyst doesn't evaluate it again for a downstream filter.
    leverage_df = (
        encoder.encode(df)
        .withColumns(
            {
                "_fit": predict_udf.asNondeterministic()(NUMERIC_COL, INDICES_COL),
                "_y": F.col(TARGET) == positive_class,
            }
        )
        .selectExpr("*", "1 / (1 + exp(-_fit[0])) AS _p", "_fit[1] AS _variance")
        .selectExpr("*", "_p * (1 - _p) * _variance AS leverage")
    )
    distance_expr = f"try_divide(pow(int(_y) - _p, 2) * _variance, {len(slots) + 1} * pow(1 - leverage, 2))"
    influence_df = leverage_df.selectExpr(
        *df.columns, f"{distance_expr} AS cooks_distance", "leverage"
    )
    return influence_df.withColumns(flag_columns)


def _log_odds_and_variance(
    coefficients: np.ndarray,
    covariance: np.ndarray,
    numeric: np.ndarray,
    indices: np.ndarray,
) -> np.ndarray:
    """Compute x'b and x'Vx per row from its sparse entries: one per input feature, plus the intercept."""
    entries = [
        *enumerate(numeric.T),
        *((one_hot_idx, 1.0) for one_hot_idx in indices.T),
        (-1, 1.0),
    ]
    log_odds = sum(x * coefficients[i] for i, x in entries)
    variance = sum(
        x * y * covariance[i, j] for (i, x), (j, y) in product(entries, repeat=2)
    )
    return np.column_stack([log_odds, variance])
