"""Multicollinearity diagnostics: pairwise correlations and variance inflation factors (VIF)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from blotter.diagnostics.design import DesignMatrix
from blotter.models.arrays import SparseDesign
from blotter.models.blocks import Block, Blocks
from blotter.models.newton import MAX_COEFFICIENTS
from blotter.models.training_set import TrainingSet
from blotter.operators.bounded import SizeLimitError, create_local_df
from blotter.operators.correlation import pairwise_correlations

STRONG_CORRELATION = 0.7
PROBLEMATIC = "PROBLEMATIC"

# A VIF at or above this value means at least 99.9999% of the variance is explained, and is reported as infinite.
_PERFECT_COLLINEARITY_VIF = 1e6


def correlation_flags(
    data: TrainingSet, limit: float = STRONG_CORRELATION
) -> DataFrame:
    """Return the pairwise correlations of the numeric features, `flagged` where |r| exceeds `limit`."""
    return pairwise_correlations(data.rows, data.numbers).selectExpr(
        "earlier AS feature_a",
        "later AS feature_b",
        "n",
        "r",
        f"coalesce(abs(r) > {limit}D, false) AS flagged",
    )


def classify_vif(vif: float | None) -> str:
    if vif is None:
        return "N/A"
    return "OK" if vif < 5 else "Investigate" if vif < 10 else PROBLEMATIC


@dataclass(frozen=True)
class Collinearity:
    """The predictors' scatter matrix (centred cross products), used to compute the VIFs of any subset."""

    predictors: list[str]
    scatter: np.ndarray

    @classmethod
    def measure(cls, design: DesignMatrix, blocks: Blocks) -> "Collinearity":
        if design.encoder.width > MAX_COEFFICIENTS:
            raise SizeLimitError(
                f"Inverting more than {MAX_COEFFICIENTS:,} predictors is too much; group rare levels first."
            )
        gram_matrix = blocks.total(partial(_cross_products, design.encoder.width))
        column_sums = gram_matrix[-1, :-1]
        n_rows = gram_matrix[-1, -1]
        return cls(
            design.predictors,
            gram_matrix[:-1, :-1] - np.outer(column_sums, column_sums) / n_rows,
        )

    def factors(self, slots: Sequence[int] | None = None) -> dict[int, float | None]:
        """Return the VIF of each predictor index in `slots` (default: all), or None for constant predictors.

        VIFs are the diagonal of the inverse correlation matrix. Inverting by eigendecomposition ensures that an
        exact linear dependence only affects the predictors involved in it.
        """
        slots = range(len(self.predictors)) if slots is None else slots
        non_constant = [slot for slot in slots if self.scatter[slot, slot] > 0]
        norms = np.sqrt(self.scatter.diagonal()[non_constant])
        eigvals, eigvecs = np.linalg.eigh(
            self.scatter[np.ix_(non_constant, non_constant)] / np.outer(norms, norms)
        )
        inverse_diagonal = (
            (eigvecs**2 / np.maximum(eigvals, 1e-15)).sum(axis=1).clip(min=1)
        )
        vifs = np.where(
            inverse_diagonal < _PERFECT_COLLINEARITY_VIF, inverse_diagonal, math.inf
        )
        return dict.fromkeys(slots) | dict(zip(non_constant, vifs.tolist()))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return each predictor with its VIF and severity flag, sorted by descending VIF."""
        sorted_vifs = sorted(self.factors().items(), key=lambda item: -(item[1] or 0))
        rows = [
            (self.predictors[slot], vif, classify_vif(vif)) for slot, vif in sorted_vifs
        ]
        return create_local_df(
            spark, rows, "feature string, vif double, flag string"
        ).coalesce(1)


def _cross_products(width: int, block: Block) -> np.ndarray:
    return SparseDesign(block.numbers, block.slots, width).cross_products(
        np.ones(len(block.labels))
    )
