"""Gaussian naive Bayes over all encoded features, including one-hot indicators.

Spark ML's implementation hard-codes variance smoothing, the only hyperparameter worth tuning here. The class
statistics are computed in a single aggregation and reused for every smoothing value.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.models.classifier import AdditiveClassifier
from blotter.models.encoding import NUMERIC_COL, INDICES_COL, Encoder
from blotter.models.training_set import TrainingSet
from blotter.operators.bounded import create_local_df


@dataclass(frozen=True)
class NaiveBayesParams:
    """Hyperparameters for naive Bayes.

    `var_smoothing` times the largest feature variance is added to every variance.
    """

    var_smoothing: float = 1e-9


@dataclass(frozen=True)
class ClassStatistics:
    """Class priors, and the per-class mean and population variance of every feature."""

    encoder: Encoder
    classes: list[str]
    priors: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def smoothed_variances(self, params: NaiveBayesParams) -> np.ndarray:
        total_variances = self.priors @ (
            self.variances + (self.means - self.priors @ self.means) ** 2
        )
        return self.variances + params.var_smoothing * (total_variances.max() or 1.0)

    def classifier(self, params: NaiveBayesParams) -> AdditiveClassifier:
        """Build an additive classifier that computes the unnormalised log posterior.

        The bias assumes every indicator is 0, and an indicator's weight is the correction applied when it is 1.
        """
        variances = self.smoothed_variances(params)
        is_numeric = np.arange(self.encoder.width) < len(self.encoder.numbers)
        zero_indicator_terms = np.where(is_numeric, 0, self.means**2 / variances)
        return AdditiveClassifier(
            self.encoder,
            self.classes,
            bias=np.log(self.priors)
            - (np.log(2 * np.pi * variances) + zero_indicator_terms).sum(axis=1) / 2,
            weights=np.where(is_numeric, 0, (self.means - 0.5) / variances),
            centre=self.means[:, is_numeric],
            curvature=-0.5 / variances[:, is_numeric],
        )

    def to_frame(self, spark: SparkSession, params: NaiveBayesParams) -> DataFrame:
        variances = self.smoothed_variances(params)
        rows = [
            (
                label,
                feature,
                self.priors[class_idx],
                self.means[class_idx, feature_idx],
                variances[class_idx, feature_idx],
            )
            for class_idx, label in enumerate(self.classes)
            for feature_idx, feature in enumerate(self.encoder.features)
        ]
        schema = "category string, feature string, prior double, mean double, variance double"
        return create_local_df(spark, rows, schema)


def compute_class_statistics(train: TrainingSet) -> ClassStatistics:
    """Compute class priors and per-class feature means and variances.

    Only numeric values and active indicators are aggregated. The implicit zeros are accounted for on the driver.
    """
    train.require_rows()
    encoder = train.encoder
    stack_args = [f"{i}, {NUMERIC_COL}[{i}]" for i in range(len(encoder.numbers))]
    stack_args += [f"{INDICES_COL}[{i}], 1D" for i in range(len(encoder.levels))]
    stacked_df = encoder.encode(train.rows).select(
        train.label_index().alias("label"),
        F.expr(f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (slot, value)"),
    )
    moments_df = stacked_df.groupBy("label", "slot").agg(
        F.count("*"), F.avg("value"), F.var_pop("value")
    )

    class_counts = np.array(list(train.class_sizes.values()))
    means, variances = np.zeros((2, len(class_counts), encoder.width))
    for label, feature_idx, count, mean, variance in moments_df.collect():
        fraction = count / class_counts[label]
        means[label, feature_idx] = fraction * mean
        variances[label, feature_idx] = fraction * (variance + (1 - fraction) * mean**2)
    return ClassStatistics(
        encoder, train.classes, class_counts / class_counts.sum(), means, variances
    )


def fit_bayes(
    train: TrainingSet, candidates: Sequence[NaiveBayesParams]
) -> list[AdditiveClassifier]:
    statistics = compute_class_statistics(train)
    return [statistics.classifier(params) for params in candidates]
