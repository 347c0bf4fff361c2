"""Base classes and shared scoring logic for fitted classifiers."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.evaluation.scores import argmax_class
from blotter.functions.literals import complex_literal
from blotter.models.arrays import to_matrix, to_list_array
from blotter.models.encoding import NUMERIC_COL, INDICES_COL, Encoder
from blotter.operators.bounded import batch_models_by_size
from blotter.session import ship_library

# Maps a batch's numeric features and one-hot indices to its scores. Each array has one row per input row.
Scorer = Callable[[np.ndarray, np.ndarray], np.ndarray]


def score_batches(encoded_df: DataFrame, scorers: Sequence[Scorer]) -> DataFrame:
    """Return one row per input row and scorer, with the scorer's index as `candidate` and its output as `scores`."""
    ship_library(encoded_df.sparkSession)

    @F.arrow_udf("array<array<double>>")
    def score(numeric_features: pa.Array, slots: pa.Array) -> pa.Array:
        batch = to_matrix(numeric_features), to_matrix(slots)
        return to_list_array(np.stack([scorer(*batch) for scorer in scorers], axis=1))

    return encoded_df.select(
        "*",
        F.posexplode_outer(score(NUMERIC_COL, INDICES_COL)).alias(
            "candidate", "scores"
        ),
    )


@dataclass(frozen=True, eq=False)
class Classifier(ABC):
    """A fitted model with its feature encoder and its class labels in code-point order."""

    encoder: Encoder
    classes: list[str]

    scales_numbers: ClassVar[bool] = True

    def encode(self, df: DataFrame) -> DataFrame:
        return self.encoder.encode(df, self.scales_numbers)

    def standalone(self) -> Self:
        """Return this model without any state needed only by other models from the same fit."""
        return self

    @classmethod
    @abstractmethod
    def score_each(cls, models: Sequence[Self], encoded_df: DataFrame) -> DataFrame:
        """Score encoded rows with several models from the same fit in a single scan.

        Returns one row per input row and model, with the model's index as `candidate` and per-class `scores`.
        """

    def _with_probabilities(self, scored_df: DataFrame) -> DataFrame:
        """Convert `scores` to `probabilities`. The default treats the scores as logits and applies softmax."""
        class_indices = range(len(self.classes))
        exp_scores = F.array(
            *[F.expr(f"exp(scores[{c}] - array_max(scores))") for c in class_indices]
        )
        total_sql = " + ".join(f"_odds[{c}]" for c in class_indices)
        probabilities = F.array(
            *[F.expr(f"_odds[{c}] / ({total_sql})") for c in class_indices]
        )
        return scored_df.withColumn("_odds", exp_scores).withColumn(
            "probabilities", probabilities
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the most likely class as `predicted`, its probability as `confidence`, and all class `probabilities`."""
        scored_df = self._with_probabilities(self.score_each([self], self.encode(df)))
        return scored_df.select(
            *df.columns,
            argmax_class(self.classes).alias("predicted"),
            F.array_max("probabilities").alias("confidence"),
            "probabilities",
        )


@dataclass(frozen=True, eq=False)
class BatchClassifier(Classifier):
    """A model that scores each row independently, using NumPy on Arrow batches."""

    @abstractmethod
    def scorer(self) -> Scorer:
        """Return the scoring function sent to executors, capturing only the model state it needs."""

    @classmethod
    def score_each(cls, models: Sequence[Self], encoded_df: DataFrame) -> DataFrame:
        """Score with each model, using multiple scans if the models are too large to fit in one task."""
        scorers = [model.scorer() for model in models]

        def score_model_group(model_range: range) -> DataFrame:
            scored_df = score_batches(
                encoded_df, scorers[model_range.start : model_range.stop]
            )
            return scored_df.withColumn(
                "candidate", F.col("candidate") + model_range.start
            )

        return reduce(
            DataFrame.unionByName, map(score_model_group, batch_models_by_size(scorers))
        )


@dataclass(frozen=True, eq=False)
class AdditiveClassifier(BatchClassifier):
    """A model whose class scores are sums of one term per input, compact enough to be evaluated in the JVM.

    A class's score is its `bias`, plus the dot product of `weights` and the features, plus `curvature` times
    the squared distance from `centre` for each numeric feature. All arrays have one row per class.
    """

    bias: np.ndarray
    weights: np.ndarray
    centre: np.ndarray
    curvature: np.ndarray

    @property
    def _weights_by_slot(self) -> np.ndarray:
        return np.pad(self.weights, ((0, 0), (0, 1)))

    def scorer(self) -> Scorer:
        return self._scores

    def _scores(self, numeric_features: np.ndarray, slots: np.ndarray) -> np.ndarray:
        scores = self.bias[:, None] + self._weights_by_slot.take(slots.T, axis=1).sum(
            axis=1
        )
        for i, x in enumerate(numeric_features.T):
            scores += (
                self.weights[:, [i]] * x
                + self.curvature[:, [i]] * (x - self.centre[:, [i]]) ** 2
            )
        return scores.T

    def _score_column(self, class_index: int) -> Column:
        terms = [f"{self.bias[class_index]}D"]
        for i, (weight, centre, curvature) in enumerate(
            zip(
                self.weights[class_index],
                self.centre[class_index],
                self.curvature[class_index],
            )
        ):
            terms += [f"{weight}D * {NUMERIC_COL}[{i}]"] if weight else []
            terms += (
                [f"{curvature}D * pow({NUMERIC_COL}[{i}] - {centre}D, 2)"]
                if curvature
                else []
            )
        slot_weights = complex_literal(
            self._weights_by_slot[class_index].tolist(), "array<double>"
        )
        indicator_terms = (
            F.get(slot_weights, F.col(INDICES_COL)[i])
            for i in range(len(self.encoder.levels))
        )
        return sum(indicator_terms, F.expr(" + ".join(terms)))

    @classmethod
    def score_each(cls, models: Sequence[Self], encoded_df: DataFrame) -> DataFrame:
        """Score one model with a SQL expression, or several with a UDF, as codegen for a whole search is too costly."""
        if len(models) > 1:
            return super().score_each(models, encoded_df)
        scores = F.array(*map(models[0]._score_column, range(len(models[0].classes))))
        return encoded_df.withColumns({"candidate": F.lit(0), "scores": scores})
