"""Scored held-out rows, the input to all evaluation metrics."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.literals import complex_literal
from blotter.settings import CATEGORIES, TARGET

RUN_KEY = ("model_key", "run_kind")


def argmax_class(classes: Sequence[str], scores_col: str = "probabilities") -> Column:
    """Return the class with the highest score in the array column `scores_col`, taking the first on ties."""
    return complex_literal(classes, "array<string>")[
        F.expr(f"int(array_position({scores_col}, array_max({scores_col}))) - 1")
    ]


@dataclass(frozen=True)
class Scores:
    """Scored rows with the `RUN_KEY` columns, the true label, and `probabilities` in the order of `classes`."""

    table: DataFrame
    classes: Sequence[str]

    @classmethod
    def from_columns(
        cls, df: DataFrame, classes: Sequence[str] = CATEGORIES
    ) -> "Scores":
        """Build from a DataFrame with one probability column per class, such as `p_violent`."""
        probabilities = F.array(*[f"p_{label.lower()}" for label in classes])
        return cls(df.withColumn("probabilities", probabilities), classes)

    @property
    def labels(self) -> Column:
        return complex_literal(self.classes, "array<string>")

    @property
    def rows(self) -> DataFrame:
        """The rows that can be evaluated: those whose true label is in `classes`."""
        return self.table.filter(F.col(TARGET).isin(list(self.classes)))

    @property
    def against_rest(self) -> DataFrame:
        """One-vs-rest view: a row per input row and `class_label`, with its `score` and a true-class flag `hit`."""
        exploded_df = self.rows.select(
            *RUN_KEY, TARGET, F.posexplode("probabilities").alias("position", "score")
        )
        label = self.labels[F.col("position")]
        return exploded_df.select(
            *RUN_KEY,
            label.alias("class_label"),
            "score",
            (label == F.col(TARGET)).alias("hit"),
        )
