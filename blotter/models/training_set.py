"""Labelled rows to learn from, with the facts about them that every model needs."""

import math
import threading
from collections.abc import Callable
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.literals import complex_literal
from blotter.models.encoding import Encoder, fit_encoder, count_input_values
from blotter.operators.bounded import collect_bounded
from blotter.operators.splits import stratified_folds, validation_split
from blotter.settings import (
    NUMERIC_FEATURES,
    SEED,
    TARGET,
    CATEGORICAL_FEATURES,
    VALIDATION_FRACTION,
)
from blotter.sources.tables import (
    MissingInput,
    has_columns,
    get_existing_columns,
    require_columns,
)

KEY = "row_index"
MAX_CLASSES = 1_000
MAX_PARTITION_ROWS = 500_000


def select_model_inputs(features: DataFrame, key: str = KEY) -> DataFrame:
    """Narrow a feature table to its key (renamed to `KEY`), the category and the model inputs that it has."""
    require_columns(features, [key, TARGET], "feature table")
    wanted = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
    inputs = [
        column
        for column in wanted
        if has_columns(features, [column], f"model input {column}")
    ]
    if not inputs:
        raise MissingInput(
            f"The feature table has none of the model inputs {', '.join(wanted)}."
        )
    return features.select(F.col(key).alias(KEY), TARGET, *inputs)


def choose_num_partitions(n_rows: int) -> int:
    """Into how many partitions to cut training rows.

    Each partition sends a partial result per pass, so small tables get about the square root of their size
    in thousands. The number follows from the data, not the cluster, so a model is the same everywhere.
    """
    balanced = 2 ** round(math.log2(max(n_rows / 1024, 4)) / 2)
    return max(balanced, math.ceil(n_rows / MAX_PARTITION_ROWS))


def _once(method: Callable) -> Callable:
    """Remember a method's result per object and arguments. Threads wait for it rather than repeat the work."""

    @wraps(method)
    def remembered(self: object, *arguments: Any) -> Any:
        memory = vars(self).setdefault("_memory", {})
        lock, result = memory.setdefault(
            (method.__name__, arguments), (threading.Lock(), [])
        )
        with lock:
            if not result:
                result.append(method(self, *arguments))
        return result[0]

    return remembered


@dataclass(frozen=True)
class TrainingSet:
    """`rows` has a unique `KEY`, a category that is never null, and inputs. It is read many times.

    `known_tally` spares a scan where the rows' inputs and categories have been tallied already.
    """

    rows: DataFrame
    seed: int = SEED
    known_tally: DataFrame | None = None
    validation_share: Fraction = VALIDATION_FRACTION

    @property
    @_once
    def class_sizes(self) -> dict[str, int]:
        """The rows per class, in code-point order."""
        if self.known_tally is None:
            sizes = self.rows.groupBy(TARGET).count()
        else:
            sizes = (
                self.known_tally.filter(F.col("column_name") == TARGET)
                .groupBy("level")
                .sum("count")
            )
        return dict(sorted(collect_bounded(sizes, MAX_CLASSES, "classes")))

    @property
    def classes(self) -> list[str]:
        return list(self.class_sizes)

    @property
    def n_rows(self) -> int:
        return sum(self.class_sizes.values())

    @property
    def numbers(self) -> list[str]:
        return get_existing_columns(self.rows, NUMERIC_FEATURES)

    @property
    def texts(self) -> list[str]:
        return get_existing_columns(self.rows, CATEGORICAL_FEATURES)

    @property
    @_once
    def tally(self) -> DataFrame:
        return (
            count_input_values(self.rows, self.numbers, self.texts)
            if self.known_tally is None
            else self.known_tally
        )

    @property
    @_once
    def encoder(self) -> Encoder:
        return fit_encoder(self.tally, self.n_rows, self.numbers, self.texts)

    @property
    @_once
    def carved(self) -> DataFrame:
        """The rows with their `role`: 'fit', or 'validation' for those held back for early stopping."""
        return validation_split(self.rows, KEY, self.validation_share, self.seed)

    @_once
    def folds(self, n_folds: int) -> list[tuple["TrainingSet", DataFrame]]:
        """For each stratified fold, the rows outside it to fit on, and its own rows."""
        dealt = stratified_folds(self.rows, KEY, n_folds, self.seed)
        tally = count_input_values(dealt, self.numbers, [*self.texts, TARGET], ["fold"])
        return [
            (
                replace(
                    self, rows=dealt.filter(~held), known_tally=tally.filter(~held)
                ),
                self.spread(dealt.filter(held)),
            )
            for held in (F.col("fold") == fold for fold in range(n_folds))
        ]

    def spread(self, rows: DataFrame, key: str = KEY) -> DataFrame:
        """Partition these or related rows for model work, which costs much more per byte than a scan."""
        return rows.repartition(choose_num_partitions(self.n_rows), key)

    def label_index(self) -> Column:
        """The position of a row's category among `classes`."""
        positions = {label: position for position, label in enumerate(self.classes)}
        return complex_literal(positions, "map<string,int>")[F.col(TARGET)]

    def require_rows(self) -> None:
        if not self.n_rows:
            raise MissingInput("There are no labelled training rows.")


def build_train_test(
    sided: DataFrame, seed: int = SEED, validation_share: Fraction = VALIDATION_FRACTION
) -> tuple[TrainingSet, DataFrame]:
    """The training set and the test rows of labelled rows with a `split`."""
    train, test = (
        sided.filter(F.col("split") == side).drop("split") for side in ("train", "test")
    )
    return TrainingSet(train, seed, validation_share=validation_share), test
