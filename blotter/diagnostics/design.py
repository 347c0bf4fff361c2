"""Design matrix for the explanatory logit, built from all labelled rows."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.literals import complex_literal
from blotter.models.blocks import Blocks
from blotter.models.encoding import Encoder, fit_encoder
from blotter.models.training_set import KEY, TrainingSet
from blotter.settings import TARGET

_SAFE_CHARACTERS = str.maketrans(" /-", "___", ",()'")


def get_classes_by_frequency(data: TrainingSet) -> list[str]:
    """Return the classes by descending frequency, with ties in code-point order.

    The first class is the logit's reference class.
    """
    return sorted(data.classes, key=lambda label: -data.class_sizes[label])


@dataclass(frozen=True)
class DesignMatrix:
    """Standardised numeric features and dummy-encoded categorical features.

    The first level of each categorical feature is dropped to keep its indicators linearly independent.
    """

    data: TrainingSet

    @cached_property
    def encoder(self) -> Encoder:
        data = self.data
        full_encoder = fit_encoder(
            data.tally, data.n_rows, data.numbers, data.texts, sample_deviation=True
        )
        return replace(
            full_encoder,
            levels={
                column: levels[1:] for column, levels in full_encoder.levels.items()
            },
        )

    @cached_property
    def predictors(self) -> list[str]:
        """A unique, formula-safe name for each design matrix column."""
        names: dict[str, None] = {}
        for feature in self.encoder.features:
            name = feature.translate(_SAFE_CHARACTERS)
            while name in names:
                name += "_"
            names[name] = None
        return list(names)

    def blocks(self) -> Blocks:
        return Blocks(self.data, self.encoder.encode(self.data.rows))

    def to_frame(self) -> DataFrame:
        """Return each row's standardised numeric features and the names of its active `indicators`."""
        names = complex_literal(self.predictors, "array<string>")
        indicators = F.transform(
            self.encoder.hot_slots(), lambda slot: names[slot]
        ).alias("indicators")
        encoded_df = self.encoder.encode(self.data.rows)
        return encoded_df.select(KEY, TARGET, *self.encoder.named_numbers(), indicators)
