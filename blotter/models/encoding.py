"""Feature preprocessing: imputation, scaling and one-hot encoding, fitted on the training data only.

Encoded rows are sparse: `NUMERIC_COL` holds the numeric features, and `INDICES_COL` holds the slot (feature index)
of the active indicator for each categorical input. Levels unseen in training map to an extra slot after the last
feature.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from blotter.functions.literals import complex_literal
from blotter.functions.numbers import finite_or_null
from blotter.operators.bounded import collect_bounded, create_local_df
from blotter.operators.quantiles import summarize_value_counts
from blotter.session import run_in_parallel
from blotter.sources.storage import materialize

NUMERIC_COL = "_numbers"
INDICES_COL = "_slots"
MISSING_LEVEL = "Missing"

NUM_QUANTILE_BINS = 256
MAX_LEVELS = 20_000


@dataclass(frozen=True)
class NumericInputStats:
    """A numeric input's median, its mean and standard deviation after imputation, and quantiles for tree splits."""

    name: str
    fill: float = 0.0
    mean: float = 0.0
    scale: float = 1.0
    quantiles: Sequence[float] = ()


@dataclass(frozen=True)
class Encoder:
    """A fitted feature encoder: numeric input statistics, and each categorical input's levels in code-point order."""

    numbers: list[NumericInputStats]
    levels: dict[str, list[str]]

    @classmethod
    def from_dict(cls, fields: dict) -> "Encoder":
        return cls(
            [NumericInputStats(**stats) for stats in fields["numbers"]],
            fields["levels"],
        )

    @property
    def inputs(self) -> list[str]:
        return [*(stats.name for stats in self.numbers), *self.levels]

    @property
    def indicators(self) -> list[tuple[str, str]]:
        """The input column and level of each one-hot indicator, in slot order."""
        return [
            (column, level)
            for column, levels in self.levels.items()
            for level in levels
        ]

    @property
    def features(self) -> list[str]:
        """The feature names, in slot order."""
        indicator_names = (f"{column}_{level}" for column, level in self.indicators)
        return [*(stats.name for stats in self.numbers), *indicator_names]

    @property
    def width(self) -> int:
        return len(self.numbers) + sum(map(len, self.levels.values()))

    def encode(self, df: DataFrame, scaled: bool = True) -> DataFrame:
        """Add the `NUMERIC_COL` and `INDICES_COL` columns."""
        numeric_features = [
            F.coalesce(finite_or_null(stats.name), F.lit(stats.fill))
            for stats in self.numbers
        ]
        if scaled:
            numeric_features = [
                (value - stats.mean) / stats.scale
                for value, stats in zip(numeric_features, self.numbers)
            ]
        slots, first_slot = [], len(self.numbers)
        for column, levels in self.levels.items():
            level_to_slot = complex_literal(
                {level: slot for slot, level in enumerate(levels, first_slot)},
                "map<string,int>",
            )
            slots.append(
                F.coalesce(level_to_slot[to_category_level(column)], F.lit(self.width))
            )
            first_slot += len(levels)
        return df.withColumns(
            {
                NUMERIC_COL: F.array(*numeric_features).cast("array<double>"),
                INDICES_COL: F.array(*slots).cast("array<int>"),
            }
        )

    def named_numbers(self) -> list[Column]:
        """Return an encoded row's numeric features, each aliased to its input column name."""
        return [
            F.col(NUMERIC_COL)[i].alias(stats.name)
            for i, stats in enumerate(self.numbers)
        ]

    def hot_slots(self) -> Column:
        """Return the slots of an encoded row's active indicators, excluding unseen levels."""
        return F.array_remove(INDICES_COL, self.width)

    def dense(self) -> Column:
        """Return an encoded row's features as a dense array; use `array_to_vector` to get a Spark ML vector."""
        indicator_slots = complex_literal(
            list(range(len(self.numbers), self.width)), "array<int>"
        )
        return F.concat(
            NUMERIC_COL,
            F.transform(
                indicator_slots,
                lambda s: F.array_contains(INDICES_COL, s).cast("double"),
            ),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a human-readable DataFrame with one row per feature."""
        numeric_rows = [
            (stats.name, None, stats.fill, stats.mean, stats.scale)
            for stats in self.numbers
        ]
        indicator_rows = [
            (column, level, None, None, None) for column, level in self.indicators
        ]
        feature_details = zip(self.features, numeric_rows + indicator_rows)
        return create_local_df(
            spark,
            [
                (slot, feature, *details)
                for slot, (feature, details) in enumerate(feature_details)
            ],
            "slot int, feature string, source_column string, level string,"
            " fill_value double, mean double, scale double",
        )


def to_category_level(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(MISSING_LEVEL))


def count_input_values(
    df: DataFrame,
    numeric_cols: Sequence[str],
    texts: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count numeric values and categorical levels in one scan: (`group_cols`, column_name, value, level, count).

    The counts are additive, so a single result grouped by fold can be reused to fit the encoders of all folds.
    """

    def make_entry(name: str, value: Column, level: Column) -> Column:
        return F.struct(value.alias("value"), level.alias("level")).alias(name)

    entries = [
        make_entry(name, finite_or_null(name), F.lit(None).cast("string"))
        for name in numeric_cols
    ]
    entries += [
        make_entry(name, F.lit(None).cast("double"), to_category_level(name))
        for name in texts
    ]
    unpivoted_df = df.select(*group_cols, *entries).unpivot(
        list(group_cols), None, "column_name", "entry"
    )
    return materialize(
        unpivoted_df.groupBy(
            *group_cols, "column_name", "entry.value", "entry.level"
        ).count()
    )


def fit_encoder(
    tally: DataFrame,
    n_rows: int,
    numeric_cols: Sequence[str],
    texts: Sequence[str],
    sample_deviation: bool = False,
) -> Encoder:
    """Compute exact medians, means, standard deviations and levels from `tally`, the value counts of `n_rows` rows."""

    def collect_summaries() -> dict[str, Row]:
        return {
            row.column_name: row
            for row in summarize_value_counts(
                tally.filter("value IS NOT NULL"), NUM_QUANTILE_BINS
            ).collect()
        }

    summaries, levels = run_in_parallel(
        tally.sparkSession, [collect_summaries, partial(find_levels, tally, texts)]
    )
    numeric_stats = [
        (
            _compute_imputed_stats(summaries[name], n_rows, n_rows - sample_deviation)
            if name in summaries
            else NumericInputStats(name)
        )
        for name in numeric_cols
    ]
    return Encoder(numeric_stats, levels)


def find_levels(tally: DataFrame, texts: Sequence[str]) -> dict[str, list[str]]:
    """Return the levels of each categorical column in code-point order, with null as the level 'Missing'."""
    levels_df = (
        tally.filter(F.col("column_name").isin(list(texts)))
        .select("column_name", "level")
        .distinct()
    )
    level_rows = collect_bounded(levels_df, MAX_LEVELS, "levels to one-hot encode")
    return {
        column: sorted(
            level for source_column, level in level_rows if source_column == column
        )
        for column in texts
    }


def _compute_imputed_stats(
    summary: Row, n_rows: int, degrees_of_freedom: int
) -> NumericInputStats:
    """Derive a column's statistics after median imputation from the moments of its non-null values."""
    median = summary.quantiles[NUM_QUANTILE_BINS // 2]
    non_null_fraction = summary.n / n_rows
    mean_offset = summary.mean - median
    sum_of_squares = (
        summary.squares
        + summary.n * (1 - non_null_fraction) * mean_offset * mean_offset
    )
    scale = (
        math.sqrt(sum_of_squares / degrees_of_freedom) if sum_of_squares > 0 else 1.0
    )
    return NumericInputStats(
        summary.column_name,
        median,
        median + non_null_fraction * mean_offset,
        scale,
        summary.quantiles,
    )
