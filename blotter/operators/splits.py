"""Train, test and validation splits and cross-validation folds."""

import math
from fractions import Fraction
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.lottery import seeded_hash, uniform
from blotter.functions.numbers import percent
from blotter.operators.ranking import with_running_totals
from blotter.operators.sampling import draw
from blotter.settings import N_FOLDS, SEED, TARGET, TEST_FRACTION, VALIDATION_FRACTION
from blotter.sources.storage import materialize


def stratified_split(
    df: DataFrame, key: str, share: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add `split`: 'test' for exactly ceil(n * share) rows, stratified by class, else 'train'."""
    marked_df = draw(
        df, [TARGET], seeded_hash(key, "test", seed), partial(_allocate_quotas, share)
    )
    return marked_df.select(
        *df.columns, F.expr("IF(drawn = 1, 'test', 'train') AS split")
    )


def validation_split(
    df: DataFrame, key: str, share: Fraction = VALIDATION_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add `role`: 'validation' for a stratified sample of ceil(n * share) training rows, else 'fit'."""
    marked_df = draw(
        df,
        [TARGET],
        seeded_hash(key, "validation", seed),
        partial(_allocate_quotas, share),
    )
    return marked_df.select(
        *df.columns, F.expr("IF(drawn = 1, 'validation', 'fit') AS role")
    )


def stratified_folds(
    df: DataFrame, key: str, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a random zero-based `fold`. Fold sizes differ by at most one row, both per class and overall."""

    def compute_quotas(sizes: list[int]) -> list[list[int]]:
        # Allocate round-robin: each class starts at the fold after the one where the previous class ended.
        return [
            list(
                accumulate(
                    len(range((fold - offset) % n_folds, size, n_folds))
                    for fold in range(n_folds - 1)
                )
            )
            for size, offset in zip(sizes, accumulate(sizes, initial=0))
        ]

    marked_df = draw(df, [TARGET], seeded_hash(key, "fold", seed), compute_quotas)
    return marked_df.select(*df.columns, F.col("drawn").alias("fold"))


def _allocate_quotas(share: Fraction, sizes: list[int]) -> list[list[int]]:
    """Allocate ceil(total * share) rows across the strata using the largest-remainder method."""
    total = sum(sizes)
    sample_size = math.ceil(total * share)
    base_quotas = [size * sample_size // total for size in sizes]
    by_remainder = sorted(
        range(len(sizes)), key=lambda stratum: -(sizes[stratum] * sample_size % total)
    )
    rounded_up = set(by_remainder[: sample_size - sum(base_quotas)])
    return [
        [quota + (stratum in rounded_up)] for stratum, quota in enumerate(base_quotas)
    ]


def stable_split(
    df: DataFrame, key: str, share: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a `split` based only on a hash of the key, so assignments stay stable as the table grows.

    The trade-off is that split proportions hold only in expectation.
    """
    is_test = uniform(key, "stable", seed) < float(share)
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def apply_split(df: DataFrame, split_df: DataFrame, key: str) -> DataFrame:
    """Join the stored `split` assignments onto the labelled rows of `df`. Unmatched rows get a null `split`."""
    assignments_df = split_df.select(F.col(key).alias("_key"), "split")
    labelled_df = df.filter(F.col(TARGET).isNotNull())
    return labelled_df.join(
        assignments_df, F.col(key).eqNullSafe(F.col("_key")), "left"
    ).drop("_key")


def _count_rows_per_split(split_df: DataFrame) -> DataFrame:
    counts = split_df.groupBy(TARGET).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(split = 'train') AS train_rows"),
        F.expr("count_if(split = 'test') AS test_rows"),
    )
    return materialize(counts)


def class_shares(split_df: DataFrame) -> DataFrame:
    """Return each class's train, test and unused row counts, and its percentage of the train and test sets."""
    counts = _count_rows_per_split(split_df)
    totals = counts.selectExpr(
        "struct(sum(train_rows) AS train, sum(test_rows) AS test)"
    ).scalar()
    return counts.withColumn("total", totals).select(
        TARGET,
        "train_rows",
        "test_rows",
        F.expr("n_rows - train_rows - test_rows AS unused_rows"),
        percent(F.col("train_rows"), F.col("total.train"), 2).alias("train_pct"),
        percent(F.col("test_rows"), F.col("total.test"), 2).alias("test_pct"),
    )


def class_weights(split_df: DataFrame) -> DataFrame:
    """Return each class's label index, row counts and a weight that balances the classes in the training set."""
    counts = _count_rows_per_split(split_df).selectExpr(
        "*", "1 AS classes", "int(train_rows > 0) AS trained"
    )
    return with_running_totals(
        counts, [], [TARGET], ["classes", "trained", "train_rows"]
    ).selectExpr(
        TARGET,
        "int(running_classes - 1) AS label_index",
        "n_rows",
        "train_rows",
        "try_divide(total_train_rows, total_trained * train_rows) AS balanced_weight",
    )
