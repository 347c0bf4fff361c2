"""Pairwise Pearson correlation."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.literals import complex_literal
from blotter.functions.numbers import finite_or_null
from blotter.operators.bounded import create_local_df

_SCHEMA = "earlier string, later string, n bigint, r double, fewest_values bigint, table_rows bigint"


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlate each pair of `columns` over the `n` rows where both are non-null and finite, in a single scan.

    `r` is null if either column is constant on those rows. `fewest_values` is the number of valid values in
    the sparser column of the pair, so callers can filter out sparse columns.
    """
    pairs = list(combinations(columns, 2))
    if not pairs:
        return create_local_df(df.sparkSession, [], _SCHEMA)
    numeric_df = df.select(
        *[finite_or_null(column).alias(column) for column in columns]
    )
    # Append an all-null row so that every pair gets a result even when the input is empty.
    numeric_df = numeric_df.union(
        create_local_df(df.sparkSession, [[None] * len(columns)], numeric_df.schema)
    )
    stack_args = ", ".join(
        f"{pair_id}, `{col_a}`, `{col_b}`"
        for pair_id, (col_a, col_b) in enumerate(pairs)
    )
    pairs_df = numeric_df.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)"
    )
    masked_df = pairs_df.selectExpr(
        "*", "nvl2(b, a, NULL) AS x", "nvl2(a, b, NULL) AS y"
    )
    # Merging partial variances introduces floating-point error, so detect constant columns with min and max.
    both_vary = F.expr("min(x) < max(x) AND min(y) < max(y)")
    stats_df = masked_df.groupBy("pair").agg(
        F.expr("count(x) AS n"),
        F.when(
            both_vary,
            F.expr("try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"),
        ).alias("r"),
        F.expr("least(count(a), count(b)) AS fewest_values"),
        F.expr("count(*) - 1 AS table_rows"),
    )
    pair_names = complex_literal(pairs, "array<array<string>>")[F.col("pair")]
    return stats_df.select(
        pair_names[0].alias("earlier"),
        pair_names[1].alias("later"),
        *stats_df.drop("pair").columns,
    )
