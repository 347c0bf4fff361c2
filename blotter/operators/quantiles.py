"""Scalable exact quantiles.

Spark's `percentile` gathers all distinct values of a group in one task. This module instead reduces the table
to value counts in a single scan and derives all statistics from those counts while keeping them distributed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.bounded import broadcast_if_small, create_local_df
from blotter.operators.ranking import with_running_totals
from blotter.sources.storage import materialize

# Frequency weight column of a pre-aggregated table: the number of source rows that each row represents.
WEIGHT = "_weight"

_SKETCH_ACCURACY = 2_000


def row_weight(df: DataFrame) -> Column:
    return F.col(WEIGHT) if WEIGHT in df.columns else F.lit(1)


def stack(
    df: DataFrame, measures: Mapping[str, Column], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the measures to (`group_cols`, column_name, value), dropping nulls. Measures must share a type."""
    wide_df = df.select(
        *group_cols, *[measure.alias(name) for name, measure in measures.items()]
    )
    return wide_df.unpivot(
        list(group_cols), list(measures), "column_name", "value"
    ).filter("value IS NOT NULL")


def value_counts(
    df: DataFrame, measures: Mapping[str, Column], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count each non-null value of each measure, materialized as (`group_cols`, column_name, value, count)."""
    long_df = stack(
        df.withColumn(WEIGHT, row_weight(df)), measures, [*group_cols, WEIGHT]
    )
    return materialize(
        long_df.groupBy(*group_cols, "column_name", "value").agg(
            F.sum(WEIGHT).alias("count")
        )
    )


def exact_quantiles(
    counts: DataFrame, group_cols: Sequence[str], parts: int
) -> DataFrame:
    """Return each group's number of values `n` and the `quantiles` that divide them into equal parts.

    Quantile k, from 0 (the minimum) to `parts` (the maximum), lies at position k * (n - 1) / parts of the
    sorted values and is interpolated linearly. Positions are computed with integer arithmetic.
    """
    ranked_df = with_running_totals(
        counts, group_cols, ["value"], ["count"]
    ).selectExpr(
        *group_cols,
        "value",
        "total_count AS n",
        "running_count - count AS below",
        "running_count AS through",
    )
    # A value occupies positions below .. through - 1 and contributes to every quantile less than 1 position away.
    ranges_df = ranked_df.selectExpr(
        "*",
        f"IF(below = 0, 0, {parts} * (below - 1) DIV (n - 1) + 1) AS first_k",
        f"IF(through = n, {parts}, ({parts} * through - 1) DIV (n - 1)) AS last_k",
    )
    bounds_df = (
        ranges_df.filter("first_k <= last_k")
        .withColumn("k", F.explode(F.sequence("first_k", "last_k")))
        .groupBy(*group_cols, "n", "k")
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
    )
    quantile = F.expr(
        f"struct(k, low + (high - low) * (k * (n - 1) % {parts} / {parts}) AS value)"
    )
    return bounds_df.groupBy(*group_cols, "n").agg(
        F.sort_array(F.collect_list(quantile)).value.alias("quantiles")
    )


def summarize_high_cardinality(
    df: DataFrame, measures: Mapping[str, Column], parts: int
) -> DataFrame:
    """Compute n, mean, sample standard deviation `std` and a few exact `quantiles` per high-cardinality measure.

    Plain value counts would shuffle the entire column. Instead, a first scan uses approximate percentiles to
    find a narrow interval around each quantile. A second scan rounds values between two intervals down to the
    lower one, which preserves the ranks inside the intervals and leaves few distinct values to count.
    """
    margin = 3 / _SKETCH_ACCURACY
    probabilities = [
        p for k in range(parts) for p in (k / parts + margin, (k + 1) / parts - margin)
    ]
    agg_exprs = [
        F.struct(
            F.count(value),
            F.avg(value),
            F.stddev(value),
            F.percentile_approx(value, probabilities, _SKETCH_ACCURACY),
        )
        for value in measures.values()
    ]
    moments, bucketed_measures = [], dict(measures)
    for (name, value), (n, mean, std, bounds) in zip(
        measures.items(), df.agg(*agg_exprs).first()
    ):
        moments.append((name, n, mean, std))
        # With fewer values, the margin would not cover the two values that a quantile is interpolated from.
        if n >= 10 * _SKETCH_ACCURACY:
            bucket_exprs = [
                F.when((value > low) & (value < high), low)
                for low, high in zip(bounds[::2], bounds[1::2])
            ]
            bucketed_measures[name] = F.coalesce(*bucket_exprs, value)
    summary_df = create_local_df(
        df.sparkSession,
        moments,
        "column_name string, n bigint, mean double, std double",
    )
    quantiles_df = exact_quantiles(
        value_counts(df, bucketed_measures), ["column_name"], parts
    )
    return summary_df.join(quantiles_df.drop("n"), "column_name", "left")


def with_quantiles(
    counts: DataFrame, group_cols: Sequence[str], parts: int
) -> DataFrame:
    """Join each group's `n` and `quantiles` onto its value counts."""
    return counts.join(
        broadcast_if_small(exact_quantiles(counts, group_cols, parts)), list(group_cols)
    )


def summarize_value_counts(counts: DataFrame, parts: int) -> DataFrame:
    """Compute n, quantiles, mean and `squares` per measure from its value counts. `parts` must be even.

    `squares` is the sum of squared deviations from the mean. Sums are centered on the median, which keeps
    them numerically stable for large values that lie close together, and exactly 0 for a constant column.
    """
    counts = with_quantiles(counts, ["column_name"], parts)
    median = f"quantiles[{parts // 2}]"
    sums_df = counts.groupBy("column_name", "n", "quantiles").agg(
        F.expr(f"sum(count * (value - {median})) AS excess"),
        F.expr(f"sum(count * pow(value - {median}, 2)) AS squared_excess"),
    )
    return sums_df.selectExpr(
        "column_name",
        "n",
        "quantiles",
        f"{median} + excess / n AS mean",
        "squared_excess - excess * excess / n AS squares",
    )
