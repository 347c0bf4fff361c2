"""Histograms, box plots, densities and outlier rates."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import incident
from blotter.functions.numbers import percent
from blotter.operators.bounded import broadcast_if_small, create_local_df
from blotter.operators.quantiles import row_weight, stack, value_counts, with_quantiles
from blotter.profiling.columns import measured_columns
from blotter.settings import TARGET

_QUARTILES = ("quantiles[1] AS q1", "quantiles[2] AS median", "quantiles[3] AS q3")

# Tukey's fences.
_IS_OUTLIER = "(value < q1 - 1.5D * (q3 - q1) OR value > q3 + 1.5D * (q3 - q1))"
_OUTLIER_COUNT = f"sum(IF({_IS_OUTLIER}, count, 0)) AS outliers"


def age_histogram(
    incidents: DataFrame, bin_counts: Sequence[int] = (40, 60)
) -> DataFrame:
    """Build an equal-width histogram of known victim ages for each entry in `bin_counts`, with the median age.

    Bins include their lower edge, and the last bin also includes its upper edge.
    If all ages are equal, the histogram spans a range of width 1.
    """
    counts = value_counts(incidents, {"vict_age": incident.known_age()})
    ages = (
        with_quantiles(counts, ["column_name"], parts=2)
        .selectExpr(
            "*",
            "IF(quantiles[0] = quantiles[2], 0.5D, 0D) AS margin",
            "quantiles[1] AS median_age",
        )
        .selectExpr("*", "quantiles[0] - margin AS lo", "quantiles[2] + margin AS hi")
        .withColumn("bins", F.explode(F.lit(list(bin_counts))))
    )
    group_cols = ["bins", "lo", "hi", "median_age"]
    binned = ages.selectExpr(
        *group_cols,
        "int(least(floor(bins * (value - lo) / (hi - lo)), bins - 1))",
        "count",
    )
    all_bins = ages.filter("value = quantiles[0]").selectExpr(
        *group_cols, "explode(sequence(0, bins - 1)) AS bin_no", "0L AS count"
    )
    histogram = (
        all_bins.union(binned)
        .groupBy(*group_cols, "bin_no")
        .agg(F.sum("count").alias("incidents"))
    )
    return histogram.selectExpr(
        "bins",
        "bin_no",
        "lo + bin_no * (hi - lo) / bins AS lower_edge",
        "lo + (bin_no + 1) * (hi - lo) / bins AS upper_edge",
        "incidents",
        "median_age",
    )


def box_stats(incidents: DataFrame) -> DataFrame:
    """Compute box plot statistics for known victim age and hour of day per category.

    Whiskers end at the most extreme values within Tukey's fences, but never inside the box.
    """
    sources = {
        "vict_age": ("vict_age", incident.known_age()),
        "hour": ("time_occ", incident.hour()),
    }
    measures = {
        name: value.cast("double")
        for name, (source, value) in sources.items()
        if source in incidents.columns
    }
    group_cols = ["column_name", TARGET]
    counts = with_quantiles(
        value_counts(incidents, measures, [TARGET]), group_cols, parts=4
    )
    return (
        counts.selectExpr("*", *_QUARTILES)
        .groupBy(
            F.col("column_name").alias("measure"), TARGET, "n", "q1", "median", "q3"
        )
        .agg(
            F.expr(
                f"least(q1, min(value) FILTER (WHERE NOT {_IS_OUTLIER})) AS whisker_low"
            ),
            F.expr(
                f"greatest(q3, max(value) FILTER (WHERE NOT {_IS_OUTLIER})) AS whisker_high"
            ),
            F.expr(_OUTLIER_COUNT),
            F.expr(
                f"sort_array(collect_list(value) FILTER (WHERE {_IS_OUTLIER})) AS outlier_values"
            ),
        )
    )


def hour_density(incidents: DataFrame, points: int = 100) -> DataFrame:
    """Compute a Gaussian kernel density estimate of the hour per category, using Scott's rule for the bandwidth.

    The density is evaluated between each category's minimum and maximum hour.
    Incidents in the same hour share a kernel, so computing it from aggregated counts is exact.
    """
    valid_df = incidents.filter(f"time_occ IS NOT NULL AND {TARGET} IS NOT NULL")
    hour = incident.hour().cast("double").alias("hour")
    counts = valid_df.groupBy(TARGET, hour).agg(
        F.sum(row_weight(valid_df)).alias("count")
    )
    category_window = f"OVER (PARTITION BY {TARGET})"
    kernels = (
        counts.selectExpr(
            "*",
            f"sum(count) {category_window} AS n",
            f"sum(count * hour) {category_window} / sum(count) {category_window} AS mean",
            f"min(hour) {category_window} AS lowest",
            f"max(hour) {category_window} AS highest",
        )
        .filter("lowest < highest")
        .selectExpr(
            "*",
            f"sqrt(sum(count * pow(hour - mean, 2)) {category_window} / (n - 1)) AS std",
        )
        .selectExpr(
            "*",
            "std * pow(n, -0.2D) AS bandwidth",
            f"explode(sequence(0, {points - 1})) AS point_no",
        )
        .selectExpr(
            "*", f"lowest + point_no * (highest - lowest) / {points - 1} AS at_hour"
        )
    )
    weighted_kernel = F.expr(
        "count / n * exp(-pow((at_hour - hour) / bandwidth, 2) / 2) / bandwidth"
    )
    density = F.sum(weighted_kernel) / math.sqrt(2 * math.pi)
    return kernels.groupBy(TARGET, "point_no", "at_hour", "bandwidth").agg(
        density.alias("density")
    )


def iqr_outliers(incidents: DataFrame, min_values: int = 10) -> DataFrame:
    """Count the values more than 1.5 IQR outside the quartiles, for each numeric measure and the hour.

    Columns with fewer than `min_values` values or an IQR of zero are excluded.
    """
    measures = measured_columns(incidents)
    if "time_occ" in measures:
        measures.setdefault("hour", incident.hour().cast("double"))
    counts = with_quantiles(value_counts(incidents, measures), ["column_name"], parts=4)
    return (
        counts.selectExpr("*", *_QUARTILES)
        .filter(f"n >= {min_values} AND q1 < q3")
        .groupBy("column_name", "n", "q1", "q3")
        .agg(F.expr(_OUTLIER_COUNT))
        .withColumn("outlier_pct", percent(F.col("outliers"), F.col("n"), 2))
    )


def estimate_quartiles(
    df: DataFrame, measures: Mapping[str, Column], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quartiles within a rank error of 1 / `accuracy`, and count outliers exactly against them.

    This takes two scans but shuffles only quantile sketches, regardless of cardinality.
    """
    unpivoted = stack(df, measures)
    approx_quantiles = F.percentile_approx(
        "value", [0, 0.25, 0.5, 0.75], accuracy
    ).alias("quantiles")
    column_stats = unpivoted.groupBy("column_name").agg(
        F.count("*").alias("n"), approx_quantiles
    )
    quartiles = broadcast_if_small(
        column_stats.selectExpr("column_name", "n", *_QUARTILES)
    )
    outlier_counts = (
        unpivoted.join(quartiles, "column_name")
        .groupBy(*quartiles.columns)
        .agg(F.expr(f"count_if({_IS_OUTLIER}) AS outliers"))
    )
    measure_names = create_local_df(
        df.sparkSession, zip(measures), "column_name string"
    )
    return measure_names.join(outlier_counts, "column_name", "left").fillna(
        {"n": 0, "outliers": 0}
    )


def age_sigma_outliers(incidents: DataFrame, sigmas: float = 3) -> DataFrame:
    """Return a one-row summary of known victim ages more than `sigmas` sample standard deviations from the mean."""
    ages = value_counts(incidents, {"vict_age": incident.known_age()})
    mean = ages.selectExpr("sum(count * value) / sum(count)").scalar()
    with_mean = ages.withColumn("mean_age", mean)
    std = with_mean.selectExpr(
        "sqrt(try_divide(sum(count * pow(value - mean_age, 2)), sum(count) - 1))"
    ).scalar()
    with_bounds = with_mean.withColumn("std_age", std).selectExpr(
        "*",
        f"mean_age - {sigmas}D * std_age AS lower_bound",
        f"mean_age + {sigmas}D * std_age AS upper_bound",
    )
    summary = with_bounds.agg(
        F.expr("zeroifnull(sum(count)) AS n"),
        *[
            F.first(name).alias(name)
            for name in ("mean_age", "std_age", "lower_bound", "upper_bound")
        ],
        F.expr(
            "zeroifnull(sum(count) FILTER (WHERE value < lower_bound OR value > upper_bound)) AS outliers"
        ),
    )
    return summary.withColumn("outlier_pct", percent(F.col("outliers"), F.col("n")))
