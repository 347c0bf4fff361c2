"""Logit assumption checks that need no fitted model: linearity in the log-odds and sample size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.diagnostics.design import get_classes_by_frequency
from blotter.functions.literals import complex_literal
from blotter.functions.numbers import finite_or_null
from blotter.models.encoding import count_input_values
from blotter.models.training_set import TrainingSet
from blotter.operators.bounded import create_local_df
from blotter.operators.quantiles import value_counts, with_quantiles
from blotter.settings import TARGET

MIN_ROWS_PER_PREDICTOR = 10
_MIN_REFERENCE_SHARE = 1e-6


def linearity_table(data: TrainingSet, parts: int = 10) -> DataFrame:
    """Compute each class's empirical log-odds against the majority class, per numeric feature and quantile bin.

    Bins are right-inclusive and duplicate edges are dropped, so equal values share a bin. The log-odds are null
    if the bin has no reference-class rows, and otherwise negative infinity if it has no rows of the class.
    """
    reference_class, *other_classes = get_classes_by_frequency(data) or [None]
    value_counts_df = value_counts(
        data.rows, {name: finite_or_null(name) for name in data.numbers}, [TARGET]
    )
    class_counts_df = (
        with_quantiles(value_counts_df, ["column_name"], parts)
        .withColumn("edges", F.array_distinct("quantiles"))
        .filter("size(edges) > 1")
        .selectExpr(
            "*", "greatest(1, size(filter(edges, edge -> edge < value))) AS bin_no"
        )
        .selectExpr(
            "*",
            "column_name AS feature",
            "(edges[bin_no - 1] + edges[bin_no]) / 2 AS midpoint",
        )
        .groupBy("feature", "bin_no", "midpoint", TARGET)
        .agg(F.sum("count").alias("n"))
    )
    bins_df = class_counts_df.groupBy("feature", "bin_no", "midpoint").agg(
        F.sum("n").alias("bin_rows"),
        F.map_from_entries(F.collect_list(F.struct(TARGET, "n"))).alias("rows_of"),
    )
    bin_class_df = bins_df.withColumn(
        TARGET, F.explode(complex_literal(other_classes, "array<string>"))
    ).select(
        "feature",
        "bin_no",
        TARGET,
        "midpoint",
        "bin_rows",
        F.zeroifnull(F.col("rows_of")[F.col(TARGET)]).alias("class_rows"),
        F.zeroifnull(F.col("rows_of")[F.lit(reference_class)]).alias("reference_rows"),
    )
    odds = F.expr(
        f"class_rows / bin_rows / greatest(reference_rows / bin_rows, {_MIN_REFERENCE_SHARE})"
    )
    log_odds = F.when(F.col("class_rows") == 0, float("-inf")).otherwise(F.log(odds))
    return bin_class_df.withColumn(
        "log_odds", F.when(F.col("reference_rows") > 0, log_odds)
    )


def sample_size_check(
    data: TrainingSet, needed: int = MIN_ROWS_PER_PREDICTOR
) -> DataFrame:
    """Check whether the smallest class has at least `needed` rows per predictor.

    Returns a single row, or an empty DataFrame if there are no labelled rows.
    """
    n_levels = (
        count_input_values(data.rows, [], data.texts).count() if data.texts else 0
    )
    n_predictors = len(data.numbers) + n_levels - len(data.texts)
    rows = []
    if data.classes:
        label, class_size = min(data.class_sizes.items(), key=lambda item: item[1])
        ratio = class_size / n_predictors if n_predictors else None
        rows.append(
            (
                len(data.classes),
                label,
                class_size,
                n_predictors,
                ratio,
                class_size < needed * n_predictors,
            )
        )
    return create_local_df(
        data.rows.sparkSession,
        rows,
        "n_classes int, smallest_class string, smallest_rows bigint, predictors int,"
        " rows_per_predictor double, too_few boolean",
    )
