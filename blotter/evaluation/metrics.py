"""Accuracy, precision, recall, F1 and log loss.

All metrics are derived from the confusion matrix, so scored rows are aggregated only once, to a few cells per run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.evaluation.scores import RUN_KEY, Scores, argmax_class
from blotter.functions.literals import complex_literal
from blotter.functions.numbers import percent, ratio_or_zero
from blotter.settings import TARGET

METRICS = (
    "accuracy",
    "macro_precision",
    "macro_recall",
    "macro_f1",
    "macro_roc_auc",
    "log_loss",
)
MIN_PROBABILITY = 2.0**-52

_CLASS_METRICS = ("precision", "recall", "f1")


def aggregate_confusion_matrix(scores: Scores) -> DataFrame:
    """Aggregate the row `count` and total log `loss` by run, true class and predicted class. Supports streaming."""
    true_class_prob = F.element_at(
        "probabilities", F.array_position(scores.labels, F.col(TARGET)).cast("int")
    )
    clipped_prob = F.least(
        F.greatest(true_class_prob, F.lit(MIN_PROBABILITY)), F.lit(1 - MIN_PROBABILITY)
    )
    return scores.rows.groupBy(
        *RUN_KEY, TARGET, argmax_class(scores.classes).alias("predicted")
    ).agg(F.count("*").alias("count"), F.sum(-F.log(clipped_prob)).alias("loss"))


def _compute_class_metrics(cells: DataFrame, runs: Sequence[str]) -> DataFrame:
    """Compute metrics for each class that appears as a true or predicted label. A zero denominator yields 0."""
    unpivoted_df = cells.selectExpr(
        *runs,
        f"stack(2, {TARGET}, count, 0L, IF({TARGET} = predicted, count, 0), loss, predicted, 0L, count, 0L, 0D)"
        " AS (label, support, guessed, correct, loss)",
    )
    class_totals_df = unpivoted_df.groupBy(*runs, "label").agg(
        *[F.sum(name).alias(name) for name in ("support", "guessed", "correct", "loss")]
    )
    support = F.col("support")
    predicted_positives = F.col("guessed")
    true_positives = F.col("correct")
    return class_totals_df.withColumns(
        {
            "precision": ratio_or_zero(true_positives, predicted_positives),
            "recall": ratio_or_zero(true_positives, support),
            "f1": ratio_or_zero(2 * true_positives, support + predicted_positives),
        }
    )


def summarize_cells(cells: DataFrame, runs: Sequence[str] = RUN_KEY) -> DataFrame:
    """Compute row count, accuracy, macro-averaged metrics and log loss per run from confusion matrix cells."""
    return (
        _compute_class_metrics(cells, runs)
        .groupBy(*runs)
        .agg(
            F.expr("sum(support) AS n_rows"),
            F.expr("sum(correct) / sum(support) AS accuracy"),
            # Sum in sorted order so that equal confusion counts give bit-identical means and ties are preserved.
            *[
                F.expr(
                    f"reduce(sort_array(collect_list({name})), 0D, (a, b) -> a + b) / count(*) AS macro_{name}"
                )
                for name in _CLASS_METRICS
            ],
            F.expr("sum(loss) / sum(support) AS log_loss"),
        )
    )


def macro_f1(predictions_df: DataFrame, runs: Sequence[str]) -> DataFrame:
    """Compute `n_rows` and `macro_f1` per run from rows with a true label and a `predicted` label."""
    cells = (
        predictions_df.groupBy(*runs, TARGET, "predicted")
        .count()
        .withColumn("loss", F.lit(0.0))
    )
    return summarize_cells(cells, runs).select(*runs, "n_rows", "macro_f1")


def compute_run_metrics(cells: DataFrame, class_auc_df: DataFrame) -> DataFrame:
    """Compute all `METRICS` for each run. The macro AUC is null unless every class has an AUC."""
    macro_auc = F.expr("IF(count(auc) = count(*), avg(auc), NULL) AS macro_roc_auc")
    macro_auc_df = class_auc_df.groupBy(*RUN_KEY).agg(macro_auc)
    return (
        summarize_cells(cells)
        .join(macro_auc_df, list(RUN_KEY))
        .select(*RUN_KEY, "n_rows", *METRICS)
    )


def class_report(cells: DataFrame) -> DataFrame:
    """Return precision, recall, F1 and support per class, plus their macro and weighted averages."""
    weighted_df = _compute_class_metrics(cells, RUN_KEY).selectExpr(
        *RUN_KEY,
        *_CLASS_METRICS,
        "support",
        "stack(3, label, 1L, 'macro avg', 1L, 'weighted avg', support) AS (label, weight)",
    )
    return weighted_df.groupBy(*RUN_KEY, "label").agg(
        *[
            F.expr(f"sum(weight * {name}) / sum(weight) AS {name}")
            for name in _CLASS_METRICS
        ],
        F.sum("support").alias("support"),
    )


def confusion_matrix(cells: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return the dense confusion matrix in long format, as counts and as percentages of the true class."""
    exploded_classes = F.explode(complex_literal(classes, "array<string>"))
    counts_by_pair = F.map_from_entries(
        F.collect_list(F.struct(F.array(TARGET, "predicted"), "count"))
    )
    matrix_df = (
        cells.groupBy(*RUN_KEY)
        .agg(counts_by_pair.alias("found"))
        .withColumn("true_class", exploded_classes)
        .withColumn("predicted_class", exploded_classes)
        .withColumn(
            "n_rows", F.expr("coalesce(found[array(true_class, predicted_class)], 0)")
        )
    )
    support = F.sum("n_rows").over(Window.partitionBy(*RUN_KEY, "true_class"))
    return matrix_df.drop("found").withColumn(
        "pct_of_true", percent(F.col("n_rows"), support)
    )


def run_conclusions(cells: DataFrame) -> DataFrame:
    """Return each run's majority class and its classes with the highest and lowest F1, breaking ties by label."""
    return (
        _compute_class_metrics(cells, RUN_KEY)
        .groupBy(*RUN_KEY)
        .agg(
            F.expr("min_by(label, struct(-support, label)) AS commonest_class"),
            F.expr("min_by(label, struct(-f1, label)) AS strongest_class"),
            F.expr("max(f1) AS strongest_f1"),
            F.expr("min_by(label, struct(f1, label)) AS weakest_class"),
            F.expr("min(f1) AS weakest_f1"),
        )
    )
