"""The diagnostics job: check a multinomial logit's assumptions, select predictors and flag influential rows."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from blotter.diagnostics import assumptions, logit
from blotter.diagnostics.collinearity import (
    PROBLEMATIC,
    Collinearity,
    correlation_flags,
    classify_vif,
)
from blotter.diagnostics.design import DesignMatrix, get_classes_by_frequency
from blotter.diagnostics.influence import filter_flagged_rows, compute_row_influence
from blotter.models.training_set import KEY, TrainingSet
from blotter.operators.bounded import create_local_df
from blotter.plans.publishing import publish_reports
from blotter.plans.training import read_model_inputs
from blotter.session import run_in_parallel
from blotter.settings import TARGET
from blotter.sources.tables import write_reports, write_table

log = logging.getLogger(__name__)


def run_diagnostics(
    spark: SparkSession,
    features_path: str,
    report_folder: str,
    key: str = "dr_no",
    csv_reports: bool = False,
) -> DataFrame:
    """Write all diagnostic tables for the labelled rows of a feature table, and return a summary row."""
    data = TrainingSet(
        read_model_inputs(spark, features_path, key).filter(f"{TARGET} IS NOT NULL")
    )
    data.require_rows()
    design = DesignMatrix(data)
    (correlated_pairs, rows_per_predictor), (problematic_vifs, fit, flagged_rows) = (
        run_in_parallel(
            spark,
            [
                partial(_check_assumptions, data, report_folder),
                partial(_fit_and_flag, design, report_folder, key),
            ],
        )
    )
    metrics = {
        "reference_class string": get_classes_by_frequency(data)[0],
        "n_rows bigint": data.n_rows,
        "predictors_initial int": len(design.predictors),
        "correlated_pairs int": correlated_pairs,
        "problematic_vifs int": problematic_vifs,
        "rows_per_predictor double": rows_per_predictor,
        "predictors_final int": len(fit.slots),
        "log_likelihood double": fit.log_likelihood,
        "flagged_rows bigint": flagged_rows,
        "flagged_pct double": 100 * flagged_rows / data.n_rows,
    }
    summary_df = write_table(
        create_local_df(spark, [metrics.values()], ", ".join(metrics)),
        f"{report_folder}/summary",
    )
    if csv_reports:
        publish_reports(spark, report_folder)
    return summary_df


def write_influence(influence_df: DataFrame, key: str, path: str) -> DataFrame:
    """Write the source data for the influence charts, and log how many rows are flagged."""
    written_df = write_table(
        influence_df.select(
            key, TARGET, "leverage", "cooks_distance", "threshold", "flagged"
        ),
        path,
    )
    n_rows, n_flagged = written_df.selectExpr("count(*)", "count_if(flagged)").first()
    if n_rows:
        log.info(
            "%d of %d rows (%.2f%%) are unduly influential",
            n_flagged,
            n_rows,
            100 * n_flagged / n_rows,
        )
    return written_df


def write_flagged_rows(
    flagged_df: DataFrame, n_rows: int, path: str
) -> tuple[DataFrame, int]:
    """Write the influential rows, log their count and percentage, and return the written table and its row count."""
    written_df = write_table(flagged_df, path)
    n_flagged = written_df.count()
    log.info(
        "Cook's distance flags %d of %d rows (%.2f%%)",
        n_flagged,
        n_rows,
        100 * n_flagged / n_rows,
    )
    return written_df, n_flagged


def _check_assumptions(data: TrainingSet, folder: str) -> tuple[int, float | None]:
    checks = {
        "correlations": partial(correlation_flags, data),
        "sample_size": partial(assumptions.sample_size_check, data),
    }
    if data.numbers:
        checks["linearity"] = partial(assumptions.linearity_table, data)
    reports = write_reports(data.rows.sparkSession, folder, checks)

    correlated_pairs = reports["correlations"].filter("flagged").collect()
    for pair in correlated_pairs:
        log.warning(
            "%s and %s are strongly correlated (r = %.3f)",
            pair.feature_a,
            pair.feature_b,
            pair.r,
        )
    size_check = reports["sample_size"].first()
    if size_check.too_few:
        log.warning(
            "Class %r has only %.1f rows per predictor",
            size_check.smallest_class,
            size_check.rows_per_predictor,
        )
    return len(correlated_pairs), size_check.rows_per_predictor


def _fit_and_flag(
    design: DesignMatrix, folder: str, key: str
) -> tuple[int, logit.LogitFit, int]:
    spark = design.data.rows.sparkSession
    with design.blocks() as blocks:
        collinearity = Collinearity.measure(design, blocks)
        selection = logit.eliminate_backward(design, blocks, collinearity)
        influence_df = compute_row_influence(
            design, blocks, selection.fit.slots
        ).withColumnRenamed(KEY, key)
    reports = {
        "variance_inflation": collinearity.to_frame(spark),
        "selection_log": selection.to_frame(spark),
        "final_model": logit.build_model_summary(spark, design, selection.fit),
        "final_coefficients": logit.build_coefficient_table(
            spark, design, selection.fit
        ),
    }
    write_reports(spark, folder, reports)
    write_influence(influence_df, key, f"{folder}/influence")
    _, n_flagged = write_flagged_rows(
        filter_flagged_rows(influence_df), design.data.n_rows, f"{folder}/flagged_rows"
    )
    n_problematic_vifs = sum(
        classify_vif(vif) == PROBLEMATIC for vif in collinearity.factors().values()
    )
    return n_problematic_vifs, selection.fit, n_flagged
