"""Diagnostic queries for the explanatory multinomial logit model and its assumptions."""

from pyspark.sql import DataFrame, SparkSession

from blotter.diagnostics import assumptions, logit
from blotter.diagnostics.collinearity import Collinearity, correlation_flags
from blotter.diagnostics.design import DesignMatrix
from blotter.diagnostics.influence import find_influential_rows, compute_row_influence
from blotter.models.training_set import KEY
from blotter.plans.diagnostics import (
    run_diagnostics,
    write_flagged_rows,
    write_influence,
)
from blotter.queries.inputs import load_labelled_set, table_path
from blotter.sources.storage import new_scratch_path
from blotter.sources.tables import write_table


def logit_diagnostics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the diagnostics job and return its summary row."""
    return run_diagnostics(
        spark,
        table_path(data_dir, "model_rows"),
        new_scratch_path(spark, "diagnostics"),
        KEY,
    )


def inference_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the design matrix from standardised numeric features and dummy variables, dropping each first level."""
    return DesignMatrix(load_labelled_set(spark, data_dir)).to_frame()


def predictor_correlation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric features and flag pairs with |r| > 0.7."""
    return correlation_flags(load_labelled_set(spark, data_dir))


def variance_inflation_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance inflation factor (VIF) of each predictor."""
    design = DesignMatrix(load_labelled_set(spark, data_dir))
    with design.blocks() as blocks:
        collinearity = Collinearity.measure(design, blocks)
    return write_table(
        collinearity.to_frame(spark), new_scratch_path(spark, "variance-inflation")
    )


def multinomial_logit_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coefficient of the unpenalised logit with its standard error, z-score and p-value."""
    design = DesignMatrix(load_labelled_set(spark, data_dir))
    with design.blocks() as blocks:
        fit = logit.fit_logit(design, blocks)
    write_table(
        logit.build_model_summary(spark, design, fit),
        new_scratch_path(spark, "logit-summary"),
    )
    return logit.build_coefficient_table(spark, design, fit)


def backward_elimination_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run backward elimination, write the final coefficients and return the selection log."""
    design = DesignMatrix(load_labelled_set(spark, data_dir))
    output_dir = new_scratch_path(spark, "elimination")
    with design.blocks() as blocks:
        selection = logit.eliminate_backward(
            design, blocks, Collinearity.measure(design, blocks)
        )
    write_table(
        logit.build_coefficient_table(spark, design, selection.fit),
        f"{output_dir}/final_coefficients",
    )
    return write_table(selection.to_frame(spark), f"{output_dir}/selection_log")


def influence_flagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag influential observations using an auxiliary binary logit."""
    design = DesignMatrix(load_labelled_set(spark, data_dir))
    with design.blocks() as blocks:
        flagged_df = find_influential_rows(design, blocks)
    written_df, _ = write_flagged_rows(
        flagged_df, design.data.n_rows, new_scratch_path(spark, "flagged-rows")
    )
    return written_df


def influence_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled row's leverage and Cook's distance, using the predictors left by backward elimination."""
    design = DesignMatrix(load_labelled_set(spark, data_dir))
    with design.blocks() as blocks:
        selection = logit.eliminate_backward(
            design, blocks, Collinearity.measure(design, blocks)
        )
        influence_df = compute_row_influence(design, blocks, selection.fit.slots)
    return write_influence(influence_df, KEY, new_scratch_path(spark, "influence"))


def logit_linearity_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each class's empirical log-odds by decile of each numeric feature."""
    return assumptions.linearity_table(load_labelled_set(spark, data_dir))


def sample_size_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the smallest class has at least ten rows per predictor."""
    return assumptions.sample_size_check(load_labelled_set(spark, data_dir))
