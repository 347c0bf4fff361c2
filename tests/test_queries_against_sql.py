"""Tests that compare each query that has an exact result with its reference SQL, on typical and edge-case data."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from blotter.queries import (
    cleaning,
    cleaning_sql,
    diagnostics,
    diagnostics_sql,
    features,
    features_sql,
    models,
    models_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    streaming,
    streaming_sql,
)
from blotter.queries.inputs import TABLES, table_path
from tests.helpers import assert_same_table, run_sql

SQL_BY_QUERY = {
    cleaning.clean_incidents: cleaning_sql.CLEANED_REPORTS,
    cleaning.clean_export_files: cleaning_sql.CLEANED_EXPORT_FILES,
    cleaning.read_export_files: cleaning_sql.ACCEPTED_LINES,
    cleaning.rejected_export_lines: cleaning_sql.REJECTED_LINES,
    cleaning.export_header_check: cleaning_sql.HEADER_FINDINGS,
    cleaning.parse_mo_code_lookup: cleaning_sql.METHOD_CODES,
    cleaning.mo_category_hint: cleaning_sql.METHOD_HINTS,
    cleaning.assign_offence_category: cleaning_sql.OFFENCE_CATEGORIES,
    cleaning.recode_victim_labels: cleaning_sql.RECODED_VICTIMS,
    cleaning.validate_incident_fields: cleaning_sql.VALIDATED_FIELDS,
    cleaning.dedup_keep_first: cleaning_sql.FIRST_PER_REPORT,
    cleaning.dedup_whole_rows: cleaning_sql.FIRST_PER_CONTENT,
    cleaning.cleaning_audit_counts: cleaning_sql.CLEANING_AUDIT,
    features.build_feature_table: features_sql.FEATURE_TABLE,
    features.group_rare_premises: features_sql.PREMISES_GROUPS,
    features.feature_audit_counts: features_sql.FEATURE_AUDIT,
    profiling.dataset_overview_report: profiling_sql.SECTION_COUNTS,
    profiling.missing_value_summary: profiling_sql.MISSING_VALUES,
    profiling.numeric_summary: profiling_sql.NUMERIC_SUMMARY,
    profiling.top_categorical_values: profiling_sql.COMMONEST_LABELS,
    profiling.numeric_correlation_matrix: profiling_sql.CORRELATION_MATRIX,
    profiling.monthly_incident_counts: profiling_sql.MONTHLY_COUNTS,
    profiling.weekday_hour_matrix: profiling_sql.WEEKDAY_BY_HOUR,
    profiling.category_by_year: profiling_sql.YEAR_BY_CATEGORY,
    profiling.area_category_shares: profiling_sql.AREA_BY_CATEGORY,
    profiling.mean_hour_by_weekday_category: profiling_sql.MEAN_HOUR_BY_WEEKDAY,
    profiling.victim_age_histogram: profiling_sql.AGE_HISTOGRAM,
    profiling.category_box_stats: profiling_sql.BOX_STATS,
    profiling.hour_density_by_category: profiling_sql.HOUR_DENSITY,
    profiling.iqr_outlier_rates: profiling_sql.IQR_OUTLIERS,
    profiling.age_three_sigma_outliers: profiling_sql.AGE_SIGMA_OUTLIERS,
    profiling.heatmap_density_grid: profiling_sql.DENSITY_GRID,
    preparation.stored_split_class_shares: preparation_sql.CLASS_SHARES,
    preparation.class_labels_and_weights: preparation_sql.CLASS_WEIGHTS,
    preparation.fit_preprocessing: preparation_sql.FITTED_PREPROCESSING,
    preparation.encode_model_features: preparation_sql.ENCODED_ROWS,
    diagnostics.inference_design_matrix: diagnostics_sql.DESIGN_MATRIX,
    diagnostics.predictor_correlation_flags: diagnostics_sql.CORRELATION_FLAGS,
    diagnostics.logit_linearity_deciles: diagnostics_sql.LINEARITY_DECILES,
    diagnostics.sample_size_rule: diagnostics_sql.SAMPLE_SIZE,
    streaming.stream_clean_incidents: streaming_sql.MERGED_REPORTS,
    streaming.stream_feature_rows: streaming_sql.FEATURE_ROWS,
    streaming.stream_monthly_category_counts: streaming_sql.MONTHLY_CATEGORY_COUNTS,
    streaming.stream_score_incidents: streaming_sql.PREDICTIONS,
    streaming.stream_model_metrics: streaming_sql.RUNNING_METRICS,
    models.naive_bayes_class_statistics: models_sql.BAYES_CLASS_STATISTICS,
    models.predict_new_incidents: models_sql.NEW_INCIDENT_PREDICTIONS,
}

# Synthetic edge-case values, injected at random into a copy of the tables.
EDGE_CASE_VALUES = {
    pa.float64(): [None, float("nan"), float("inf"), float("-inf"), 0.0, -3.5, 1e6],
    pa.int32(): [None, 0, -1, -250, 9999],
    pa.string(): [
        None,
        "",
        " ",
        "\u00a0x\t",
        "Missing",
        "Other",
        "a b",
        "a-b",
        "é'(,)",
        "1e2",
        "-0",
        "\\",
        '"',
    ],
    pa.timestamp("us"): [None],
}
KEY_COLUMNS = {"line_no", "row_index", "case_id", "model_key", "run_kind", "file_name"}
NON_NULL_COLUMNS = {
    "export_lines": {"line_text"},
    "mo_code_lines": {"line_text"},
    "incident_archive": {"category", "vict_sex", "vict_descent"},
    "stored_split": {"split"},
    "holdout_scores": {"category"},
}


@pytest.fixture(scope="module")
def hostile_tables(small_tables, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("hostile"))
    rng = np.random.default_rng(0)
    for name in TABLES:
        table = pq.read_table(table_path(small_tables, name))
        columns = table.to_pydict()
        for field in table.schema:
            choices = EDGE_CASE_VALUES.get(field.type, [])[
                field.name in NON_NULL_COLUMNS.get(name, ()) :
            ]
            if field.name.startswith("p_"):
                choices = [0.0, 0.25, 1.0, 5e-324]
            if choices and field.name not in KEY_COLUMNS and name != "model_comparison":
                for row_index in np.flatnonzero(rng.random(table.num_rows) < 0.08):
                    columns[field.name][row_index] = choices[rng.integers(len(choices))]
        if name == "incident_reports":
            columns["dr_no"][::3] = [7] * len(columns["dr_no"][::3])
        shuffled = pa.table(columns, table.schema).take(rng.permutation(table.num_rows))
        pq.write_table(shuffled, table_path(data_dir, name))
    return data_dir


@pytest.mark.parametrize("tables", ["medium_tables", "hostile_tables"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_sql(SQL_BY_QUERY[query], data_dir)
    assert_same_table(query(spark, data_dir).toArrow(), expected)
