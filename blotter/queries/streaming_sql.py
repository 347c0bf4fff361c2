"""DuckDB reference SQL for the output of each streaming job after all input has been processed."""

from blotter.queries.cleaning_sql import CLEANED_WITH_LINES
from blotter.queries.evaluation_sql import RUN_METRICS
from blotter.queries.features_sql import ARCHIVE, DERIVED_COLUMNS
from blotter.queries.models_sql import bayes_predictions_sql
from blotter.queries.preparation_sql import MODEL_ROWS, TRAINING

MERGED_REPORTS = CLEANED_WITH_LINES

FEATURE_ROWS = f"SELECT dr_no, category, {DERIVED_COLUMNS} FROM {ARCHIVE}"

MONTHLY_CATEGORY_COUNTS = """
SELECT date_trunc('month', date_occ)::DATE AS month_start, category, count(*) AS incidents
FROM incident_archive WHERE date_occ IS NOT NULL GROUP BY ALL"""

PREDICTIONS = bayes_predictions_sql(TRAINING, MODEL_ROWS)

RUNNING_METRICS = f"SELECT model_key, run_kind, n_rows, accuracy, macro_f1, log_loss FROM ({RUN_METRICS})"
