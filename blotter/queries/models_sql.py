"""DuckDB reference SQL for naive Bayes, the only model with a closed-form solution."""

from blotter.queries.cleaning_sql import CLEANED_WITH_LINES
from blotter.queries.features_sql import ARCHIVE, DERIVED_COLUMNS
from blotter.queries.preparation_sql import (
    TRAINING,
    unpivot_categorical_sql,
    unpivot_numeric_sql,
    fit_preprocessing_sql,
)


def _encode_features_sql(table: str) -> str:
    return f"""(
    SELECT row_index, category, feature, (coalesce(x, fill_value) - mean) / scale AS x
    FROM {unpivot_numeric_sql(table)} JOIN fitted USING (source_column)
    UNION ALL
    SELECT row_index, category, feature, (own.level = fitted.level)::DOUBLE
    FROM {unpivot_categorical_sql(table)} AS own JOIN fitted USING (source_column))"""


def _naive_bayes_ctes(train_table: str, var_smoothing: float) -> str:
    return f"""
    WITH fitted AS ({fit_preprocessing_sql(train_table)}),
    learned AS (FROM {_encode_features_sql(train_table)}),
    bayes AS (
        SELECT category, feature, count(*) / (SELECT count(*) FROM {train_table}) AS prior, avg(x) AS mean,
            var_pop(x) + {var_smoothing} * (SELECT max(v) FROM (SELECT var_pop(x) AS v FROM learned GROUP BY feature))
            AS variance
        FROM learned GROUP BY category, feature)"""


def bayes_predictions_sql(train_table: str, scoring_table: str) -> str:
    """Return SQL for the predicted class and its posterior per `scoring_table` row, with variance smoothing of 0.01."""
    return f"""{_naive_bayes_ctes(train_table, 0.01)},
    joint AS (
        SELECT row_index, bayes.category,
            ln(prior) - sum(ln(2 * pi() * variance) + pow(x - mean, 2) / variance) / 2 AS score,
            score - max(score) OVER (PARTITION BY row_index) AS gap
        FROM {_encode_features_sql(scoring_table)} JOIN bayes USING (feature) GROUP BY row_index, bayes.category, prior)
    SELECT row_index, first(category ORDER BY score DESC, category) AS predicted, 1 / sum(exp(gap)) AS confidence
    FROM joint GROUP BY row_index"""


BAYES_CLASS_STATISTICS = f"{_naive_bayes_ctes(TRAINING, 1e-9)} FROM bayes"

NEW_INCIDENT_PREDICTIONS = f"""
WITH archived AS (SELECT *, dr_no AS row_index, {DERIVED_COLUMNS} FROM {ARCHIVE}),
arrived AS (SELECT *, line_no AS row_index, {DERIVED_COLUMNS} FROM ({CLEANED_WITH_LINES}))
SELECT dr_no, category, predicted, confidence
FROM arrived JOIN ({bayes_predictions_sql("archived", "arrived")}) USING (row_index)"""
