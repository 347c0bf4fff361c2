"""DuckDB reference SQL for the diagnostics that do not require an iterative fit."""

from blotter.queries.preparation_sql import (
    LABELLED,
    unpivot_categorical_sql,
    unpivot_numeric_sql,
    fit_preprocessing_sql,
    scale_numeric_sql,
)
from blotter.queries.profiling_sql import correlations_sql
from blotter.settings import NUMERIC_FEATURES

CORRELATION_FLAGS = f"""
SELECT earlier AS feature_a, later AS feature_b, n, r, coalesce(abs(r) > 0.7, false) AS flagged
FROM ({correlations_sql(LABELLED, NUMERIC_FEATURES)})"""

SAMPLE_SIZE = f"""
SELECT *, smallest_rows / predictors AS rows_per_predictor, rows_per_predictor < 10 AS too_few
FROM (
    SELECT (count(*) OVER ())::INT AS n_classes, category AS smallest_class, count(*) AS smallest_rows,
        (SELECT 6 + count(DISTINCT (source_column, level)) - 4 FROM {unpivot_categorical_sql(LABELLED)})::INT AS predictors
    FROM {LABELLED} GROUP BY category)
ORDER BY smallest_rows, smallest_class LIMIT 1"""

DESIGN_MATRIX = f"""
WITH fitted AS ({fit_preprocessing_sql(LABELLED, "stddev_samp")}),
kept AS (
    SELECT *, translate(feature, ' /-,()''', '___') AS plain FROM fitted
    QUALIFY level > min(level) OVER (PARTITION BY source_column)),
named AS (SELECT *, plain || repeat('_', row_number() OVER (PARTITION BY plain ORDER BY slot) - 1) AS safe FROM kept),
hot AS (
    SELECT row_index, list(safe ORDER BY slot) AS found
    FROM {unpivot_categorical_sql(LABELLED)} JOIN named USING (source_column, level) GROUP BY row_index)
SELECT * EXCLUDE (found), coalesce(found, []) AS indicators
FROM (SELECT row_index, category FROM {LABELLED})
JOIN {scale_numeric_sql(LABELLED)} USING (row_index) LEFT JOIN hot USING (row_index)"""

LINEARITY_DECILES = f"""
WITH used AS (FROM {unpivot_numeric_sql(LABELLED)} WHERE x IS NOT NULL),
classes AS (SELECT category, row_number() OVER (ORDER BY count(*) DESC, category) AS place FROM {LABELLED} GROUP BY 1),
ordered AS (SELECT source_column, list(x ORDER BY x) AS xs, count(*) - 1 AS steps FROM used GROUP BY 1),
deciles AS (
    SELECT source_column, list_sort(list_distinct([
        xs[k * steps // 10 + 1] + (xs[(k * steps + 9) // 10 + 1] - xs[k * steps // 10 + 1]) * (k * steps % 10 / 10)
        FOR k IN range(11)])) AS edges
    FROM ordered),
bins AS (SELECT *, unnest(range(1, len(edges)))::INT AS bin_no FROM deciles),
binned AS (
    SELECT *, unnest((SELECT list(category) FROM classes WHERE place > 1)) AS other
    FROM used JOIN bins USING (source_column) JOIN classes USING (category)
    WHERE x <= edges[bin_no + 1] AND (x > edges[bin_no] OR bin_no = 1))
SELECT source_column AS feature, bin_no, other AS category, (edges[bin_no] + edges[bin_no + 1]) / 2 AS midpoint,
    count(*) AS bin_rows, count(*) FILTER (binned.category = other) AS class_rows,
    count(*) FILTER (place = 1) AS reference_rows,
    CASE WHEN reference_rows = 0 THEN NULL WHEN class_rows = 0 THEN '-Infinity'::DOUBLE
        ELSE ln(class_rows / bin_rows / greatest(reference_rows / bin_rows, 1e-6)) END AS log_odds
FROM binned GROUP BY source_column, bin_no, other, edges"""
