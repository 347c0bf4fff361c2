"""DuckDB reference SQL for the exact results of the data preparation queries."""

from blotter.queries.features_sql import nullify_non_finite_sql
from blotter.queries.profiling_sql import rounded_percent_sql
from blotter.settings import NUMERIC_FEATURES, CATEGORICAL_FEATURES

MODEL_ROWS = nullify_non_finite_sql("model_rows")
LABELLED = f"(FROM {MODEL_ROWS} LEFT JOIN stored_split USING (row_index) WHERE category IS NOT NULL)"
TRAINING = f"(FROM {LABELLED} WHERE split = 'train')"


def unpivot_numeric_sql(table: str) -> str:
    """Return a subquery that unpivots `table` to one row per record and numeric feature."""
    return f"""(
    SELECT row_index, category, unnest({list(NUMERIC_FEATURES)}) AS source_column,
        unnest([{", ".join(NUMERIC_FEATURES)}]::DOUBLE[]) AS x
    FROM {table})"""


def unpivot_categorical_sql(table: str) -> str:
    """Return a subquery that unpivots `table` to one row per record and categorical feature."""
    return f"""(
    SELECT row_index, category, unnest({list(CATEGORICAL_FEATURES)}) AS source_column,
        unnest([coalesce(text, 'Missing') FOR text IN [{", ".join(CATEGORICAL_FEATURES)}]]) AS level
    FROM {table})"""


def fit_preprocessing_sql(table: str, stddev_func: str = "stddev_pop") -> str:
    """Return SQL that fits imputation, scaling and one-hot encoding on `table`, with one row per encoded feature."""
    return f"""
    WITH filled AS (SELECT *, coalesce(median(x) OVER (PARTITION BY source_column), 0) AS fill_value
        FROM {unpivot_numeric_sql(table)}),
    features AS (
        SELECT source_column, NULL AS level, fill_value, avg(coalesce(x, fill_value)) AS mean,
            coalesce(nullif({stddev_func}(coalesce(x, fill_value)), 0), 1) AS scale
        FROM filled GROUP BY ALL
        UNION ALL
        SELECT DISTINCT source_column, level, NULL, NULL, NULL FROM {unpivot_categorical_sql(table)})
    SELECT (row_number() OVER (
            ORDER BY list_position({[*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]}, source_column), level) - 1)::INT AS slot,
        concat_ws('_', source_column, level) AS feature, *
    FROM features"""


def scale_numeric_sql(table: str) -> str:
    """Return a subquery with one column per numeric feature, imputed and standardised using the `fitted` CTE."""
    scaled_expr = "max((coalesce(x, fill_value) - mean) / scale)"
    columns = ", ".join(
        f"{scaled_expr} FILTER (source_column = '{name}') AS {name}"
        for name in NUMERIC_FEATURES
    )
    return f"(SELECT row_index, {columns} FROM {unpivot_numeric_sql(table)} JOIN fitted USING (source_column) GROUP BY ALL)"


_SPLIT_COUNTS = f"""(
    SELECT category, count(*) AS n_rows, count(*) FILTER (split = 'train') AS train_rows,
        count(*) FILTER (split = 'test') AS test_rows, sum(train_rows) OVER () AS all_train,
        sum(test_rows) OVER () AS all_test
    FROM {LABELLED} GROUP BY category)"""

CLASS_SHARES = f"""
SELECT category, train_rows, test_rows, n_rows - train_rows - test_rows AS unused_rows,
    {rounded_percent_sql("train_rows", "all_train", 2)} AS train_pct,
    {rounded_percent_sql("test_rows", "all_test", 2)} AS test_pct
FROM {_SPLIT_COUNTS}"""

CLASS_WEIGHTS = f"""
SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS label_index, n_rows, train_rows,
    all_train / nullif(count(*) FILTER (train_rows > 0) OVER () * train_rows, 0) AS balanced_weight
FROM {_SPLIT_COUNTS}"""

FITTED_PREPROCESSING = fit_preprocessing_sql(TRAINING)

ENCODED_ROWS = f"""
WITH fitted AS ({FITTED_PREPROCESSING}),
labels AS (SELECT row_index, split, (dense_rank() OVER (ORDER BY category) - 1)::INT AS label_index FROM {LABELLED}),
hot AS (
    SELECT row_index, list(slot ORDER BY slot) AS slots
    FROM {unpivot_categorical_sql(LABELLED)} JOIN fitted USING (source_column, level) GROUP BY row_index)
SELECT * EXCLUDE (slots), coalesce(slots, []) AS hot_slots, (SELECT count(*) FROM fitted)::INT AS width
FROM labels JOIN {scale_numeric_sql(LABELLED)} USING (row_index) LEFT JOIN hot USING (row_index)
WHERE split IN ('train', 'test')"""
