"""Test helpers for comparing results and building small DataFrames."""

import math
from contextlib import contextmanager
from datetime import datetime

import duckdb
import numpy as np

from blotter.operators.bounded import create_local_df
from blotter.queries.inputs import TABLES, table_path
from blotter.sources.schemas import to_ddl


def make_df(spark, schema, **columns):
    """Create a DataFrame with `schema` from the given column values. Omitted columns are null."""
    n_rows = len(next(iter(columns.values())))
    values = [columns.get(name, [None] * n_rows) for name in schema]
    return create_local_df(spark, zip(*values, strict=True), to_ddl(schema))


def column(df, name, order_by):
    return df.orderBy(order_by).toArrow()[name].to_pylist()


def rows(df):
    """Collect all rows as tuples in a deterministic order."""
    return _sorted_rows(df.toArrow())


def dense(encoder, df, classes, scaled=True):
    """Return the dense feature matrix and label indices of model rows, ordered by `row_index`."""
    encoded = (
        encoder.encode(df, scaled)
        .withColumn("features", encoder.dense())
        .orderBy("row_index")
        .collect()
    )
    return np.array([row.features for row in encoded]), np.array(
        [classes.index(row.category) for row in encoded]
    )


def predict_probabilities(model, df):
    return np.array(column(model.predict(df), "probabilities", "row_index"))


def softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@contextmanager
def configured(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same schema and rows, ignoring row order."""
    assert [(f.name, _base_type_name(f.type)) for f in actual.schema] == [
        (f.name, _base_type_name(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _base_type_name(arrow_type):
    if hasattr(arrow_type, "value_type"):
        return [_base_type_name(arrow_type.value_type)]
    return str(arrow_type).partition("[")[0]


def _sorted_rows(table):
    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    is_float = [
        str(field.type).endswith(("double", "double>", "double not null>"))
        for field in table.schema
    ]
    sort_indices = sorted(range(table.num_columns), key=is_float.__getitem__)
    records = [tuple(map(strip_timezone, row.values())) for row in table.to_pylist()]
    return sorted(
        records, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def _close(got, wanted):
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-10)
    return got == wanted
