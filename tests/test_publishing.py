"""Tests for publishing tables as CSV files for downstream tools."""

import pytest
from blotter.queries.features import build_feature_table, publish_csv_tables
from blotter.queries.inputs import table
from tests.helpers import rows


def test_standard_tables_are_published_with_header_and_all_rows(spark, small_tables):
    published = publish_csv_tables(spark, small_tables).toPandas()
    tables = {
        "features": build_feature_table(spark, small_tables),
        "split": table(spark, small_tables, "stored_split"),
        "comparison": table(spark, small_tables, "model_comparison"),
    }
    for name, df in tables.items():
        lines = published[published.table_name == name]
        assert (
            lines.record[lines.is_header].tolist() == [",".join(df.columns)]
            and len(lines) == df.count() + 1
        )
