"""Queries that derive model features from cleaned incidents."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.features import (
    audit_features,
    commonest_premises,
    derive_features,
    premises_group,
)
from blotter.plans.features import build_features
from blotter.plans.publishing import publish_tables, read_records
from blotter.queries.inputs import table, table_path
from blotter.sources.storage import new_scratch_path


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job: add calendar, time, age, flag and premises features and drop target-leakage columns."""
    output_dir = new_scratch_path(spark, "features")
    cleaned_path = table_path(data_dir, "incident_archive")
    return build_features(
        spark, cleaned_path, f"{output_dir}/features", f"{output_dir}/reports"
    )


def group_rare_premises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the 20 most frequent premises labels and group all other incidents under 'Other'."""
    incidents_df = table(spark, data_dir, "incident_archive")
    group_col = premises_group(commonest_premises(incidents_df))
    return incidents_df.select("dr_no", "premis_desc", group_col.alias("premis_group"))


def feature_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count known ages, weapons, missing coordinates and rare premises labels grouped under 'Other'."""
    return audit_features(table(spark, data_dir, "incident_archive"))


def publish_csv_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the features, split and model comparison tables as CSV and return the records read back."""
    tables = {
        "features": derive_features(table(spark, data_dir, "incident_archive")),
        "split": table(spark, data_dir, "stored_split"),
        "comparison": table(spark, data_dir, "model_comparison"),
    }
    published = publish_tables(spark, tables, new_scratch_path(spark, "published"))
    record_dfs = [
        read_records(spark, published[name]).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in tables
    ]
    return reduce(DataFrame.union, record_dfs)
