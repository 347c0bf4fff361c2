"""Readers for the standard input tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from blotter.models.training_set import KEY, TrainingSet, build_train_test
from blotter.operators.splits import apply_split
from blotter.session import configure
from blotter.sources import schemas
from blotter.sources.storage import stage

# Snapshot date of the standard raw export.
AS_OF = datetime(2025, 1, 1)

TABLES = {
    "incident_reports": schemas.RAW_REPORTS,
    "export_lines": schemas.FILE_LINES,
    "mo_code_lines": schemas.LOOKUP_LINES,
    "incident_archive": schemas.CLEANED_INCIDENTS,
    "model_rows": schemas.MODEL_ROWS,
    "stored_split": schemas.STORED_SPLIT,
    "holdout_scores": schemas.HOLDOUT_SCORES,
    "model_comparison": schemas.MODEL_COMPARISON,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    configure(spark)
    return spark.read.schema(schemas.to_ddl(TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def read_rows_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the labelled model rows to the stored split; `split` is null for unmatched rows."""
    return apply_split(
        table(spark, data_dir, "model_rows"),
        table(spark, data_dir, "stored_split"),
        KEY,
    )


def stage_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the train and test rows in shared storage so that later reads do not recompute the join."""
    return stage(
        read_rows_with_split(spark, data_dir).filter("split IN ('train', 'test')"),
        "split-rows",
    )


def load_train_test(
    spark: SparkSession, data_dir: str
) -> tuple[TrainingSet, DataFrame]:
    return build_train_test(stage_split_rows(spark, data_dir))


def load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return TrainingSet(
        stage(
            read_rows_with_split(spark, data_dir).filter("split = 'train'"),
            "training-rows",
        )
    )


def load_labelled_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    """Load all model rows with a non-null category, regardless of split."""
    return TrainingSet(
        table(spark, data_dir, "model_rows").filter("category IS NOT NULL")
    )
