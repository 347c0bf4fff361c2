"""Queries that run a table through a streaming job and return the job's final output."""

from pyspark.sql import DataFrame, SparkSession

from blotter.evaluation.scores import RUN_KEY
from blotter.models.catalogue import fit_recommended
from blotter.models.store import save_model
from blotter.operators.features import FEATURES
from blotter.queries.inputs import AS_OF, table_path, load_training_set
from blotter.settings import TARGET
from blotter.sources.storage import new_scratch_path
from blotter.sources.tables import read_table
from blotter.streaming import jobs
from blotter.streaming.feed import FileStreamSource
from blotter.streaming.merge import read_merged


def _create_feed_and_output(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[FileStreamSource, str]:
    scratch_dir = new_scratch_path(spark, "stream")
    return (
        FileStreamSource(table_path(data_dir, table_name), f"{scratch_dir}/checkpoint"),
        f"{scratch_dir}/output",
    )


def stream_clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a stream of reports and deduplicate by report number."""
    stream, output_path = _create_feed_and_output(spark, data_dir, "incident_reports")
    jobs.upsert_cleaned_reports(spark, stream, output_path, AS_OF).awaitTermination()
    return read_merged(spark, output_path)


def stream_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive features for a stream of cleaned incidents, using a precomputed premises list."""
    stream, output_path = _create_feed_and_output(spark, data_dir, "incident_archive")
    jobs.append_features(
        spark, stream, output_path, new_scratch_path(spark, "premises")
    ).awaitTermination()
    return read_table(spark, output_path).select("dr_no", TARGET, *FEATURES)


def stream_monthly_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly counts per category, including late-arriving reports."""
    stream, output_path = _create_feed_and_output(spark, data_dir, "incident_archive")
    jobs.update_monthly_counts(spark, stream, output_path).awaitTermination()
    return read_table(spark, output_path)


def stream_score_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify a stream of model rows with a saved naive Bayes model."""
    stream, output_path = _create_feed_and_output(spark, data_dir, "model_rows")
    model_path = new_scratch_path(spark, "naive_bayes")
    save_model(
        spark,
        fit_recommended("naive_bayes", load_training_set(spark, data_dir)),
        model_path,
    )
    jobs.append_predictions(spark, stream, output_path, model_path).awaitTermination()
    return read_table(spark, output_path).drop("batch")


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each run's accuracy, macro-F1 and log loss over a stream of scored rows."""
    stream, output_path = _create_feed_and_output(spark, data_dir, "holdout_scores")
    jobs.update_metrics(spark, stream, output_path).awaitTermination()
    return read_table(spark, output_path).select(
        *RUN_KEY, "n_rows", "accuracy", "macro_f1", "log_loss"
    )
