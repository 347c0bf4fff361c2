"""Streaming jobs. Each reuses the operators of its batch counterpart, so both produce the same results.

No job sets a watermark, because reports can arrive years late and must not be dropped.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.evaluation.metrics import aggregate_confusion_matrix, summarize_cells
from blotter.evaluation.scores import RUN_KEY, Scores
from blotter.models.store import load_model
from blotter.models.training_set import KEY
from blotter.operators.bounded import create_local_df
from blotter.operators.cleaning import clean_reports
from blotter.operators.features import (
    FeatureSettings,
    commonest_premises,
    derive_features,
)
from blotter.plans.features import read_cleaned
from blotter.profiling.counts import month_start
from blotter.settings import TARGET
from blotter.sources import schemas
from blotter.sources.tables import read_table, table_exists, write_table
from blotter.streaming.feed import FileStreamSource, build_aggregation_session
from blotter.streaming.merge import merge_reports


def upsert_cleaned_reports(
    spark: SparkSession,
    stream: FileStreamSource,
    table_path: str,
    as_of: datetime | None = None,
) -> StreamingQuery:
    """Clean a stream of raw reports and merge them into `table_path`. Read the result with `read_merged`.

    If `as_of` is omitted, each micro-batch uses its processing time.
    """

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        merge_reports(
            clean_reports(batch_df, as_of or datetime.now()),
            table_path,
            stream.kept_snapshots,
        )

    return stream.start(
        stream.read(spark, schemas.RAW_REPORTS).writeStream.foreachBatch(merge_batch)
    )


def append_features(
    spark: SparkSession,
    stream: FileStreamSource,
    table_path: str,
    premises_path: str,
    settings: FeatureSettings = FeatureSettings(),
) -> StreamingQuery:
    """Derive features for a stream of cleaned incidents and append them to `table_path`.

    The first run computes the premises list from the existing source files and saves it. Restarts
    reuse it, so each label always maps to the same group.
    """
    if table_exists(spark, premises_path):
        premises = read_table(spark, premises_path).first().premises
    else:
        premises = commonest_premises(
            read_cleaned(spark, stream.source), settings.top_premises
        )
        write_table(
            create_local_df(spark, [(premises,)], "premises array<string>"),
            premises_path,
        )
    return stream.append(
        derive_features(
            stream.read(spark, schemas.CLEANED_INCIDENTS), settings, premises
        ),
        table_path,
    )


def update_monthly_counts(
    spark: SparkSession, stream: FileStreamSource, table_path: str
) -> StreamingQuery:
    """Maintain incident counts by month and category. The streaming state is one counter per group."""
    dated_df = stream.read(
        build_aggregation_session(spark), schemas.CLEANED_INCIDENTS
    ).filter("date_occ IS NOT NULL")
    counts_df = dated_df.groupBy(month_start(), TARGET).agg(
        F.count("*").alias("incidents")
    )
    return stream.upsert(counts_df, table_path, ["month_start", TARGET])


def append_predictions(
    spark: SparkSession,
    stream: FileStreamSource,
    table_path: str,
    model_path: str,
    key: str = KEY,
) -> StreamingQuery:
    """Classify a stream of model rows with a saved model of any size, using the batch scoring logic."""
    model = load_model(spark, model_path).model
    schema = {key: "bigint"} | {
        name: schemas.MODEL_ROWS[name] for name in model.encoder.inputs
    }

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return model.predict(batch_df.withColumnRenamed(key, KEY)).select(
            F.col(KEY).alias(key), "predicted", "confidence"
        )

    return stream.append_batches(stream.read(spark, schema), table_path, score_batch)


def update_metrics(
    spark: SparkSession, stream: FileStreamSource, table_path: str
) -> StreamingQuery:
    """Maintain per-run metrics over a stream of scored rows. The streaming state is each run's confusion matrix."""
    confusion_df = aggregate_confusion_matrix(
        Scores.from_columns(
            stream.read(build_aggregation_session(spark), schemas.HOLDOUT_SCORES)
        )
    )
    return stream.upsert(confusion_df, table_path, RUN_KEY, summarize_cells)
