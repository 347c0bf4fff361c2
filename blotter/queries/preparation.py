"""Queries that split and preprocess data for the classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.models.store import save_encoder
from blotter.models.training_set import KEY, TrainingSet
from blotter.operators import splits
from blotter.plans.split import shared_split
from blotter.queries.inputs import (
    load_labelled_set,
    read_rows_with_split,
    stage_split_rows,
    table,
    load_training_set,
)
from blotter.settings import TARGET
from blotter.sources.storage import new_scratch_path, stage


def _read_archive_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "incident_archive").select("dr_no", TARGET)


def _stage_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(
        read_rows_with_split(spark, data_dir)
        .filter("split = 'train'")
        .select(KEY, TARGET),
        "training-labels",
    )


def create_shared_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and save a stratified 80/20 train/test split of the archive."""
    output_dir = new_scratch_path(spark, "split")
    return shared_split(
        _read_archive_labels(spark, data_dir),
        "dr_no",
        f"{output_dir}/split",
        f"{output_dir}/reports",
    )


def stable_growing_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archive roughly 80/20, keeping train/test assignments stable as reports are added."""
    return splits.stable_split(_read_archive_labels(spark, data_dir), "dr_no")


def stored_split_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test class shares on the current rows to show whether the stored split is still stratified."""
    return splits.class_shares(read_rows_with_split(spark, data_dir))


def class_labels_and_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label index, row counts and balanced training weight of each class."""
    return splits.class_weights(read_rows_with_split(spark, data_dir))


def validation_carve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a stratified 10% of the training rows as a validation set for early stopping."""
    return splits.validation_split(_stage_training_labels(spark, data_dir), KEY)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to three stratified cross-validation folds."""
    return splits.stratified_folds(_stage_training_labels(spark, data_dir), KEY)


def fit_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the imputation, scaling and encoding parameters, and list the resulting features."""
    encoder = load_training_set(spark, data_dir).encoder
    save_encoder(spark, encoder, new_scratch_path(spark, "preprocessing"))
    return encoder.to_frame(spark)


def encode_model_features(
    spark: SparkSession, data_dir: str, dense: bool = False
) -> DataFrame:
    """Encode train and test rows with an encoder fitted on the training set; `dense` adds a full feature array."""
    split_df = stage_split_rows(spark, data_dir)
    encoder = TrainingSet(split_df.filter("split = 'train'")).encoder
    return encoder.encode(split_df).select(
        KEY,
        "split",
        load_labelled_set(spark, data_dir).label_index().alias("label_index"),
        *encoder.named_numbers(),
        encoder.hot_slots().alias("hot_slots"),
        F.lit(encoder.width).alias("width"),
        *([encoder.dense().alias("features")] if dense else []),
    )
