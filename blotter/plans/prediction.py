"""Jobs that apply a saved model to new data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.models.catalogue import fit_recommended
from blotter.models.store import load_model, save_model
from blotter.models.training_set import KEY, TrainingSet, select_model_inputs
from blotter.operators.cleaning import REPORT_KEY, clean_reports
from blotter.operators.features import commonest_premises, derive_features
from blotter.plans.features import read_cleaned, read_features
from blotter.settings import SEED, TARGET
from blotter.sources.schemas import RAW_REPORTS
from blotter.sources.tables import (
    get_existing_columns,
    read_table,
    require_columns,
    write_table,
)


def score_table(
    spark: SparkSession, model_path: str, features_path: str, output_path: str, key: str
) -> DataFrame:
    """Classify every row of a feature table, labelled or not, and return the written predictions."""
    model = load_model(spark, model_path).model
    features = read_features(spark, features_path)
    require_columns(features, [key, *model.encoder.inputs], "table to score")
    scored = model.predict(
        features.select(F.col(key).alias(KEY), *model.encoder.inputs)
    )
    return write_table(
        scored.select(
            F.col(KEY).alias(key), "predicted", "confidence", "probabilities"
        ),
        output_path,
    )


def train_from_archive(
    spark: SparkSession,
    archive_path: str,
    model_path: str,
    model_key: str = "naive_bayes",
    seed: int = SEED,
) -> None:
    """Fit a model on all cleaned incidents in an archive, and save it with the archive's most frequent premises."""
    incidents = read_cleaned(spark, archive_path)
    premises = (
        commonest_premises(incidents) if "premis_desc" in incidents.columns else []
    )
    inputs = select_model_inputs(
        derive_features(incidents, premises=premises), REPORT_KEY
    )
    model = fit_recommended(
        model_key, TrainingSet(inputs.filter(F.col(TARGET).isNotNull()), seed)
    )
    save_model(spark, model, model_path, {"premises": premises})


def classify_export(
    spark: SparkSession,
    model_path: str,
    export_path: str,
    output_path: str,
    as_of: datetime,
) -> DataFrame:
    """Clean, featurise and classify a raw export with a model from `train_from_archive`.

    Premises are grouped using the list saved at training time, so each prediction is independent of the other reports.
    The output includes the rule-based category from cleaning alongside the predicted one.
    """
    model, metadata = load_model(spark, model_path)
    reports = read_table(
        spark, export_path, RAW_REPORTS, "Point the job at the raw incident export."
    )
    require_columns(reports, ["line_no", REPORT_KEY], "raw export")
    features = derive_features(
        clean_reports(reports, as_of), premises=metadata["premises"]
    )
    require_columns(features, model.encoder.inputs, "featurised export")
    scored = model.predict(features.withColumnRenamed("line_no", KEY))
    return write_table(
        scored.select(
            *get_existing_columns(scored, [REPORT_KEY, TARGET]),
            "predicted",
            "confidence"
        ),
        output_path,
    )
