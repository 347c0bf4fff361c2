"""Training job: fit baseline and tuned models, evaluate both on the shared test set, and explain and save the tuned one."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.evaluation import metrics, roc
from blotter.evaluation.comparison import tuning_effect
from blotter.evaluation.scores import Scores
from blotter.explain import importance, permutation, shapley
from blotter.models.catalogue import SEARCHES
from blotter.models.classifier import Classifier
from blotter.models.search import GridSearch, TuningResult
from blotter.models.store import save_model
from blotter.models.training_set import (
    KEY,
    TrainingSet,
    build_train_test,
    select_model_inputs,
)
from blotter.plans.comparison import model_folder, upsert_comparison
from blotter.plans.features import read_features
from blotter.plans.publishing import publish_reports
from blotter.plans.split import shared_split
from blotter.session import run_in_parallel
from blotter.settings import SEED, TARGET, TEST_FRACTION, VALIDATION_FRACTION
from blotter.sources.storage import materialize, temporary_staging
from blotter.sources.tables import Report, write_reports, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelSettings:
    """Configuration for the training job.

    `key` is the feature table's unique key column, and `searches` maps each model key to its grid search.
    `validation_share` is the fraction of training rows held out for early stopping. If `csv_reports` is set, the
    result tables are also published as CSV.
    """

    key: str = "dr_no"
    seed: int = SEED
    searches: Mapping[str, GridSearch] = field(default_factory=SEARCHES.copy)
    test_share: Fraction = TEST_FRACTION
    validation_share: Fraction = VALIDATION_FRACTION
    csv_reports: bool = False

    def __post_init__(self) -> None:
        if not (0 < self.test_share < 1 and 0 < self.validation_share < 1):
            raise ValueError("The test and validation shares must lie between 0 and 1.")


def comparison_table_path(results_folder: str) -> str:
    return f"{results_folder}/model_comparison"


def read_model_inputs(spark: SparkSession, features: str, key: str) -> DataFrame:
    return select_model_inputs(read_features(spark, features), key)


def split_features(
    spark: SparkSession,
    features: str,
    split: str,
    report_folder: str,
    settings: ModelSettings,
) -> tuple[TrainingSet, DataFrame]:
    """Return the training and test inputs from the shared split, creating the split if it does not exist."""
    inputs = read_model_inputs(spark, features, settings.key).withColumnRenamed(
        KEY, settings.key
    )
    split_df = shared_split(
        inputs, settings.key, split, report_folder, settings.test_share, settings.seed
    )
    return build_train_test(
        split_df.withColumnRenamed(settings.key, KEY),
        settings.seed,
        settings.validation_share,
    )


@temporary_staging()
def run_model(
    spark: SparkSession,
    model_key: str,
    features: str,
    split: str,
    results_folder: str,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Run the training job for one model family, and return the baseline and tuned test set predictions."""
    folder = model_folder(results_folder, model_key)
    train, test = split_features(spark, features, split, folder, settings)
    predictions = train_and_evaluate(
        model_key, settings.searches[model_key], train, test, results_folder
    )
    if settings.csv_reports:
        publish_reports(spark, folder, results_folder)
    return predictions


def train_and_evaluate(
    model_key: str,
    search: GridSearch,
    train: TrainingSet,
    test: DataFrame,
    results_folder: str,
) -> DataFrame:
    """Train, evaluate and explain one model family on an existing train/test split, and return the predictions."""
    spark = test.sparkSession
    folder = model_folder(results_folder, model_key)
    tuning = tune_and_save(search, train, folder, with_baseline=True)

    def predict(run_kind: str, model: Classifier) -> DataFrame:
        columns = [
            F.lit(run_kind).alias("run_kind"),
            KEY,
            TARGET,
            "predicted",
            "probabilities",
        ]
        return model.predict(train.spread(test)).select(*columns)

    def evaluate() -> DataFrame:
        combined = predict("baseline", tuning.baseline).union(
            predict("tuned", tuning.tuned)
        )
        predictions = write_table(combined, f"{folder}/predictions")
        scores = Scores(
            predictions.withColumn("model_key", F.lit(model_key)), train.classes
        )
        upsert_comparison(
            _write_evaluation_tables(scores, folder),
            results_folder,
            comparison_table_path(results_folder),
            train.seed,
        )
        return predictions

    explanations = _build_explanation_reports(
        spark, model_key, tuning.tuned, test, train.seed
    )
    predictions, _ = run_in_parallel(
        spark, [evaluate, partial(write_reports, spark, folder, explanations)]
    )
    return predictions


def tune_and_save(
    search: GridSearch, train: TrainingSet, folder: str, with_baseline: bool = False
) -> TuningResult:
    """Run a grid search, write its results with the best candidate first, and save the tuned model."""
    spark = train.rows.sparkSession
    tuning = search.tune(train, with_baseline)
    run_in_parallel(
        spark,
        [
            partial(
                write_table, tuning.results.coalesce(1), f"{folder}/search_results"
            ),
            partial(save_model, spark, tuning.tuned, f"{folder}/model"),
        ],
    )
    log.info("Best candidate: %s", tuning.results.first().asDict())
    return tuning


def _write_evaluation_tables(scores: Scores, folder: str) -> DataFrame:
    """Write all evaluation tables for a model's runs, and return the metrics per run."""
    spark = scores.table.sparkSession
    confusion_counts, ranked_scores = run_in_parallel(
        spark,
        [
            partial(materialize, metrics.aggregate_confusion_matrix(scores)),
            partial(roc.rank_scores, scores),
        ],
    )

    def compute_metrics() -> DataFrame:
        return metrics.compute_run_metrics(
            confusion_counts,
            write_table(roc.auc_by_class(ranked_scores), f"{folder}/roc_auc"),
        )

    reports = {
        "metrics": compute_metrics,
        "class_report": partial(metrics.class_report, confusion_counts),
        "confusion_matrix": partial(
            metrics.confusion_matrix, confusion_counts, scores.classes
        ),
        "conclusions": partial(metrics.run_conclusions, confusion_counts),
        "roc_points": partial(roc.roc_points, ranked_scores),
    }
    run_metrics = write_reports(spark, folder, reports)["metrics"]
    write_table(tuning_effect(run_metrics), f"{folder}/baseline_vs_tuned")
    return run_metrics


def _build_explanation_reports(
    spark: SparkSession, model_key: str, model: Classifier, test: DataFrame, seed: int
) -> dict[str, Report]:
    """Return the explainability reports for a tuned model, falling back to permutation importance."""
    match model_key:
        case "logistic_regression":
            return {
                "importance": partial(importance.coefficient_importance, spark, model)
            }
        case "decision_tree":
            return {
                "importance": partial(importance.impurity_importance, spark, model),
                "top_levels": partial(importance.top_levels, spark, model),
            }
        case "random_forest":
            return {"importance": partial(importance.importance_spread, spark, model)}
        case "boosted_trees":
            explain = partial(shapley.explain_sample, model, test, seed=seed)
            return {
                "importance": partial(importance.gain_importance, spark, model),
                "loss_curve": partial(model.loss_curve, spark),
                "attributions": lambda: shapley.attribution_importance(
                    model, explain()
                ),
            }
        case "neural_network":
            return {
                "importance": partial(
                    permutation.feature_importance, model, test, seed=seed
                ),
                "loss_curve": partial(model.loss_curve, spark),
            }
    return {"importance": partial(permutation.input_importance, model, test, seed=seed)}
