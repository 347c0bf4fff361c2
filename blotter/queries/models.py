"""Queries for classifier tuning, training and scoring."""

from importlib.resources import as_file, files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.models.catalogue import SEARCHES, fit_recommended
from blotter.models.naive_bayes import NaiveBayesParams, compute_class_statistics
from blotter.models.store import load_model, save_model
from blotter.models.training_set import KEY
from blotter.plans import prediction
from blotter.plans.cleaning import CleaningSettings
from blotter.plans.comparison import model_folder
from blotter.plans.end_to_end import RunSettings, run_all
from blotter.plans.settings_file import read_settings
from blotter.plans.training import ModelSettings, run_model, tune_and_save
from blotter.queries.inputs import AS_OF, table_path, load_training_set
from blotter.sources.storage import new_scratch_path
from blotter.sources.tables import read_table


def _run_search(spark: SparkSession, data_dir: str, model_key: str) -> DataFrame:
    train_set = load_training_set(spark, data_dir)
    return tune_and_save(
        SEARCHES[model_key], train_set, new_scratch_path(spark, model_key)
    ).results


def _run_model_job(spark: SparkSession, data_dir: str, model_key: str) -> DataFrame:
    features_path = table_path(data_dir, "model_rows")
    split_path = table_path(data_dir, "stored_split")
    return run_model(
        spark,
        model_key,
        features_path,
        split_path,
        new_scratch_path(spark, "results"),
        ModelSettings(KEY),
    )


def logistic_regression_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate logistic regression over four regularisation strengths and two penalties, and refit the best."""
    return _run_search(spark, data_dir, "logistic_regression")


def decision_tree_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 144 decision tree hyperparameter combinations and refit the best."""
    return _run_search(spark, data_dir, "decision_tree")


def random_forest_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 200-tree random forests over two depths and two leaf sizes, and refit the best."""
    return _run_search(spark, data_dir, "random_forest")


def boosted_trees_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 24 boosting configurations at 300 trees per class and refit the best with early stopping."""
    return _run_search(spark, data_dir, "boosted_trees")


def neural_network_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train neural networks over two learning rates and two sizes, and select the best on the validation set."""
    return _run_search(spark, data_dir, "neural_network")


def naive_bayes_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate naive Bayes variance smoothing over eleven orders of magnitude and refit the best model."""
    return _run_search(spark, data_dir, "naive_bayes")


def logistic_regression_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model job for multinomial logistic regression and return its test predictions."""
    return _run_model_job(spark, data_dir, "logistic_regression")


def decision_tree_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model job for a single decision tree and return its test predictions."""
    return _run_model_job(spark, data_dir, "decision_tree")


def random_forest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model job for a random forest and return its test predictions."""
    return _run_model_job(spark, data_dir, "random_forest")


def boosted_trees_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model job for gradient-boosted trees and return its test predictions."""
    return _run_model_job(spark, data_dir, "boosted_trees")


def neural_network_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model job for a feed-forward network and return its test predictions."""
    return _run_model_job(spark, data_dir, "neural_network")


def naive_bayes_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model job for Gaussian naive Bayes and return its test predictions."""
    return _run_model_job(spark, data_dir, "naive_bayes")


def configured_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the random forest job from a settings file on a new split; return the search results with test accuracy."""
    with as_file(files(__package__) / "full_forest_grid.toml") as settings_path:
        settings = read_settings(settings_path, ModelSettings(KEY))
    results_dir = new_scratch_path(spark, "results")
    run_model(
        spark,
        "random_forest",
        table_path(data_dir, "model_rows"),
        f"{results_dir}/split",
        results_dir,
        settings,
    )

    model_dir = model_folder(results_dir, "random_forest")
    search_df, shares_df, metrics_df = (
        read_table(spark, f"{model_dir}/{t}")
        for t in ("search_results", "class_shares", "metrics")
    )
    best_params = vars(load_model(spark, f"{model_dir}/model").model.params)
    param_matches = [
        F.col(name).eqNullSafe(best_params[name])
        for name in settings.searches["random_forest"].choices
    ]
    accuracy = metrics_df.filter("run_kind = 'tuned'").select("accuracy").scalar()
    return search_df.select(
        "*",
        *[
            shares_df.select(F.sum(count_col)).scalar().alias(count_col)
            for count_col in ("train_rows", "test_rows")
        ],
        F.when(F.array_min(F.array(*param_matches)), accuracy).alias("tuned_accuracy"),
    ).withColumnRenamed("trees", "n_trees")


def naive_bayes_class_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class priors and the per-class mean and smoothed variance of each encoded feature."""
    return compute_class_statistics(load_training_set(spark, data_dir)).to_frame(
        spark, NaiveBayesParams()
    )


def boosted_trees_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and validation loss curves for boosted trees, marking the early stopping point."""
    return fit_recommended(
        "boosted_trees", load_training_set(spark, data_dir)
    ).loss_curve(spark)


def neural_network_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network, save the best epoch's weights and return the losses and validation accuracy per epoch."""
    network = fit_recommended("neural_network", load_training_set(spark, data_dir))
    save_model(spark, network, new_scratch_path(spark, "neural_network"))
    return network.loss_curve(spark)


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a logistic regression model, then score all model rows, including unlabelled ones."""
    output_dir = new_scratch_path(spark, "scoring")
    save_model(
        spark,
        fit_recommended("logistic_regression", load_training_set(spark, data_dir)),
        f"{output_dir}/model",
    )
    features_path = table_path(data_dir, "model_rows")
    return prediction.score_table(
        spark, f"{output_dir}/model", features_path, f"{output_dir}/predictions", KEY
    )


def predict_new_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train naive Bayes on the archive, then clean the raw export and classify it with the saved model."""
    output_dir = new_scratch_path(spark, "prediction")
    prediction.train_from_archive(
        spark, table_path(data_dir, "incident_archive"), f"{output_dir}/model"
    )
    export_path = table_path(data_dir, "incident_reports")
    return prediction.classify_export(
        spark, f"{output_dir}/model", export_path, f"{output_dir}/predictions", AS_OF
    )


def raw_to_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline, from the raw export to the comparison of the six classifiers."""
    settings = RunSettings(cleaning=CleaningSettings(AS_OF, lookup_folders=[data_dir]))
    return run_all(
        spark,
        table_path(data_dir, "incident_reports"),
        new_scratch_path(spark, "run"),
        settings,
    )
