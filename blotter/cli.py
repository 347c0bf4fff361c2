"""Command-line interface with one subcommand per job."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import SparkSession

from blotter.command_line import Arguments, Job, CommandLineApp
from blotter.models.catalogue import SEARCHES
from blotter.operators.cleaning import REPORT_KEY
from blotter.operators.features import FEATURES, TOP_PREMISES, FeatureSettings
from blotter.plans import (
    cleaning,
    diagnostics,
    end_to_end,
    features,
    overview,
    prediction,
    publishing,
    training,
)
from blotter.plans.settings_file import BadSettings, read_settings
from blotter.settings import SEED
from blotter.sources.storage import temporary_staging
from blotter.sources.tables import MissingInput, read_table
from blotter.streaming import jobs
from blotter.streaming.feed import FileStreamSource
from blotter.streaming.merge import publish_merged

_OPTIONS = {
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "time of the export, in ISO format (default: now)",
    },
    "--csv": {
        "action": "store_true",
        "help": "the export is a folder of CSV files, not Parquet",
    },
    "--lookup-folder": {
        "action": "append",
        "default": [],
        "help": "where to look for the method-code lookup",
    },
    "--format": {
        "choices": ["parquet", "csv"],
        "default": "parquet",
        "help": "format of the written table",
    },
    "--csv-reports": {
        "action": "store_true",
        "help": "publish the result tables as CSV too",
    },
    "--settings": {
        "help": "a TOML file of seed, shares, folds, baselines and grids, which overrides other options"
    },
    "tables": {
        "nargs": "+",
        "metavar": "NAME=PATH",
        "help": "a table and the name to publish it under",
    },
    "--without": {
        "nargs": "+",
        "default": [],
        "choices": FEATURES,
        "help": "features to leave out",
    },
    "--top-premises": {
        "type": int,
        "default": TOP_PREMISES,
        "help": "how many premises keep their label",
    },
    "--key": {"default": REPORT_KEY, "help": "the table's unique column"},
    "--seed": {"type": int, "default": SEED, "help": "seed of all random choices"},
    "--models": {
        "nargs": "+",
        "default": list(SEARCHES),
        "choices": SEARCHES,
        "help": "families to train",
    },
    "--family": {
        "default": "naive_bayes",
        "choices": SEARCHES,
        "help": "family to train",
    },
    "--name": {
        "default": "default",
        "help": "a used name resumes that run; a new one redoes every stage",
    },
    "--interval": {
        "help": "keep running with a batch per interval, such as '1 minute'"
    },
}


def _cleaning_settings(
    args: Arguments, file_format: str = "parquet"
) -> cleaning.CleaningSettings:
    return cleaning.CleaningSettings(
        args.as_of or datetime.now(), args.lookup_folder, file_format=file_format
    )


def _feature_settings(args: Arguments) -> FeatureSettings:
    return FeatureSettings(frozenset(args.without), args.top_premises)


def _model_settings(args: Arguments) -> training.ModelSettings:
    cli_settings = training.ModelSettings(
        args.key, args.seed, csv_reports=getattr(args, "csv_reports", False)
    )
    settings = (
        read_settings(args.settings, cli_settings) if args.settings else cli_settings
    )
    return replace(
        settings,
        searches={key: settings.searches[key] for key in getattr(args, "models", ())},
    )


def _stream_settings(args: Arguments) -> FileStreamSource:
    return FileStreamSource(args.source, args.checkpoint, args.interval)


def _clean(spark: SparkSession, args: Arguments) -> None:
    """Turn a raw export into one typed, validated and categorised row per report."""
    job = cleaning.clean_csv_folder if args.csv else cleaning.clean_table
    job(
        spark,
        args.export,
        args.cleaned,
        args.reports,
        _cleaning_settings(args, args.format),
    )


def _build_features(spark: SparkSession, args: Arguments) -> None:
    """Derive the model features from the cleaned table."""
    features.build_features(
        spark,
        args.cleaned,
        args.features,
        args.reports,
        _feature_settings(args),
        args.format,
    )


def _write_overview(spark: SparkSession, args: Arguments) -> None:
    """Write the tables behind the overview charts and the heat map."""
    overview.write_overview(spark, args.cleaned, args.reports, args.key, args.seed)


def _split(spark: SparkSession, args: Arguments) -> None:
    """Store the train/test split that all models share, unless one is stored."""
    with temporary_staging():
        training.split_features(
            spark, args.features, args.split, args.reports, _model_settings(args)
        )


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train, tune, evaluate, explain and save classifiers."""
    settings = _model_settings(args)
    for model_key in args.models:
        training.run_model(
            spark, model_key, args.features, args.split, args.results, settings
        )


def _diagnose(spark: SparkSession, args: Arguments) -> None:
    """Fit the explanatory logit, select its predictors and check its assumptions."""
    diagnostics.run_diagnostics(
        spark, args.features, args.reports, args.key, args.csv_reports
    ).show(vertical=True)


def _run_all(spark: SparkSession, args: Arguments) -> None:
    """Run every stage from the raw export to the model comparison, resuming after a stop."""
    stage_settings = (
        _cleaning_settings(args),
        _feature_settings(args),
        _model_settings(args),
    )
    settings = end_to_end.RunSettings(args.name, args.csv, *stage_settings)
    end_to_end.run_all(spark, args.export, args.folder, settings).show(truncate=False)


def _export(spark: SparkSession, args: Arguments) -> None:
    """Write tables as CSV files for people and tools without Spark."""
    paths = dict(table.split("=", 1) for table in args.tables)
    publishing.publish_tables(
        spark,
        {name: read_table(spark, path) for name, path in paths.items()},
        args.folder,
    )


def _score(spark: SparkSession, args: Arguments) -> None:
    """Classify a feature table with a saved model."""
    prediction.score_table(spark, args.model, args.features, args.predictions, args.key)


def _learn(spark: SparkSession, args: Arguments) -> None:
    """Fit one model on a whole cleaned table and save it for classifying new exports."""
    prediction.train_from_archive(
        spark, args.cleaned, args.model, args.family, args.seed
    )


def _classify(spark: SparkSession, args: Arguments) -> None:
    """Clean and classify a new raw export with a model saved by 'learn'."""
    prediction.classify_export(
        spark, args.model, args.export, args.predictions, args.as_of or datetime.now()
    )


def _stream_clean(spark: SparkSession, args: Arguments) -> None:
    """Merge arriving raw reports into a cleaned table."""
    jobs.upsert_cleaned_reports(
        spark, _stream_settings(args), args.table, args.as_of
    ).awaitTermination()


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Write the current state of a table kept by 'stream-clean' as a cleaned table for the batch jobs."""
    publish_merged(spark, args.table, args.cleaned)


def _stream_features(spark: SparkSession, args: Arguments) -> None:
    """Append the features of arriving cleaned incidents."""
    settings = _feature_settings(args)
    jobs.append_features(
        spark, _stream_settings(args), args.table, args.premises, settings
    ).awaitTermination()


def _stream_counts(spark: SparkSession, args: Arguments) -> None:
    """Keep monthly counts per category of arriving cleaned incidents."""
    jobs.update_monthly_counts(
        spark, _stream_settings(args), args.table
    ).awaitTermination()


def _stream_score(spark: SparkSession, args: Arguments) -> None:
    """Classify arriving feature rows with a saved model."""
    jobs.append_predictions(
        spark, _stream_settings(args), args.table, args.model, args.key
    ).awaitTermination()


def _stream_metrics(spark: SparkSession, args: Arguments) -> None:
    """Keep each model run's metrics on arriving scored rows."""
    jobs.update_metrics(spark, _stream_settings(args), args.table).awaitTermination()


# Maps each subcommand to its job function and its space-separated positional arguments and options.
_COMMANDS: dict[str, tuple[Job, str]] = {
    "clean": (_clean, "export cleaned reports --csv --as-of --lookup-folder --format"),
    "features": (
        _build_features,
        "cleaned features reports --without --top-premises --format",
    ),
    "overview": (_write_overview, "cleaned reports --key --seed"),
    "split": (_split, "features split reports --key --seed --settings"),
    "train": (
        _train,
        "features split results --models --key --seed --settings --csv-reports",
    ),
    "diagnose": (_diagnose, "features reports --key --csv-reports"),
    "all": (
        _run_all,
        "export folder --name --csv --as-of --lookup-folder --without --top-premises --models --key --seed"
        " --settings --csv-reports",
    ),
    "export": (_export, "folder tables"),
    "score": (_score, "model features predictions --key"),
    "learn": (_learn, "cleaned model --family --seed"),
    "classify": (_classify, "model export predictions --as-of"),
    "stream-clean": (_stream_clean, "source checkpoint table --interval --as-of"),
    "publish": (_publish, "table cleaned"),
    "stream-features": (
        _stream_features,
        "source checkpoint table premises --interval --without --top-premises",
    ),
    "stream-counts": (_stream_counts, "source checkpoint table --interval"),
    "stream-score": (_stream_score, "source checkpoint table model --interval --key"),
    "stream-metrics": (_stream_metrics, "source checkpoint table --interval"),
}


def main(argv: Sequence[str] | None = None) -> None:
    description = "Clean, profile and classify incident reports."
    CommandLineApp(
        "blotter", description, _COMMANDS, _OPTIONS, (MissingInput, BadSettings)
    ).run(argv)
