"""Hyperparameter tuning by macro-F1 on held-out training data."""

import statistics
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from typing import Any

from pyspark.sql import DataFrame

from blotter.evaluation.metrics import macro_f1
from blotter.evaluation.scores import argmax_class
from blotter.models.classifier import Classifier
from blotter.models.training_set import TrainingSet
from blotter.operators.bounded import create_local_df
from blotter.session import run_in_parallel
from blotter.settings import N_FOLDS

Params = Any
FitFn = Callable[[TrainingSet, Sequence[Params]], Sequence[Classifier]]
EvaluateFn = Callable[[TrainingSet, Sequence[Params], DataFrame], list[float]]

_SPARK_TYPES = {
    int: "int",
    float: "double",
    str: "string",
    bool: "boolean",
    tuple: "string",
}


@dataclass(frozen=True)
class TuningResult:
    """The search `results` table, the `tuned` model and, if requested, the `baseline` model."""

    results: DataFrame
    tuned: Classifier
    baseline: Classifier | None = None


@dataclass(frozen=True)
class GridSearch:
    """Cross-validates every combination of `choices` and refits the best on the full training set.

    Choices override fields of `search_base` during the search and of `refit_base` during the refit; both
    default to `baseline`. Unlike in Spark ML's `CrossValidator`, all candidates for a fold are passed to `fit`
    together, so they share preprocessing and passes over the data.

    The baseline is fitted together with the refit. Set `baseline_meanwhile` to fit it concurrently with the
    search instead, which is faster when a fit is a long sequence of short jobs. Model families whose
    candidates are too large to hold in memory at once can provide `assess`, which scores a fold while fitting.
    """

    fit: FitFn
    baseline: Params
    choices: Mapping[str, Sequence]
    search_base: Params = None
    refit_base: Params = None
    folds: int = N_FOLDS
    baseline_meanwhile: bool = False
    assess: EvaluateFn | None = None

    @property
    def combinations(self) -> list[dict[str, Any]]:
        return [
            dict(zip(self.choices, values))
            for values in product(*self.choices.values())
        ]

    @property
    def candidates(self) -> list[Params]:
        return [
            replace(self.search_base or self.baseline, **overrides)
            for overrides in self.combinations
        ]

    def tune(self, train: TrainingSet, with_baseline: bool = False) -> TuningResult:
        train.require_rows()

        def score_fold(fold_train: TrainingSet, holdout_df: DataFrame) -> list[float]:
            if self.assess:
                return self.assess(fold_train, self.candidates, holdout_df)
            return compute_holdout_f1(self.fit(fold_train, self.candidates), holdout_df)

        baselines = [self.baseline] if with_baseline else []
        concurrent_params, deferred_params = (
            (baselines, []) if self.baseline_meanwhile else ([], baselines)
        )
        # The refit's encoder doesn't depend on the search result, so fit it concurrently with the folds.
        fold_jobs = [partial(score_fold, *fold) for fold in train.folds(self.folds)]
        extra_jobs = [
            lambda: train.encoder,
            lambda: self.fit(train, concurrent_params) if concurrent_params else [],
        ]
        *scores_by_fold, _, concurrent_models = run_in_parallel(
            train.rows.sparkSession, [*fold_jobs, *extra_jobs]
        )
        scores_by_candidate = [list(scores) for scores in zip(*scores_by_fold)]
        means = [statistics.fmean(scores) for scores in scores_by_candidate]
        metrics = [
            (
                scores,
                mean,
                statistics.pstdev(scores),
                1 + sum(other > mean for other in means),
            )
            for scores, mean in zip(scores_by_candidate, means)
        ]
        metrics_schema = "fold_scores array<double>, mean_test_score double, std_test_score double, rank_test_score int"
        best_params = replace(
            self.refit_base or self.baseline,
            **self.combinations[means.index(max(means))],
        )
        models = [*self.fit(train, [best_params, *deferred_params]), *concurrent_models]
        return TuningResult(
            self._results(train, means, metrics, metrics_schema), *models
        )

    def _results(
        self,
        train: TrainingSet,
        scores: list[float],
        metrics: list[tuple],
        metrics_schema: str,
    ) -> DataFrame:
        """Return one row of hyperparameters and `metrics` per combination, sorted by descending score."""
        dtypes = {
            name: _infer_column_type(values) for name, values in self.choices.items()
        }
        rows = [
            (
                *(
                    _to_column_value(value, dtypes[name])
                    for name, value in overrides.items()
                ),
                *row_metrics,
            )
            for _, overrides, row_metrics in sorted(
                zip(scores, self.combinations, metrics), key=lambda row: -row[0]
            )
        ]
        schema = ", ".join(
            [*(f"{name} {dtype}" for name, dtype in dtypes.items()), metrics_schema]
        )
        return create_local_df(train.rows.sparkSession, rows, schema)


class ValidationSearch(GridSearch):
    """Compares candidates on the early-stopping validation set and keeps the best without refitting."""

    def tune(self, train: TrainingSet, with_baseline: bool = False) -> TuningResult:
        unique_params = list(
            dict.fromkeys(
                [*self.candidates, self.baseline] if with_baseline else self.candidates
            )
        )
        models_by_params = dict(zip(unique_params, self.fit(train, unique_params)))
        models = [models_by_params[params] for params in self.candidates]
        scores = compute_holdout_f1(models, train.carved.filter("role = 'validation'"))
        best_idx = scores.index(max(scores))
        metrics = [
            (idx + 1, score, idx == best_idx) for idx, score in enumerate(scores)
        ]
        metrics_schema = "candidate_no int, val_macro_f1 double, is_best boolean"
        results_df = self._results(train, scores, metrics, metrics_schema)
        reordered_df = results_df.select(
            "candidate_no", *self.choices, "val_macro_f1", "is_best"
        )
        return TuningResult(
            reordered_df,
            models[best_idx],
            models_by_params[self.baseline] if with_baseline else None,
        )


def _infer_column_type(values: Sequence) -> str:
    dtypes = {_SPARK_TYPES[type(value)] for value in values if value is not None}
    return next(
        (dtype for dtype in ("string", "double", "boolean") if dtype in dtypes), "int"
    )


def _to_column_value(value: Any, dtype: str) -> Any:
    if dtype != "string" or value is None:
        return value
    return str(list(value) if isinstance(value, tuple) else value)


def compute_holdout_f1(
    models: Sequence[Classifier], holdout_df: DataFrame
) -> list[float]:
    """Return each model's macro-F1 on labelled data, or 0 if it is empty. The models must come from the same fit."""
    first_model = models[0]
    scored_df = first_model.score_each(models, first_model.encode(holdout_df))
    f1_df = macro_f1(
        scored_df.withColumn("predicted", argmax_class(first_model.classes, "scores")),
        ["candidate"],
    )
    f1_by_candidate = {row.candidate: row.macro_f1 for row in f1_df.collect()}
    return [f1_by_candidate.get(candidate, 0.0) for candidate in range(len(models))]
