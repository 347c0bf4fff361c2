"""Tests for the split, training and diagnostic queries with full settings: columns, keys, grids and model quality."""

import math
from dataclasses import astuple
from itertools import product

import numpy as np
import pytest

from blotter.models.catalogue import RECOMMENDED_PARAMS, SEARCHES
from blotter.queries import cleaning, diagnostics, inputs, models, preparation
from tests.helpers import dense

GRIDS = {
    "logistic_regression": {"c": [0.01, 0.1, 1, 10], "penalty": ["l1", "l2"]},
    "decision_tree": {
        "max_depth": [5, 10, 20, None],
        "min_samples_split": [2, 10, 50],
        "min_samples_leaf": [1, 5, 20],
        "criterion": ["gini", "entropy"],
        "class_weight": ["none", "balanced"],
    },
    "random_forest": {"max_depth": [10, 20], "min_samples_leaf": [1, 5]},
    "naive_bayes": {
        "var_smoothing": [float(f"1e-{exponent}") for exponent in range(1, 12)]
    },
    "boosted_trees": {
        "max_depth": [3, 5, 7],
        "learning_rate": [0.05, 0.1],
        "min_child_weight": [1, 5],
        "min_split_gain": [0, 1],
    },
}
SCORE_COLUMNS = ["fold_scores", "mean_test_score", "std_test_score", "rank_test_score"]


@pytest.fixture(scope="module")
def fitted():
    return {}


@pytest.fixture(scope="module")
def sides(spark, medium_tables):
    return (
        inputs.read_rows_with_split(spark, medium_tables)
        .toPandas()
        .set_index("row_index")
    )


@pytest.fixture(scope="module")
def shares(sides):
    return sides.category[sides.split == "train"].value_counts(normalize=True)


def majority_baseline_f1(class_proportions):
    return (
        2
        * class_proportions.max()
        / (1 + class_proportions.max())
        / len(class_proportions)
    )


def entropy(class_proportions):
    return -sum(p * math.log(p) for p in class_proportions if p)


def assert_valid_search_results(results, grid, n_folds):
    rows = results.to_pylist()
    assert results.column_names[: len(grid) + 4] == [*grid, *SCORE_COLUMNS]
    assert len(rows) == math.prod(map(len, grid.values()))
    assert {tuple(row[name] for name in grid) for row in rows} == set(
        product(*grid.values())
    )
    for row in rows:
        scores, mean, std, rank = (row[name] for name in SCORE_COLUMNS)
        assert len(scores) == n_folds and (mean, std) == pytest.approx(
            (np.mean(scores), np.std(scores))
        )
        assert rank == 1 + sum(other["mean_test_score"] > mean for other in rows)


def test_baseline_and_recommended_params():
    assert {key: astuple(search.baseline) for key, search in SEARCHES.items()} == {
        "logistic_regression": (1, "l2"),
        "decision_tree": (1, False, None, 2, 1, "gini", "none", "sqrt"),
        "random_forest": (300, True, None, 2, 1, "gini", "none", "sqrt"),
        "boosted_trees": (800, 50, 5, 0.05, 0.8, 0.8, 5, 1, 0.5, 2, 256),
        "neural_network": (0.001, (128, 64), 0.3, 256, 50, 5, 0.0001, 2, 128),
        "naive_bayes": (1e-9,),
    }
    assert {key: astuple(params) for key, params in RECOMMENDED_PARAMS.items()} == {
        "logistic_regression": (10, "l2"),
        "decision_tree": (1, False, None, 50, 5, "entropy", "none", "sqrt"),
        "random_forest": (200, True, 20, 2, 1, "gini", "none", "sqrt"),
        "boosted_trees": (800, 50, 7, 0.1, 0.8, 0.8, 1, 0, 0.5, 2, 256),
        "neural_network": (0.001, (256, 128), 0.3, 256, 50, 5, 0.0001, 2, 128),
        "naive_bayes": (0.01,),
    }
    assert astuple(SEARCHES["boosted_trees"].candidates[0]) == (
        300,
        None,
        3,
        0.05,
        1,
        1,
        1,
        0,
        0,
        1,
        256,
    )
    assert (
        SEARCHES["random_forest"].search_base.trees
        == SEARCHES["random_forest"].refit_base.trees
        == 200
    )


def test_settings_file_configures_random_forest_job(
    spark, medium_tables, sides, shares
):
    results = models.configured_model_run(spark, medium_tables).toArrow()
    grid = {
        "n_trees": [100, 300],
        "max_depth": [10, 20, None],
        "min_samples_leaf": [1, 5],
    }
    assert_valid_search_results(results, grid | {"max_features": ["sqrt", "log2"]}, 4)
    results_pdf = results.to_pandas()
    assert set(zip(results_pdf.train_rows, results_pdf.test_rows)) == {
        (len(sides) * 3 // 4, math.ceil(len(sides) / 4))
    }
    assert results_pdf.rank_test_score[results_pdf.tuned_accuracy.notna()].tolist() == [
        1
    ]
    assert (
        results_pdf.tuned_accuracy.max() >= shares.max() + 0.1
        and results_pdf.mean_test_score.min() >= majority_baseline_f1(shares) + 0.2
    )
    assert (
        results_pdf[results_pdf.max_depth == 10]
        .groupby("max_features")
        .mean_test_score.mean()
        .idxmax()
        == "sqrt"
    )


def test_full_pipeline_compares_baseline_and_tuned_runs_for_all_models(
    spark, medium_tables
):
    comparison = models.raw_to_model_comparison(spark, medium_tables).toPandas()
    categories = (
        cleaning.clean_incidents(spark, medium_tables)
        .select("category")
        .toPandas()
        .category
    )
    assert sorted(zip(comparison.model_key, comparison.run_kind)) == sorted(
        product(SEARCHES, ["baseline", "tuned"])
    )
    assert set(zip(comparison.train_rows, comparison.test_rows)) == {
        (len(categories) * 4 // 5, math.ceil(len(categories) / 5))
    }
    assert (
        comparison.accuracy[comparison.run_kind == "tuned"].min()
        >= categories.value_counts(normalize=True).max() + 0.1
    )


@pytest.mark.parametrize(
    ("query", "columns", "value", "share", "slack"),
    [
        (preparation.create_shared_split, "dr_no category split", "test", 1 / 5, 1),
        (preparation.stable_growing_split, "dr_no category split", "test", 1 / 5, 25),
        (
            preparation.validation_carve,
            "row_index category role",
            "validation",
            1 / 10,
            1,
        ),
        (preparation.stratified_folds, "row_index category fold", 2, 1 / 3, 1),
    ],
)
def test_splits_are_stratified_by_class(
    spark, small_tables, query, columns, value, share, slack
):
    assignments = query(spark, small_tables).toPandas()
    assert list(assignments) == columns.split() and assignments.iloc[:, 0].is_unique
    selected_by_class = (assignments.iloc[:, 2] == value).groupby(assignments.category)
    assert abs(selected_by_class.sum().sum() - share * len(assignments)) < slack
    assert (
        selected_by_class.sum()
        - selected_by_class.sum().sum() * selected_by_class.size() / len(assignments)
    ).abs().max() <= slack


def test_diagnostic_queries_match_full_job_summary(spark, medium_tables, sides):
    def run_query(query):
        return query(spark, medium_tables).toPandas()

    summary = run_query(diagnostics.logit_diagnostics_run).iloc[0]
    vifs = run_query(diagnostics.variance_inflation_factors)
    assert (summary.n_rows, summary.reference_class) == (
        len(sides),
        sides.category.mode()[0],
    )
    assert vifs.feature.nunique() == len(vifs) == summary.predictors_initial
    assert (
        (vifs.vif >= 10).sum()
        == (vifs.flag == "PROBLEMATIC").sum()
        == summary.problematic_vifs
    )

    wald_tests = run_query(diagnostics.multinomial_logit_significance)
    assert (
        len(wald_tests.drop_duplicates(["feature", "class_vs_reference"]))
        == len(wald_tests)
        == 3 * (len(vifs) + 1)
    )
    np.testing.assert_allclose(wald_tests.z, wald_tests.coef / wald_tests.std_err)
    dropped = run_query(diagnostics.backward_elimination_log).dropna(
        subset="feature_dropped"
    )
    assert len(dropped) == summary.predictors_initial - summary.predictors_final
    assert (dropped.best_p_value >= 0.05).all()

    influence = run_query(diagnostics.influence_all_rows)
    assert list(influence) == [
        "row_index",
        "category",
        "leverage",
        "cooks_distance",
        "threshold",
        "flagged",
    ]
    assert sorted(influence.row_index) == sorted(sides.index)
    assert influence.leverage.sum() == pytest.approx(summary.predictors_final + 1)
    assert (
        influence.flagged.sum()
        == (influence.cooks_distance > 4 / len(sides)).sum()
        == summary.flagged_rows
    )
    flagged = run_query(diagnostics.influence_flagged_rows)
    assert (
        len(flagged)
        and flagged.row_index.is_unique
        and flagged.cooks_distance.min() > 4 / len(sides)
    )
