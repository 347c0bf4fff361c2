"""Tests that compare logit inference with textbook formulas evaluated on a dense matrix."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.diagnostics import assumptions, logit
from blotter.diagnostics.collinearity import Collinearity
from blotter.diagnostics.design import DesignMatrix
from blotter.diagnostics.influence import find_influential_rows
from blotter.models.training_set import TrainingSet
from blotter.plans.diagnostics import run_diagnostics
from blotter.sources.schemas import MODEL_ROWS
from blotter.sources.tables import MissingInput, read_table
from tests.helpers import dense, make_df, rows, softmax


@pytest.fixture(scope="module")
def design(spark):
    """Build a design matrix where only lat and one area affect the category, and lon is correlated with lat."""
    rng, n = np.random.default_rng(5), 1_500
    lat = rng.normal(size=n)
    area = rng.choice(["north", "south", "west"], n)
    utilities = np.column_stack([np.ones(n), lat, area == "south"]) + rng.gumbel(
        size=(n, 3)
    )
    columns = {
        "row_index": range(n),
        "category": np.array(["a", "b", "c"])[utilities.argmax(axis=1)].tolist(),
        "lat": lat,
        "lon": lat + rng.normal(scale=0.25, size=n),
        "vict_age": np.where(rng.random(n) < 0.1, math.nan, rng.exponential(30, n)),
        "area_name": area.tolist(),
    }
    return DesignMatrix(
        TrainingSet(make_df(spark, MODEL_ROWS, **columns).select(*columns))
    )


def with_intercept(design, feature_indices=slice(None)):
    x, y = dense(design.encoder, design.data.rows, design.data.classes)
    return np.column_stack([x[:, feature_indices], np.ones(len(y))]), y


def reference_logit(x, y):
    """Return the coefficients relative to class 0, their covariance matrix and the fitted probabilities."""
    k = y.max()
    coefficients = np.zeros((y.max(), x.shape[1]))
    for _ in range(20):
        p = softmax(np.column_stack([np.zeros(len(y)), x @ coefficients.T]))[:, 1:]
        weights = p[:, :, None] * (np.eye(k) - p[:, None, :])
        covariance = np.linalg.inv(
            np.einsum("nab,ni,nj->aibj", weights, x, x).reshape(coefficients.size, -1)
        )
        coefficients += (
            covariance @ ((np.eye(k + 1)[y, 1:] - p).T @ x).ravel()
        ).reshape(k, -1)
    return coefficients, covariance, p


def reference_p_values(x, y):
    coefficients, covariance, _ = reference_logit(x, y)
    z = coefficients / np.sqrt(covariance.diagonal()).reshape(coefficients.shape)
    return np.vectorize(math.erfc)(np.abs(z) / math.sqrt(2))


def reference_vif(x, column_index):
    rss = np.linalg.lstsq(np.delete(x, column_index, axis=1), x[:, column_index])[1][0]
    return len(x) * x[:, column_index].var() / rss


def test_predictor_names_are_sanitised_and_unique(spark):
    areas = ["A", "a b", "a-b", "a/b", "x, (y)'s"]
    df = make_df(
        spark, MODEL_ROWS, row_index=range(5), category=["a"] * 5, area_name=areas
    )
    names = DesignMatrix(
        TrainingSet(df.select("row_index", "category", "area_name"))
    ).predictors
    assert names == [
        "area_name_a_b",
        "area_name_a_b_",
        "area_name_a_b__",
        "area_name_x_ys",
    ]


def test_perfect_collinearity_does_not_affect_other_vifs(spark, design):
    x, _ = with_intercept(design)
    extended_design = DesignMatrix(
        TrainingSet(
            design.data.rows.selectExpr("*", "area_name AS vict_sex", "3 AS hour")
        )
    )
    with extended_design.blocks() as blocks:
        vifs = {
            row.feature: row[1:]
            for row in Collinearity.measure(extended_design, blocks)
            .to_frame(spark)
            .collect()
        }
    assert vifs["lat"] == (pytest.approx(reference_vif(x, 0)), "PROBLEMATIC")
    assert vifs["vict_age"] == (pytest.approx(reference_vif(x, 2)), "OK")
    assert vifs["area_name_west"] == vifs["vict_sex_west"] == (math.inf, "PROBLEMATIC")
    assert vifs["hour"] == (None, "N/A")


def test_wald_tests_match_reference(spark, design):
    with design.blocks() as blocks:
        actual = logit.build_coefficient_table(
            spark, design, logit.fit_logit(design, blocks)
        ).toPandas()
    coefficients, covariance, _ = reference_logit(*with_intercept(design))
    assert actual.converged.all() and actual.class_vs_reference.unique().tolist() == [
        "b vs a",
        "c vs a",
    ]
    assert actual.feature.tolist() == [*design.predictors, "const"] * 2
    np.testing.assert_allclose(actual.coef, coefficients.ravel(), atol=1e-7)
    np.testing.assert_allclose(actual.std_err**2, covariance.diagonal(), rtol=1e-6)
    np.testing.assert_allclose(
        actual.p_value, reference_p_values(*with_intercept(design)).ravel(), rtol=1e-5
    )


@pytest.mark.parametrize(
    "spoiler",
    [
        "area_name AS vict_sex",
        "3 AS hour",
        "IF(category != 'b' AND row_index % 50 = 0, 'rare', 'common') AS vict_sex",
        "int(category = 'b') + row_index / 1e4 AS hour",
    ],
)
def test_collinearity_and_separation_are_reported_as_not_converged(
    spark, design, spoiler
):
    degenerate_design = DesignMatrix(
        TrainingSet(design.data.rows.selectExpr("*", spoiler))
    )
    with degenerate_design.blocks() as blocks:
        selection = logit.eliminate_backward(
            degenerate_design, blocks, Collinearity.measure(degenerate_design, blocks)
        )
    coefficients_df = logit.build_coefficient_table(
        spark, degenerate_design, selection.fit
    )
    assert selection.steps == []
    assert [row.converged for row in coefficients_df.collect()] == [False] * 2 * (
        len(degenerate_design.predictors) + 1
    )


def test_backward_elimination_drops_least_significant_predictor_at_each_step(design):
    with design.blocks() as blocks:
        collinearity = Collinearity.measure(design, blocks)
        selection = logit.eliminate_backward(design, blocks, collinearity)
        single_drop = logit.eliminate_backward(
            design, blocks, collinearity, max_drops=1
        )
        all_dropped = logit.eliminate_backward(
            design, blocks, collinearity, significance=0
        )

    *drop_steps, stop_step = selection.steps
    feature_indices = list(range(design.encoder.width))
    for _, action, name, p_value, vif in drop_steps:
        x, y = with_intercept(design, feature_indices)
        min_p_values = reference_p_values(x, y)[:, :-1].min(axis=0)
        assert (action, name) == (
            "DROP",
            design.predictors[feature_indices.pop(min_p_values.argmax())],
        )
        assert [p_value, vif] == pytest.approx(
            [min_p_values.max(), reference_vif(x, min_p_values.argmax())]
        )
    assert (
        len(drop_steps) > 1
        and stop_step[1] == "STOP - all significant"
        and selection.fit.slots == feature_indices
    )
    assert (single_drop.steps, len(single_drop.fit.slots)) == (
        drop_steps[:1],
        design.encoder.width - 1,
    )
    assert (len(all_dropped.steps), all_dropped.fit.slots) == (design.encoder.width, [])


def test_influence_matches_hat_matrix_reference(design):
    with design.blocks() as blocks:
        flagged = (
            find_influential_rows(design, blocks, [0, 2, 4])
            .orderBy("row_index")
            .toPandas()
        )
    x, labels = with_intercept(design, [0, 2, 4])
    y = (labels == np.argsort(-np.bincount(labels))[1]).astype(int)
    _, covariance, probabilities = reference_logit(x, y)
    p = probabilities[:, 0]
    leverage = p * (1 - p) * np.einsum("ni,ij,nj->n", x, covariance, x)
    cooks_distance = (
        (y - p) ** 2 * leverage / (p * (1 - p) * x.shape[1] * (1 - leverage) ** 2)
    )

    assert (
        flagged.row_index.tolist()
        == np.flatnonzero(cooks_distance > 4 / len(y)).tolist()
        != []
    )
    np.testing.assert_allclose(flagged.leverage, leverage[flagged.row_index], rtol=1e-6)
    np.testing.assert_allclose(
        flagged.cooks_distance, cooks_distance[flagged.row_index], rtol=1e-6
    )


def test_linearity_table_marks_bins_with_a_missing_class(spark):
    df = make_df(
        spark,
        MODEL_ROWS,
        category=list("aaaaaabbbbb"),
        lat=[1] * 3 + [2] * 3 + [4] * 5,
        lon=[7] * 11,
    )
    assert rows(assumptions.linearity_table(TrainingSet(df))) == [
        ("lat", 1, "b", 1.5, 6, 0, 6, -math.inf),
        ("lat", 2, "b", 3.0, 5, 5, 0, None),
    ]
    empty_train = TrainingSet(df.limit(0))
    assert (
        assumptions.linearity_table(empty_train).isEmpty()
        and assumptions.sample_size_check(empty_train).isEmpty()
    )


def test_job_summarises_output_tables_and_tolerates_failed_fit(
    spark, design, tmp_path, caplog
):
    features_path = str(tmp_path / "features")
    reports_dir = str(tmp_path / "reports")
    design.data.rows.write.parquet(features_path)
    summary = run_diagnostics(spark, features_path, reports_dir, "row_index").first()
    n_dropped = (
        read_table(spark, f"{reports_dir}/selection_log")
        .where("action = 'DROP'")
        .count()
    )
    assert summary[:5] == ("a", 1_500, 5, 1, 2)
    assert summary.predictors_final == 5 - n_dropped
    assert (
        summary.flagged_rows == read_table(spark, f"{reports_dir}/flagged_rows").count()
    )

    design.data.rows.withColumn("hour", F.lit(3)).write.parquet(
        features_path, mode="overwrite"
    )
    assert (
        run_diagnostics(spark, features_path, reports_dir, "row_index")
        .first()
        .flagged_rows
        == 0
    )
    assert "no single finite maximum" in caplog.text

    design.data.rows.drop("category").write.parquet(features_path, mode="overwrite")
    with pytest.raises(MissingInput, match="category"):
        run_diagnostics(spark, features_path, reports_dir, "row_index")


def test_sample_size_check_handles_high_cardinality_columns(spark):
    high_cardinality_df = spark.range(30_000).selectExpr(
        "id AS row_index", "'a' AS category", "string(id) AS area_name"
    )
    assert (
        assumptions.sample_size_check(TrainingSet(high_cardinality_df))
        .first()
        .predictors
        == 29_999
    )


def test_model_summary_for_two_by_two_contingency_table(spark):
    columns = {
        "row_index": range(8),
        "category": list("aaababbb"),
        "area_name": list("xxxxyyyy"),
    }
    design_matrix = DesignMatrix(
        TrainingSet(make_df(spark, MODEL_ROWS, **columns).select(*columns))
    )
    with design_matrix.blocks() as blocks:
        summary = logit.build_model_summary(
            spark, design_matrix, logit.fit_logit(design_matrix, blocks)
        ).first()
    ll_model = 6 * math.log(3 / 4) + 2 * math.log(1 / 4)
    ll_null = 8 * math.log(1 / 2)
    assert summary[:5] == ("a", 8, 1, 1, True)
    assert summary[5:] == pytest.approx(
        (ll_model, ll_null, 1 - ll_model / ll_null, 2 * (ll_model - ll_null), 1)
    )
