"""Tests for preprocessing, naive Bayes, logistic regression, the neural network and behaviour common to all models."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from blotter.models.catalogue import SEARCHES
from blotter.models.logistic import LogisticParams, fit_logistic
from blotter.models.naive_bayes import NaiveBayesParams, fit_bayes
from blotter.models.network import NetworkParams, backpropagate, fit_networks
from blotter.models.search import GridSearch, compute_holdout_f1
from blotter.models.store import load_encoder, load_model, save_encoder, save_model
from blotter.models.training_set import TrainingSet
from blotter.models.trees.boosting import BoostingParams
from blotter.models.trees.splitting import TreeParams
from blotter.operators import bounded
from blotter.operators.splits import stratified_folds
from blotter.sources.schemas import MODEL_ROWS
from blotter.sources.tables import MissingInput
from tests.helpers import column, dense, make_df, predict_probabilities, softmax

FAST_PARAMS = {
    "logistic_regression": LogisticParams(penalty="l1"),
    "decision_tree": TreeParams(max_depth=4, class_weight="balanced"),
    "random_forest": TreeParams(trees=8, randomised=True),
    "boosted_trees": BoostingParams(rounds=3, max_depth=2),
    "neural_network": NetworkParams(hidden_layers=(8,), max_epochs=3),
    "naive_bayes": NaiveBayesParams(),
}


def fit_fast_model(model_key, train):
    return SEARCHES[model_key].fit(train, [FAST_PARAMS[model_key]])[0]


def test_encoder_handles_missing_constant_and_unseen_values(spark, tmp_path):
    def make_model_df(**columns):
        return make_df(
            spark, MODEL_ROWS, row_index=range(3), category=["a"] * 3, **columns
        )

    encoder = TrainingSet(
        make_model_df(lat=[1, 3, math.nan], lon=[0.1] * 3, area_name=["b", None, "Z"])
    ).encoder
    lat, lon, age, *_ = encoder.numbers
    assert (lat.fill, lat.mean, lat.scale) == (2, 2, pytest.approx(math.sqrt(2 / 3)))
    assert (lon.mean, lon.scale, age.fill, age.scale) == (0.1, 1, 0, 1)
    assert encoder.levels["area_name"] == ["Missing", "Z", "b"]

    encoded_df = encoder.encode(
        make_model_df(area_name=["b", "B", None], vict_sex=["new"] * 3)
    )
    one_hot_indices = column(
        encoded_df.withColumn("hot", encoder.hot_slots()), "hot", "row_index"
    )
    assert one_hot_indices == [[8, 10, 11], [10, 11], [6, 10, 11]]
    save_encoder(spark, encoder, str(tmp_path))
    assert (
        load_encoder(spark, str(tmp_path)).to_frame(spark).collect()
        == encoder.to_frame(spark).collect()
    )


def gaussian_posteriors(x, y, new_x, smoothing):
    scores = []
    for label in np.unique(y):
        class_x = x[y == label]
        variance = class_x.var(axis=0) + smoothing * x.var(axis=0).max()
        log_densities = (
            -(
                np.log(2 * np.pi * variance)
                + (new_x - class_x.mean(axis=0)) ** 2 / variance
            )
            / 2
        )
        scores.append(np.log(len(class_x) / len(x)) + log_densities.sum(axis=1))
    return softmax(np.column_stack(scores))


@pytest.mark.parametrize("smoothing", [1e-9, 0.01])
def test_naive_bayes_matches_gaussian_posteriors(train, held_out, smoothing):
    (model,) = fit_bayes(train, [NaiveBayesParams(smoothing)])
    new_x, _ = dense(train.encoder, held_out, train.classes)
    expected = gaussian_posteriors(
        *dense(train.encoder, train.rows, train.classes), new_x, smoothing
    )
    np.testing.assert_allclose(
        predict_probabilities(model, held_out), expected, atol=1e-6
    )


def test_logistic_regression_satisfies_optimality_conditions(train):
    candidates = SEARCHES["logistic_regression"].candidates
    x, y = dense(train.encoder, train.rows, train.classes)
    for params, model in zip(candidates, fit_logistic(train, candidates)):
        residuals = (
            softmax(x @ model.weights.T + model.bias) - np.eye(len(train.classes))[y]
        )
        gradient = params.c * residuals.T @ x
        weights = model.weights
        if params.penalty == "l2":
            violation = gradient + weights
        else:
            violation = np.where(
                weights == 0,
                np.maximum(np.abs(gradient) - 1, 0),
                gradient + np.sign(weights),
            )
        assert np.abs(violation).max() / params.c < 1e-2, params
        assert np.abs(residuals.sum(axis=0)).max() < 1e-2, params


def test_logistic_coefficients_match_spark_ml(train):
    (model,) = fit_logistic(train, [LogisticParams(c=0.1)])
    features_df = model.encode(train.rows).select(
        array_to_vector(train.encoder.dense()).alias("features"),
        train.label_index().alias("label"),
    )
    reg_param = 1 / (0.1 * train.n_rows)
    ml_model = LogisticRegression(
        regParam=reg_param, standardization=False, tol=1e-10, maxIter=500
    ).fit(features_df)
    np.testing.assert_allclose(
        model.weights, ml_model.coefficientMatrix.toArray(), atol=1e-3
    )


@pytest.mark.parametrize("penalty", ["l1", "l2"])
def test_logistic_regression_handles_high_cardinality_features(spark, penalty):
    rng = np.random.default_rng(0)
    area_ids = np.arange(8_000) % 2_000
    lat = rng.normal(size=8_000)
    y = np.where(rng.random(8_000) < 0.7, area_ids % 3, lat > 0)
    area_names = [f"{area_id:04}" for area_id in area_ids]
    columns = {
        "row_index": range(8_000),
        "category": list(map(str, y)),
        "lat": lat,
        "area_name": area_names,
    }
    training_set = TrainingSet(
        make_df(spark, MODEL_ROWS, **columns).select(*columns).coalesce(2)
    )
    (model,) = fit_logistic(training_set, [LogisticParams(penalty=penalty)])

    gradient = np.zeros((2_000, 3))
    weights = model.weights[:, 1:].T
    np.add.at(
        gradient,
        area_ids,
        predict_probabilities(model, training_set.rows) - np.eye(3)[y],
    )
    l1_violation = np.where(
        weights == 0, np.maximum(np.abs(gradient) - 1, 0), gradient + np.sign(weights)
    )
    assert np.abs(gradient + weights if penalty == "l2" else l1_violation).max() < 1e-2


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    layers = [rng.normal(size=shape) for shape in [(4, 5), (6, 4), (5, 3)]]
    gradients, scratch_gradients = (
        [np.empty_like(layer) for layer in layers] for _ in range(2)
    )
    x = rng.normal(size=(9, 3))
    y = rng.integers(3, size=9)

    def compute_mean_loss(gradient_buffers):
        return backpropagate(
            layers, gradient_buffers, x, y, 0.3, np.random.default_rng(1)
        ) / len(y)

    base_loss = compute_mean_loss(gradients)
    for layer, gradient in zip(layers, gradients):
        for index in np.ndindex(layer.shape):
            layer[index] += 1e-7
            assert (
                compute_mean_loss(scratch_gradients) - base_loss
            ) / 1e-7 == pytest.approx(gradient[index], abs=1e-4)
            layer[index] -= 1e-7


def test_network_early_stopping_restores_best_epoch(spark, train):
    high_lr_params = NetworkParams(learning_rate=0.02)
    two_epoch_params = NetworkParams(max_epochs=2)
    network, two_epoch_network = fit_networks(train, [high_lr_params, two_epoch_params])
    loss_curve = network.loss_curve(spark).collect()
    (best,) = [row for row in loss_curve if row.is_best]
    assert len(two_epoch_network.history) == 2
    assert [row.epoch for row in loss_curve] == list(range(1, best.epoch + 6))
    assert all(row.val_loss > best.val_loss - 1e-4 for row in loss_curve)

    validation_df = train.carved.filter("role = 'validation'")
    probs, (_, y) = predict_probabilities(network, validation_df), dense(
        train.encoder, validation_df, train.classes
    )
    assert -np.log(probs[np.arange(len(y)), y]).mean() == pytest.approx(
        best.val_loss, abs=1e-5
    )
    assert (probs.argmax(axis=1) == y).mean() == pytest.approx(best.val_accuracy)


def test_cross_validation_matches_manual_fold_loop(train):
    search = GridSearch(
        fit_bayes, NaiveBayesParams(), {"var_smoothing": (1e-3, 0.1, 0.1)}
    )
    results = search.tune(train).results.collect()
    assert [row.rank_test_score for row in results] == [1, 1, 3]

    folds_df = stratified_folds(train.rows, "row_index")
    for fold, score in enumerate(results[0].fold_scores):
        train_df = folds_df.filter(F.col("fold") != fold)
        validation_df = folds_df.filter(F.col("fold") == fold)
        encoder = TrainingSet(train_df).encoder
        x, y_true = dense(encoder, validation_df, train.classes)
        y_pred = gaussian_posteriors(
            *dense(encoder, train_df, train.classes), x, 0.1
        ).argmax(axis=1)
        f1 = [
            2
            * np.sum((y_pred == c) & (y_true == c))
            / (np.sum(y_pred == c) + np.sum(y_true == c))
            for c in range(4)
        ]
        assert score == pytest.approx(np.mean(f1))
    assert results[0].std_test_score == pytest.approx(np.std(results[0].fold_scores))


@pytest.mark.parametrize("model_key", FAST_PARAMS)
def test_model_is_unchanged_by_repartitioning_and_reloading(
    spark, train, held_out, tmp_path, model_key
):
    expected = predict_probabilities(fit_fast_model(model_key, train), held_out)
    save_model(
        spark,
        fit_fast_model(model_key, TrainingSet(train.rows.repartition(5))),
        str(tmp_path),
        {"by": "test"},
    )
    loaded_model, metadata = load_model(spark, str(tmp_path))

    assert (loaded_model.classes, metadata) == (train.classes, {"by": "test"})
    np.testing.assert_allclose(expected.sum(axis=1), 1)
    np.testing.assert_allclose(
        predict_probabilities(loaded_model, held_out), expected, atol=1e-6
    )
    assert loaded_model.predict(held_out.limit(0)).isEmpty()


@pytest.mark.parametrize("model_key", ["logistic_regression", "naive_bayes"])
def test_expression_scoring_matches_batch_scoring(train, held_out, model_key):
    model = fit_fast_model(model_key, train)
    single_model_df, multi_model_df = (
        model.score_each([model] * copies, model.encode(held_out)) for copies in (1, 2)
    )
    expected = column(single_model_df, "scores", "row_index")
    np.testing.assert_allclose(
        column(multi_model_df.filter("candidate = 1"), "scores", "row_index"), expected
    )


@pytest.mark.parametrize("model_key", FAST_PARAMS)
@pytest.mark.parametrize(
    "inputs, labels", [("lat", "abab"), ("area_name", "abab"), ("lon", "aaaa")]
)
def test_model_fits_tiny_dataset_with_edge_case_values(
    spark, model_key, inputs, labels
):
    df = make_df(
        spark,
        MODEL_ROWS,
        row_index=[None, 1, 2, 3],
        category=list(labels),
        lat=[1, None, math.inf, 2],
        area_name=["x", None, "x", ""],
    ).select("row_index", "category", inputs)
    probs = predict_probabilities(fit_fast_model(model_key, TrainingSet(df)), df)
    assert probs.shape == (4, len(set(labels)))
    np.testing.assert_allclose(probs.sum(axis=1), 1)


@pytest.mark.parametrize("model_key", FAST_PARAMS)
def test_empty_training_set_raises_missing_input_error(train, model_key):
    with pytest.raises(MissingInput, match="no labelled training rows"):
        fit_fast_model(model_key, TrainingSet(train.rows.limit(0)))


def test_candidates_exceeding_size_limit_are_scored_in_batches(
    train, held_out, monkeypatch
):
    models = fit_bayes(
        train,
        [NaiveBayesParams(var_smoothing=smoothing) for smoothing in (1e-9, 1e-3, 1.0)],
    )
    unbatched_f1 = compute_holdout_f1(models, held_out)
    model_bytes = bounded.checked_size(models[0].scorer())
    monkeypatch.setattr(bounded, "MAX_MODEL_BYTES", 2.5 * model_bytes)
    assert bounded.batch_models_by_size([model.scorer() for model in models]) == [
        range(0, 2),
        range(2, 3),
    ]
    assert (
        compute_holdout_f1(models, held_out) == pytest.approx(unbatched_f1)
        and len(set(unbatched_f1)) == 3
    )
    monkeypatch.setattr(bounded, "MAX_MODEL_BYTES", model_bytes / 2)
    with pytest.raises(bounded.SizeLimitError):
        compute_holdout_f1(models, held_out)
