"""Test decision trees, random forests and boosting against single-process reference implementations."""

from dataclasses import replace

import numpy as np
import pytest
from blotter.models.training_set import TrainingSet
from blotter.models.trees import layout
from blotter.models.trees.boosting import BoostingParams, fit_boosting
from blotter.models.trees.forest import fit_forests
from blotter.models.trees.splitting import TreeParams
from tests.helpers import dense, predict_probabilities, rows, softmax


def impurity(counts, criterion):
    proportions = counts[counts > 0] / counts.sum()
    return counts.sum() * (
        1 - proportions @ proportions
        if criterion == "gini"
        else -proportions @ np.log2(proportions)
    )


def candidate_splits(bins, x):
    """Return a boolean mask per candidate split, marking the rows sent to the right child."""
    return (x[:, bins.slot[:-1]] > bins.threshold[:-1]).T


@pytest.mark.parametrize(
    "params",
    [
        TreeParams(max_depth=5),
        TreeParams(
            criterion="entropy",
            class_weight="balanced",
            min_samples_split=50,
            min_samples_leaf=5,
        ),
    ],
)
def test_every_node_selects_best_valid_split(train, params):
    (model,) = fit_forests(train, [params])
    x, y = dense(train.encoder, train.rows, train.classes, scaled=False)
    right_masks = candidate_splits(model.bins, x)
    nodes = {row.number: row for row in model.own_nodes().collect()}
    expected = np.zeros((len(y), 4))

    def weighted_counts(node_mask):
        return np.bincount(y[node_mask], minlength=4) * model.class_weights

    def check_subtree(node_number, node_mask):
        node = nodes.pop(node_number)
        assert node.counts == np.bincount(y[node_mask], minlength=4).tolist()
        gains = {
            cell: impurity(weighted_counts(node_mask), params.criterion)
            - sum(
                impurity(weighted_counts(node_mask & side), params.criterion)
                for side in (right, ~right)
            )
            for cell, right in enumerate(right_masks)
            if min(right[node_mask].sum(), (~right[node_mask]).sum())
            >= params.min_samples_leaf
        }
        can_split = (
            node_number < 2**params.depth
            and node_mask.sum() >= params.min_samples_split
        )
        if not (can_split and gains and len(set(y[node_mask])) > 1):
            assert node.cell is None
            expected[node_mask] = (
                weighted_counts(node_mask) / weighted_counts(node_mask).sum()
            )
            return
        assert [node.gain, gains[node.cell]] == pytest.approx([max(gains.values())] * 2)
        check_subtree(2 * node_number, node_mask & ~right_masks[node.cell])
        check_subtree(2 * node_number + 1, node_mask & right_masks[node.cell])

    check_subtree(1, np.ones(len(y), bool))
    assert not nodes
    np.testing.assert_allclose(
        predict_probabilities(model, train.rows), expected, atol=1e-9
    )


def test_pruned_forest_matches_forest_trained_with_same_limits(train, held_out):
    limited_params = TreeParams(
        trees=4, randomised=True, max_depth=6, min_samples_split=20
    )
    (standalone,) = fit_forests(train, [limited_params])
    pruned, full = fit_forests(
        train,
        [limited_params, replace(limited_params, max_depth=None, min_samples_split=2)],
    )
    assert pruned.trees == full.trees
    assert (
        predict_probabilities(pruned, held_out)
        == predict_probabilities(standalone, held_out)
    ).all()


def test_smaller_forest_is_prefix_of_larger_forest(train, held_out):
    small_params = TreeParams(
        trees=2, randomised=True, max_depth=4, max_features="log2"
    )
    (standalone,) = fit_forests(train, [small_params])
    small, large = fit_forests(train, [small_params, replace(small_params, trees=5)])
    assert small.first_tree == large.first_tree
    assert (
        predict_probabilities(small, held_out)
        == predict_probabilities(standalone, held_out)
    ).all()
    feature_counts = [
        TreeParams(max_features=rule).features_per_split(70)
        for rule in ("sqrt", "log2", "all", 3)
    ]
    assert feature_counts == [8, 6, 70, 3]


def test_candidates_over_broadcast_limit_are_scored_per_forest(
    train, held_out, monkeypatch
):
    models = fit_forests(
        train,
        [
            TreeParams(max_depth=2),
            TreeParams(criterion="entropy"),
            TreeParams(max_depth=3),
        ],
    )

    def collect_scores():
        return rows(
            models[0]
            .score_each(models, models[0].encode(held_out))
            .select("row_index", "candidate", "scores")
        )

    expected = collect_scores()
    monkeypatch.setattr(layout, "MAX_BROADCAST_NODES", 20)
    assert collect_scores() == expected


def test_shuffle_size_is_bounded_and_single_tree_uses_all_cores(
    spark, train, monkeypatch
):
    batches = layout.batch_trees_for_shuffle(range(3_000), n_rows=10**7)
    assert [tree for batch in batches for tree in batch] == list(range(3_000))
    assert max(map(len, batches)) * 10**7 <= layout.MAX_SHUFFLED_ROWS

    (expected,) = fit_forests(train, [TreeParams(max_depth=8)])
    monkeypatch.setattr(layout, "SMALLEST_SUBTREE_ROWS", 1)
    (actual,) = fit_forests(train, [TreeParams(max_depth=8)])
    assert (
        actual.nodes.filter("subtree = node").count()
        >= spark.sparkContext.defaultParallelism
    )
    assert rows(actual.nodes.drop("subtree")) == rows(expected.nodes.drop("subtree"))


def test_large_forest_code_paths_give_identical_results(train, monkeypatch):
    """A third of the rows duplicate one row's features: they cannot be split and must not be collected in one task."""
    duplicates_df = (
        train.rows.orderBy("row_index").limit(1).drop("row_index", "category")
    )
    duplicates_df = duplicates_df.selectExpr(
        "*", "explode(sequence(-300, -1)) AS row_index"
    )
    labelled_df = duplicates_df.selectExpr(
        "*", "IF(row_index % 2 = 0, 'Other', 'Vehicle') AS category"
    )
    skewed_train = TrainingSet(train.rows.unionByName(labelled_df).checkpoint())
    deep_params = TreeParams(trees=3, randomised=True, max_depth=9)
    candidates = [deep_params, replace(deep_params, max_depth=2)]
    expected = fit_forests(skewed_train, candidates)
    expected_probabilities = [
        predict_probabilities(model, skewed_train.rows) for model in expected
    ]

    monkeypatch.setattr(layout, "SUBTREE_ROWS", 100)
    monkeypatch.setattr(layout, "MAX_BROADCAST_NODES", 600)
    actual = fit_forests(skewed_train, candidates)
    assert rows(actual[0].nodes.drop("subtree")) == rows(
        expected[0].nodes.drop("subtree")
    )
    assert (
        max(
            sum(node.counts)
            for node in actual[0].nodes.filter("subtree = node").collect()
        )
        <= 100
    )

    monkeypatch.setattr(layout, "SUBTREE_ROWS", 20)
    monkeypatch.setattr(layout, "MAX_BROADCAST_NODES", 0)
    for model, probabilities in zip(actual, expected_probabilities):
        assert (predict_probabilities(model, skewed_train.rows) == probabilities).all()


def test_forest_samples_rows_and_features_per_tree(train):
    (model,) = fit_forests(train, [TreeParams(trees=60, randomised=True, max_depth=1)])
    roots = model.own_nodes().filter("number = 1").collect()
    assert np.mean([sum(root.counts) for root in roots]) == pytest.approx(
        train.n_rows, rel=0.02
    )
    assert len({tuple(root.counts) for root in roots}) == 60
    assert len({model.bins.slot[root.cell] for root in roots}) > 10


def reference_boosting(right_masks, y, params):
    def soft_threshold(gradient):
        return np.sign(gradient) * np.maximum(np.abs(gradient) - params.l1, 0)

    def fit_predict(node_mask, g, h, depth):
        g_total, h_total = g @ node_mask, h @ node_mask
        g_right = right_masks @ (g * node_mask)
        h_right = right_masks @ (h * node_mask)
        gains = soft_threshold(g_right) ** 2 / (h_right + params.l2) - soft_threshold(
            g_total
        ) ** 2 / (h_total + params.l2)
        gains += soft_threshold(g_total - g_right) ** 2 / (
            h_total - h_right + params.l2
        )
        gains[np.minimum(h_right, h_total - h_right) < params.min_child_weight] = -1
        if depth == params.max_depth or gains.max() < max(params.min_split_gain, 1e-6):
            return node_mask * -soft_threshold(g_total) / (h_total + params.l2)
        right = right_masks[gains.argmax()]
        return fit_predict(node_mask & right, g, h, depth + 1) + fit_predict(
            node_mask & ~right, g, h, depth + 1
        )

    scores = np.zeros((len(y), 4))
    for _ in range(params.rounds):
        for label, p in enumerate(softmax(scores).T):
            scores[:, label] += params.learning_rate * fit_predict(
                np.ones(len(y), bool), p - (y == label), 2 * p * (1 - p), 0
            )
    return softmax(scores)


def test_boosting_candidates_match_reference_implementation(train):
    base_params = BoostingParams(
        rounds=4,
        patience=None,
        max_depth=4,
        learning_rate=0.3,
        row_share=1,
        feature_share=1,
    )
    candidates = [
        base_params,
        replace(
            base_params,
            rounds=6,
            max_depth=2,
            l1=0,
            l2=1,
            min_split_gain=0,
            min_child_weight=1,
        ),
    ]
    x, y = dense(train.encoder, train.rows, train.classes, scaled=False)
    for params, model in zip(candidates, fit_boosting(train, candidates)):
        expected = reference_boosting(candidate_splits(model.bins, x), y, params)
        np.testing.assert_allclose(
            predict_probabilities(model, train.rows), expected, atol=1e-4
        )
        assert model.losses[-1, 0] == pytest.approx(
            -np.log(expected[np.arange(len(y)), y]).mean(), abs=1e-4
        )


def test_boosting_stops_early_and_restores_best_round(spark, train):
    (model,) = fit_boosting(
        train, [BoostingParams(patience=4, max_depth=3, learning_rate=0.8)]
    )
    loss_curve = model.loss_curve(spark).collect()
    best_round = min(loss_curve, key=lambda row: row.val_loss)
    assert [row for row in loss_curve if row.is_best] == [best_round]
    assert [row.round_no for row in loss_curve] == list(
        range(1, best_round.round_no + 5)
    )

    validation_df = train.carved.filter("role = 'validation'")
    _, y = dense(model.encoder, validation_df, train.classes)
    true_class_probabilities = predict_probabilities(model, validation_df)[
        np.arange(len(y)), y
    ]
    assert -np.log(true_class_probabilities).mean() == pytest.approx(
        best_round.val_loss, abs=1e-5
    )
