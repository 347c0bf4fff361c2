"""Tests for scoring many hyperparameter candidates that share the same trees."""

from itertools import product

from blotter.models.search import compute_holdout_f1
from blotter.models.trees import layout, voting
from blotter.models.trees.forest import fit_forests
from blotter.models.trees.splitting import TreeParams


def test_many_candidates_are_scored_without_broadcasting_full_trees(
    train, held_out, monkeypatch
):
    param_grid = product((2, 6, None), (2, 40))
    models = fit_forests(
        train,
        [
            TreeParams(max_depth=depth, min_samples_split=size)
            for depth, size in param_grid
        ],
    )
    expected = compute_holdout_f1(models, held_out)
    node_counts = []
    original_broadcast = voting._Nodes.broadcast

    def spy_broadcast(bins, trees, nodes):
        node_counts.append(nodes.count())
        return original_broadcast(bins, trees, nodes)

    monkeypatch.setattr(voting._Nodes, "broadcast", spy_broadcast)
    monkeypatch.setattr(layout, "MAX_BROADCAST_NODES", models[0].nodes.count())
    assert compute_holdout_f1(models, held_out) == expected
    assert node_counts == [1]
