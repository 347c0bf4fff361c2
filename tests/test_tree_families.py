"""Tests that trees differing only in their stopping criteria share the computation of their common nodes."""

from dataclasses import replace

import pytest

from blotter.models.training_set import TrainingSet
from blotter.models.trees import growing, layout
from blotter.models.trees.forest import fit_forests
from blotter.models.trees.splitting import TreeParams
from tests.helpers import rows
from tests.invented import make_labelled_rows


@pytest.fixture(scope="module")
def invented(spark):
    return TrainingSet(make_labelled_rows(spark, range(3_000)))


def test_candidates_with_different_leaf_sizes_share_one_shuffle(invented, monkeypatch):
    shuffles, original_stage = [], growing.stage
    monkeypatch.setattr(
        growing,
        "stage",
        lambda nodes, name: shuffles.append(name) or original_stage(nodes, name),
    )
    monkeypatch.setattr(layout, "MAX_SHUFFLED_ROWS", 3 * invented.n_rows)
    fit_forests(
        invented,
        [
            TreeParams(trees=3, randomised=True, min_samples_leaf=size)
            for size in (5, 1)
        ],
    )
    assert len(shuffles) == 1


def test_jointly_fitted_trees_match_individually_fitted_trees(invented, monkeypatch):
    def collect_nodes(model):
        return rows(
            model.own_nodes().selectExpr(
                "tree", "number", "cell", "round(gain, 8) AS gain", "counts"
            )
        )

    monkeypatch.setattr(layout, "SUBTREE_ROWS", 2_500)
    shallow = TreeParams(trees=4, randomised=True, max_depth=9)
    candidates = [
        replace(shallow, min_samples_leaf=300),
        shallow,
        replace(shallow, min_samples_leaf=5, max_depth=None),
    ]
    for params, model in zip(candidates, fit_forests(invented, candidates)):
        assert collect_nodes(model) == collect_nodes(*fit_forests(invented, [params]))


def test_root_only_trees_are_stored(invented):
    (model,) = fit_forests(
        invented, [TreeParams(trees=2, randomised=True, min_samples_leaf=10_000)]
    )
    assert sorted(model.own_nodes().select("tree", "number", "cell").collect()) == [
        (0, 1, None),
        (1, 1, None),
    ]
