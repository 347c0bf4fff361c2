"""Tests for the distributed passes that split the large, top-level nodes of a forest."""

from blotter.models.training_set import TrainingSet
from blotter.models.trees import growing, layout
from blotter.models.trees.forest import fit_forests
from blotter.models.trees.splitting import TreeParams
from tests.helpers import rows
from tests.invented import make_labelled_rows


def test_top_levels_share_passes_regardless_of_subtree_shuffle_count(
    spark, monkeypatch
):
    """With one feature per split, some large node samples a constant feature and is recounted over all features."""
    train = TrainingSet(
        make_labelled_rows(spark, range(300)).replace(
            list(range(24)), 1, ["hour", "month"]
        )
    )
    params = TreeParams(trees=24, randomised=True, max_depth=2, max_features=1)
    (expected,) = fit_forests(train, [params])
    level_sizes = []
    original_large_children = growing._large_children

    def spy_large_children(level, subtree_rows):
        level_sizes.append(level.num_rows)
        return original_large_children(level, subtree_rows)

    monkeypatch.setattr(growing, "_large_children", spy_large_children)
    monkeypatch.setattr(layout, "SUBTREE_ROWS", 100)
    monkeypatch.setattr(layout, "MAX_SHUFFLED_ROWS", 8 * train.n_rows)
    (actual,) = fit_forests(train, [params])
    assert (
        level_sizes[0] < params.trees and len(level_sizes) <= 2 * params.max_depth + 1
    )
    assert rows(actual.nodes.drop("subtree")) == rows(expected.nodes.drop("subtree"))
    assert (
        actual.own_nodes().filter("number = 1 AND cell IS NOT NULL").count()
        == params.trees
    )
