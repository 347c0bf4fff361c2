"""Tests that a large block applies a boosting round's leaves without building per-leaf row lists."""

from itertools import product

import numpy as np
import pytest

from blotter.models.encoding import Encoder, NumericInputStats
from blotter.models.trees import gradients
from blotter.models.trees.bins import FeatureBins


@pytest.mark.parametrize("depth", [1, 9])
def test_leaf_index_update_matches_row_list_update(depth, monkeypatch):
    bins = FeatureBins(
        Encoder(
            [NumericInputStats(f"x{i}", quantiles=range(4)) for i in range(depth)], {}
        )
    )
    rng, n_rows = np.random.default_rng(0), 10_001
    bin_ids = (bins.starts[:-1, None] + rng.integers(4, size=(depth, n_rows))).astype(
        np.uint16
    )
    probabilities = np.full((1, 3, n_rows), 1 / 3, np.float32)
    block = gradients.BoostingBlock(
        np.arange(n_rows),
        np.zeros(n_rows, int),
        np.zeros(n_rows, bool),
        bin_ids,
        probabilities,
    )
    paths = np.array(list(product(*(2 * bins.starts[:-1, None] + (5, 6)))), np.uint16)[
        1:
    ]
    leaves = (
        np.repeat([2, 0], len(paths)),
        np.vstack([paths, paths]),
        rng.normal(size=2 * len(paths)),
    )

    with monkeypatch.context() as patch:
        patch.delattr(gradients, "_members")
        actual = gradients.add_leaves(bins, np.arange(3.0), *leaves, block)
    monkeypatch.setattr(gradients, "_FEWEST_NUMBERED_ROWS", n_rows + 1)
    assert (
        actual.chances
        == gradients.add_leaves(bins, np.arange(3.0), *leaves, block).chances
    ).all()
