"""Tests that the small nodes of a subtree are grown in batches with a bounded row count."""

import numpy as np

from blotter.models.encoding import Encoder, NumericInputStats
from blotter.models.trees import splitting
from blotter.models.trees.bins import FeatureBins
from blotter.models.trees.splitting import Splitter, TreeParams


def test_growing_in_batches_produces_the_same_tree(monkeypatch):
    bins = FeatureBins(
        Encoder(
            [NumericInputStats("lat", quantiles=range(257))],
            {"area_name": list("abcdefghijklm")},
        )
    )
    rng = np.random.default_rng(0)
    bins_by_column = [np.flatnonzero(bins.column[:-1] == column) for column in range(2)]
    bin_ids = np.array(
        [rng.choice(column_bins, 10_000) for column_bins in bins_by_column], np.uint16
    )
    sample = bin_ids, rng.integers(4, size=10_000), rng.integers(1, 4, 10_000, np.int8)
    splitter = Splitter(bins, TreeParams(randomised=True), np.ones(4), salt=1)
    expected = splitter.grow(1, *sample)
    batch_sizes = []
    original_grow_small = Splitter._grow_small

    def spy_grow_small(self, rows_by_node, *args):
        batch_sizes.append(sum(map(len, rows_by_node.values())))
        return original_grow_small(self, rows_by_node, *args)

    monkeypatch.setattr(Splitter, "_grow_small", spy_grow_small)
    monkeypatch.setattr(splitting, "_GROWN_AT_ONCE", 2_000)
    np.testing.assert_equal(splitter.grow(1, *sample), expected)
    assert max(batch_sizes) < 2_000 + splitting._LARGE_NODE_ROWS
