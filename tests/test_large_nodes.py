"""Tests that the children of a subtree's large nodes reuse their parents' histograms."""

import numpy as np
import pytest

from blotter.models.encoding import Encoder, NumericInputStats
from blotter.models.trees import splitting
from blotter.models.trees.bins import FeatureBins
from blotter.models.trees.splitting import Splitter, TreeParams


@pytest.mark.parametrize(
    "params",
    [
        TreeParams(max_depth=6, criterion="entropy", min_samples_leaf=20),
        TreeParams(max_depth=8, randomised=True),
        TreeParams(max_depth=8, randomised=True, max_features=1),
    ],
)
def test_histogram_reuse_produces_the_same_tree_and_scans_fewer_values(
    params, monkeypatch
):
    numeric_stats = [
        NumericInputStats("lat", quantiles=range(257)),
        NumericInputStats("hour", quantiles=range(24)),
        NumericInputStats("month"),
    ]
    bins = FeatureBins(Encoder(numeric_stats, {"area_name": list("abcdefghijklm")}))
    rng = np.random.default_rng(0)
    bins_by_column = [
        np.flatnonzero(bins.column[:-1] == column) for column in range(bins.n_columns)
    ]
    bin_ids = np.array(
        [rng.choice(column_bins, 50_000) for column_bins in bins_by_column], np.uint16
    )
    sample = bin_ids, rng.integers(4, size=50_000), rng.integers(1, 4, 50_000, np.int8)
    splitter = Splitter(bins, params, np.ones(4), salt=1)
    scan_sizes = []
    original_count = Splitter.count

    def spy_count(self, nodes, bin_ids, *args):
        scan_sizes.append(bin_ids.size)
        return original_count(self, nodes, bin_ids, *args)

    monkeypatch.setattr(Splitter, "count", spy_count)
    actual = splitter.grow(1, *sample)
    n_scanned_with_reuse = sum(scan_sizes)
    scan_sizes.clear()
    monkeypatch.setattr(splitting, "_LARGE_NODE_ROWS", 10**9)
    np.testing.assert_equal(actual, splitter.grow(1, *sample))
    assert n_scanned_with_reuse < sum(scan_sizes) / 4
