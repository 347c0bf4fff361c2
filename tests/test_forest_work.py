"""Tests for how often forest training scans its rows."""

import numpy as np
import pytest

from blotter.models.encoding import Encoder, NumericInputStats
from blotter.models.trees.bins import FeatureBins
from blotter.models.trees.layout import LEAF, TreeRouter
from blotter.models.trees.splitting import Splitter, TreeParams

N_ROWS = 20_000


@pytest.fixture(scope="module")
def splitter():
    numeric_stats = [
        NumericInputStats(name, quantiles=range(257))
        for name in ("lat", "lon", "vict_age")
    ]
    bins = FeatureBins(Encoder(numeric_stats, {"area_name": list("abcdefghijklm")}))
    return Splitter(bins, TreeParams(randomised=True, max_depth=12), np.ones(4), salt=1)


@pytest.fixture(scope="module")
def sample(splitter):
    bins = splitter.bins
    rng = np.random.default_rng(0)
    bins_by_column = [
        np.flatnonzero(bins.column[:-1] == column) for column in range(bins.n_columns)
    ]
    bin_ids = np.array(
        [rng.choice(column_bins, N_ROWS) for column_bins in bins_by_column], np.uint16
    )
    return bin_ids, rng.integers(4, size=N_ROWS), rng.integers(1, 4, N_ROWS, np.int8)


def test_subtree_computes_correct_leaf_counts_without_sorting_rows(
    splitter, sample, monkeypatch
):
    sort_sizes, original_sort = [], np.sort
    monkeypatch.setattr(
        np,
        "sort",
        lambda values, **kwargs: sort_sizes.append(values.size)
        or original_sort(values, **kwargs),
    )
    tree, (bin_ids, labels, sample_weights) = splitter.grow(1, *sample), sample
    assert sum(sort_sizes) < N_ROWS

    counts = np.zeros_like(tree.counts)
    np.add.at(
        counts,
        (
            TreeRouter(splitter.bins, [0], tree.node, tree.cell).route(0, bin_ids),
            labels,
        ),
        sample_weights,
    )
    assert (counts == tree.counts * (tree.cell == LEAF)[:, None]).all()
