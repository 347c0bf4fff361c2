"""Tests that boosting bundles features with few bins and aggregates them together."""

import numpy as np
import pytest

from blotter.models.encoding import Encoder, NumericInputStats
from blotter.models.trees import gradients
from blotter.models.trees.bins import FeatureBins


@pytest.mark.parametrize("turn", [0, 2 * 5 + 2])
def test_low_cardinality_features_are_bundled_and_summed_exactly(turn):
    bins = FeatureBins(
        Encoder(
            [NumericInputStats("hour", quantiles=range(24))],
            {"area_name": list("abc"), "vict_sex": list("FM")},
        )
    )
    rng = np.random.default_rng(0)
    n_rows = 10_001
    zero_index = np.zeros(1, np.int32)
    bins_by_column = [
        np.flatnonzero(bins.column[:-1] == column) for column in range(bins.n_columns)
    ]
    bin_ids = np.array(
        [rng.choice(column_bins, n_rows) for column_bins in bins_by_column], np.uint16
    )
    holdout_mask = rng.random(n_rows) < 0.1
    bin_ids[1:, holdout_mask] = bins.n_cells - 1
    labels = rng.integers(2, size=n_rows)
    probabilities = np.full((1, 2, n_rows), 0.5, np.float32)
    assert len(gradients._bundle_features(bins, bin_ids, 256)) == 1

    block = gradients.BoostingBlock(
        np.arange(n_rows), labels, holdout_mask, bin_ids, probabilities
    )
    sums = gradients.sum_derivatives(
        bins,
        1,
        np.ones(1),
        zero_index,
        zero_index,
        np.array([[turn]], np.uint16),
        block,
    )
    row_mask = gradients.compute_branch_masks(bins, bin_ids)[turn] & ~holdout_mask
    for actual, signs in zip(
        sums.table(np.int64)[:, 0], (row_mask, row_mask * (2 * labels - 1))
    ):
        expected = sum(
            np.bincount(column_bin_ids, signs, bins.n_cells)
            for column_bin_ids in bin_ids
        )
        expected[-1] = signs.sum()
        assert (actual == expected * gradients.FIXED_POINT_SCALE / 2).all()
