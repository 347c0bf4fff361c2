"""Tests for the data that boosting sends to the driver and the number of tasks per pass."""

import numpy as np
from blotter.models.trees import boosting, gradients
from blotter.models.trees.bins import FeatureBins


def test_large_block_derivative_sums_are_exact_beyond_32_bits(train):
    bins = FeatureBins(train.encoder)
    n_rows = 100_003
    rng = np.random.default_rng(0)
    bins_by_column = [
        np.flatnonzero(bins.column[:-1] == column) for column in range(bins.n_columns)
    ]
    bin_ids = np.array(
        [rng.choice(column_bins, n_rows) for column_bins in bins_by_column], np.uint16
    )
    probabilities = np.full((1, 2, n_rows), 0.5, np.float32)
    zero_index = np.zeros(1, np.int32)
    block = gradients.BoostingBlock(
        np.arange(n_rows),
        np.zeros(n_rows, np.int32),
        np.zeros(n_rows, bool),
        bin_ids,
        probabilities,
    )
    for branch, row_mask in (
        (0, bin_ids[0] >= 0),
        (2 * 5 + 2, bin_ids[0] >= 5),
        (2 * 5 + 1, bin_ids[0] < 5),
    ):
        sums = gradients.sum_derivatives(
            bins,
            1,
            np.ones(1),
            zero_index,
            zero_index,
            np.array([[branch]], np.uint16),
            block,
        )
        bin_counts = np.bincount(bin_ids[:, row_mask].ravel(), minlength=bins.n_cells)
        bin_counts[-1] = row_mask.sum()
        assert (
            sums.table(np.int64)[:, 0]
            == np.outer((1, -1), bin_counts * gradients.FIXED_POINT_SCALE // 2)
        ).all()
