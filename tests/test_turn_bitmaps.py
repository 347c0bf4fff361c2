"""Test the branch bitmaps that each boosting pass uses to select a node's rows."""

import numpy as np

from blotter.models.encoding import Encoder, NumericInputStats
from blotter.models.trees import gradients
from blotter.models.trees.bins import FeatureBins


def test_branch_bitmaps_are_built_without_copying_cells_per_split():
    class CopyTrackingArray(np.ndarray):
        def __getitem__(self, index):
            selection = cells[index]
            copy_sizes.append(
                0 if np.shares_memory(selection, cells) else selection.size
            )
            return selection

    bins = FeatureBins(
        Encoder(
            [NumericInputStats("hour", quantiles=range(24))],
            {"area_name": list("abc"), "vict_sex": list("FM")},
        )
    )
    rng, copy_sizes = np.random.default_rng(0), []
    cells = np.array(
        [
            rng.choice(np.flatnonzero(bins.column == column), 1_001)
            for column in range(3)
        ],
        np.uint16,
    )
    bitmaps = gradients._build_branch_bitmaps(
        bins, cells.view(CopyTrackingArray), np.arange(2 * bins.n_cells + 1)[:, None]
    )
    assert (
        np.unpackbits(bitmaps, axis=1, count=1_001)
        == gradients.compute_branch_masks(bins, cells)
    ).all()
    assert sum(copy_sizes) == 0
