"""Feature binning for histogram-based trees. Each bin index also identifies a candidate split."""

import numpy as np

from blotter.models.encoding import NUM_QUANTILE_BINS, Encoder


class FeatureBins:
    """Bins numeric features at their training quantiles and assigns each one-hot indicator its own bin.

    Each row falls into one bin per input column. A split on a numeric bin sends that bin and all higher ones
    to the right child; a split on an indicator bin sends only that bin right. For each bin, `column` is its
    input column index, `slot` its encoded feature index, `threshold` the highest value that goes left and
    `last` the highest bin that goes right.
    """

    def __init__(self, encoder: Encoder, max_bins: int = NUM_QUANTILE_BINS) -> None:
        stride = NUM_QUANTILE_BINS // max_bins
        self.cuts = [
            np.unique(feature.quantiles[::stride])[:-1] for feature in encoder.numbers
        ]
        self.starts = np.cumsum([0, *(len(edges) + 1 for edges in self.cuts)])
        self.n_columns = len(encoder.inputs)
        self.width = encoder.width

        bins = [
            (column, column, threshold, self.starts[column + 1] - 1)
            for column, edges in enumerate(self.cuts)
            for threshold in (-np.inf, *edges)
        ]
        source_columns = [encoder.inputs.index(name) for name, _ in encoder.indicators]
        # The last bin is for unseen levels. It contains no training rows, so it is never chosen as a split.
        for feature_idx, column in enumerate(
            [*source_columns, self.n_columns - 1], len(self.cuts)
        ):
            bins.append((column, feature_idx, 0.5, len(bins)))
        self.column, self.slot, self.threshold, self.last = map(np.array, zip(*bins))
        self.n_cells = len(bins)
        self.is_number = self.slot < len(self.cuts)

    def cells_of(
        self, numeric_values: np.ndarray, indicator_indices: np.ndarray
    ) -> np.ndarray:
        """Return the bin indices of unscaled encoded rows as an array of shape (n_inputs, n_rows)."""
        binned = [
            start + np.searchsorted(edges, x)
            for start, edges, x in zip(self.starts, self.cuts, numeric_values.T)
        ]
        return np.array(
            [*binned, *(indicator_indices.T + (self.starts[-1] - len(self.cuts)))],
            np.uint16,
        )

    def goes_right(
        self, splits: np.ndarray, bin_matrix: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        """Return whether each selected row of binned data goes right at its corresponding entry in `splits`."""
        row_bins = bin_matrix.take(
            (self.column * bin_matrix.shape[1]).take(splits) + row_indices
        )
        return (row_bins >= splits) & (row_bins <= self.last.take(splits))
