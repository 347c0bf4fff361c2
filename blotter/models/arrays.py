"""NumPy helpers for processing batches of encoded rows on executors."""

from itertools import combinations

import numpy as np
import pyarrow as pa


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = array.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(array), len(values) // max(len(array), 1))


def to_list_array(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow column with one entry per index along its first axis."""
    column = pa.array(values.ravel())
    for size in reversed(values.shape[1:]):
        column = pa.ListArray.from_arrays(
            np.arange(0, len(column) + 1, size, dtype=np.int32), column
        )
    return column


def to_dense_features(
    numeric_features: np.ndarray, slots: np.ndarray, n_features: int, dtype: type
) -> np.ndarray:
    """Expand encoded rows into a dense matrix with `n_features` columns."""
    features = np.zeros((len(numeric_features), n_features + 1), dtype)
    features[:, : numeric_features.shape[1]] = numeric_features
    np.put_along_axis(features, slots, 1, axis=1)
    return features[:, :n_features]


class SparseDesign:
    """A sparse design matrix X of encoded rows, with `n_features` feature columns followed by an intercept column.

    The cost per row depends on the number of input columns, not on their cardinality.
    """

    def __init__(
        self, numeric_features: np.ndarray, slots: np.ndarray, n_features: int
    ) -> None:
        self._size = n_features + 1
        self._slots = slots.T.astype(np.intp, order="C")
        self._dense = np.vstack([numeric_features.T, np.ones(len(numeric_features))])
        self._dense_at = [*range(numeric_features.shape[1]), n_features]
        # Precompute the X'X index and value of each indicator's product with a numeric feature or a later indicator.
        pairs = [
            (row, col, values)
            for row in self._slots
            for col, values in enumerate(self._dense[:-1])
        ]
        pairs += [
            (row, col, self._dense[-1]) for row, col in combinations(self._slots, 2)
        ]
        self._pair_at = np.array(
            [row * self._size + col for row, col, _ in pairs], np.intp
        ).ravel()
        self._pair_values = np.array([values for _, _, values in pairs]).reshape(
            -1, len(numeric_features)
        )

    def scores(self, coefficients: np.ndarray) -> np.ndarray:
        """Compute `coefficients` @ X'."""
        slot_coefficients = np.pad(coefficients[:, :-1], ((0, 0), (0, 1)))
        return coefficients[:, self._dense_at] @ self._dense + slot_coefficients.take(
            self._slots, axis=1
        ).sum(axis=1)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Compute the weighted column sums X'w."""
        sums = self._indicator_sums(weights)
        sums[self._dense_at] = self._dense @ weights
        return sums

    def cross_products(self, weights: np.ndarray) -> np.ndarray:
        """Compute the weighted Gram matrix X' diag(w) X."""
        half_gram = np.zeros((self._size, self._size))
        half_gram.ravel()[:] = np.bincount(
            self._pair_at, (self._pair_values * weights).ravel(), half_gram.size
        )
        half_gram[-1], half_gram[:, -1] = 0, self._indicator_sums(weights)
        gram = half_gram + half_gram.T + np.diag(half_gram[:, -1])
        gram[np.ix_(self._dense_at, self._dense_at)] = (
            self._dense * weights
        ) @ self._dense.T
        return gram

    def _indicator_sums(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(self._size)
        for slots in self._slots:
            sums[:-1] += np.bincount(slots, weights, self._size)[:-1]
        return sums


def log_softmax(scores: np.ndarray, axis: int = 1) -> np.ndarray:
    shifted = scores - scores.max(axis, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis, keepdims=True))


def splitmix64(seeds: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Derive pseudorandom 64-bit values from `seeds` and an integer `salt` using SplitMix64."""
    step = (np.atleast_1d(salt).astype(np.uint64) + 1) * 0x9E3779B97F4A7C15
    mixed = seeds.astype(np.uint64, copy=False) + step
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def hash_to_uniform(seeds: np.ndarray, salt: int) -> np.ndarray:
    """Map each seed to a deterministic uniform value in [0, 1), independent of partitioning."""
    return (splitmix64(seeds, salt) >> 11) / 2.0**53
