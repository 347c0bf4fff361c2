"""Executor-side boosting steps: building per-node derivative histograms for a block and applying new leaves.

A node is identified by its path, the list of branches from the root: branch 2c + 1 goes left and branch 2c + 2 goes
right at the split on cell c, and branch 0 pads short paths. A node's rows are the intersection of its branches'
bitmaps. The bitmaps are rebuilt in each pass, which is cheaper than sending them to the task.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np

from blotter.models.arrays import hash_to_uniform
from blotter.models.blocks import BLOCK_ROWS, Block
from blotter.models.trees.bins import FeatureBins

# Derivatives are quantised to integer multiples of 1 / FIXED_POINT_SCALE. Their sums are then exact in any order,
# so trees don't depend on partitioning, and sums over BLOCK_ROWS rows fit in 32 bits.
FIXED_POINT_SCALE = 2**30 // BLOCK_ROWS
# Each block builds a nodes-by-cells histogram, which is only efficient with many more rows than cells.
BOOSTED_BLOCK_ROWS = 2**17
# Chunk sizes, in nodes times rows and trees times rows respectively, chosen to fit in the CPU cache.
_MEMBERSHIPS_PER_CHUNK = 2**20
_SCORES_PER_CHUNK = 2**17
# Feature bundling limits: the maximum cell combinations per bundle, and the rows a node should have per combination.
_MAX_COMBINATIONS = 2**13
_ROWS_PER_COMBINATION = 8
# Row count from which computing leaf indices per tree is faster than listing the rows of all leaves at once.
_FEWEST_NUMBERED_ROWS = 2**13
_MIN_PROBABILITY = np.float32(1e-30)


@dataclass(frozen=True)
class BoostingBlock:
    """A block of rows during boosting. `chances` holds each row's predicted probability per candidate and class."""

    tickets: np.ndarray
    labels: np.ndarray
    held: np.ndarray
    cells: np.ndarray
    chances: np.ndarray


@dataclass(frozen=True)
class HoldoutBlock:
    """A block of holdout rows with their accumulated raw `scores` per candidate and class."""

    labels: np.ndarray
    cells: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class CellSums:
    """A sparse nodes-by-cells histogram: hessian and gradient `sums` at the flat indices in `places`.

    Most nodes of a deep tree populate few cells, so this transfers far less data than the dense histogram.
    """

    shape: tuple[int, int]
    places: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, histogram: np.ndarray) -> "CellSums":
        """Convert a dense `histogram` to sparse form, using 32-bit sums if they fit.

        Every row has a positive hessian, so a zero hessian sum identifies an empty cell.
        """
        indices = np.flatnonzero(histogram[0] != 0)
        sums = histogram.reshape(2, -1).take(indices, axis=1)
        fits_int32 = np.abs(sums).max(initial=0) < 2**31
        return cls(
            histogram.shape[1:],
            indices.astype(np.int32),
            sums.astype(np.int32 if fits_int32 else np.int64),
        )

    @classmethod
    def sum(cls, parts: Iterator["CellSums"]) -> "CellSums":
        """Merge one or more partial histograms using a single dense accumulator."""
        histogram = next(parts).table(np.int64)
        for part in parts:
            part.add_to(histogram)
        return cls.of(histogram)

    def add_to(self, histogram: np.ndarray) -> None:
        indices = self.places.astype(np.intp)
        for component, sums in zip(histogram, self.sums):
            np.add.at(component.ravel(), indices, sums.astype(histogram.dtype))

    def table(self, dtype: type) -> np.ndarray:
        """Return the dense histogram of shape (2, nodes, cells), with hessians first and gradients second."""
        histogram = np.zeros((2, *self.shape), dtype)
        self.add_to(histogram)
        return histogram


def compute_branch_masks(bins: FeatureBins, cells: np.ndarray) -> np.ndarray:
    """Return a branches-by-rows boolean mask of which rows take each branch."""
    right = bins.goes_right(
        np.arange(bins.n_cells)[:, None], cells, np.arange(cells.shape[1])
    )
    masks = np.ones((2 * bins.n_cells + 1, cells.shape[1]), bool)
    masks[1::2], masks[2::2] = ~right, right
    return masks


def prepare_rows(
    bins: FeatureBins, n_models: int, n_classes: int, block: Block
) -> BoostingBlock:
    uniform_probs = np.full(
        (n_models, n_classes, len(block.labels)), 1 / n_classes, np.float32
    )
    return BoostingBlock(
        block.tickets,
        block.labels,
        block.held,
        bins.cells_of(block.numbers, block.slots),
        uniform_probs,
    )


def _build_branch_bitmaps(
    bins: FeatureBins, cells: np.ndarray, paths: np.ndarray
) -> np.ndarray:
    """Return a bit-packed version of `compute_branch_masks`, initialised only for the splits used in `paths`."""
    bitmaps = np.empty((2 * bins.n_cells + 1, -(-cells.shape[1] // 8)), np.uint8)
    bitmaps[0] = 255
    used_splits = np.flatnonzero(np.bincount((paths.ravel() + 1) // 2)[1:])
    columns = bins.column[used_splits]
    chunk_size = _MEMBERSHIPS_PER_CHUNK // max(cells.shape[1], 1)
    for column in np.unique(columns):
        column_splits = used_splits[columns == column]
        goes_right = np.greater_equal if column < len(bins.cuts) else np.equal
        for splits in (
            column_splits[chunk]
            for chunk in _iter_slices(len(column_splits), chunk_size)
        ):
            right = np.packbits(
                goes_right(cells[column], splits.astype(cells.dtype)[:, None]), axis=1
            )
            bitmaps[2 * splits + 1], bitmaps[2 * splits + 2] = ~right, right
    return bitmaps


def _iter_slices(length: int, step: int) -> Iterator[slice]:
    return (
        slice(start, start + max(step, 1)) for start in range(0, length, max(step, 1))
    )


def _compute_path_bitmaps(bitmaps: np.ndarray, paths: np.ndarray) -> np.ndarray:
    """Return a bitmap of the rows that reach the end of each path."""
    path_bitmaps = bitmaps[paths[:, 0]]
    for branches in paths.T[1 : np.count_nonzero(paths.any(axis=0))]:
        path_bitmaps &= bitmaps[branches]
    return path_bitmaps


def _members(bitmaps: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the node and row indices of every set bit in the node bitmaps."""
    if padding_bits := -n_rows % 8:
        bitmaps[:, -1] &= 256 - 2**padding_bits
    # A deep node's bitmap is mostly zeros, so unpack only the nonzero bytes.
    nonzero_bytes = np.flatnonzero(bitmaps != 0)
    set_bits = np.flatnonzero(
        np.unpackbits(bitmaps.ravel().take(nonzero_bytes)).view(bool)
    )
    nodes = nonzero_bytes // bitmaps.shape[1]
    byte_idx = set_bits >> 3
    return nodes.take(byte_idx), ((nonzero_bytes - nodes * bitmaps.shape[1]) << 3).take(
        byte_idx
    ) | (set_bits & 7)


def sum_derivatives(
    bins: FeatureBins,
    round_no: int,
    row_shares: np.ndarray,
    models: np.ndarray,
    labels: np.ndarray,
    paths: np.ndarray,
    block: BoostingBlock,
) -> CellSums:
    """Sum hessians and gradients per node and cell. The last cell holds each node's totals."""
    _, n_classes, n_rows = block.chances.shape
    sampled = np.tile(~block.held, (len(row_shares), 1))
    if row_shares.min() < 1:
        sampled &= hash_to_uniform(block.tickets, round_no) < row_shares[:, None]
    histogram = np.zeros((2, len(paths), bins.n_cells), np.int64)
    depth = np.count_nonzero(paths.any(axis=0))
    bundles = _bundle_features(
        bins,
        block.cells,
        min(_MAX_COMBINATIONS, (n_rows >> depth) // _ROWS_PER_COMBINATION),
    )
    if not depth:
        codes = [(bundle.codes * ~block.held).astype(np.intp) for bundle in bundles]
        excluded_rows = [np.flatnonzero(~mask) for mask in sampled]
        for tree, (model, label) in enumerate(zip(models, labels)):
            derivatives = _quantize_derivatives(
                block.chances[model, label], block.labels == label
            )
            derivatives[excluded_rows[model]] = 0
            for bundle, indices in zip(bundles, codes):
                bundle.sum_into(histogram[:, tree, None], indices, derivatives)
    else:
        bitmaps, sampled = _build_branch_bitmaps(bins, block.cells, paths), np.packbits(
            sampled, axis=1
        )
        prob_offsets = (models.astype(np.intp) * n_classes + labels) * n_rows
        for chunk in _iter_slices(len(paths), _MEMBERSHIPS_PER_CHUNK // n_rows):
            nodes, rows = _members(
                _compute_path_bitmaps(bitmaps, paths[chunk]) & sampled[models[chunk]],
                n_rows,
            )
            probs = block.chances.ravel().take(prob_offsets[chunk].take(nodes) + rows)
            derivatives = _quantize_derivatives(
                probs, block.labels.take(rows) == labels[chunk].take(nodes)
            )
            for bundle in bundles:
                bundle.sum_into(
                    histogram[:, chunk],
                    nodes * bundle.size + bundle.codes.take(rows),
                    derivatives,
                )
    histogram[:, :, -1] = histogram[:, :, bins.column == bins.column[-1]].sum(axis=2)
    return CellSums.of(histogram)


@dataclass
class _FeatureBundle:
    """Features that are aggregated in one joint histogram.

    `codes` encodes each row's combination of cells as one of `size` values. `spans` holds each feature's cell range.
    """

    spans: list[slice]
    size: int
    codes: np.ndarray

    def sum_into(
        self, histogram: np.ndarray, indices: np.ndarray, derivatives: np.ndarray
    ) -> None:
        """Sum `derivatives` at flat (node, code) `indices` and write each feature's marginal sums to `histogram`."""
        joint = np.zeros(histogram.shape[1] * self.size, np.complex128)
        np.add.at(joint, indices, derivatives)
        for span in reversed(self.spans):
            joint = joint.reshape(histogram.shape[1], span.stop - span.start, -1)
            sums, joint = (
                (joint[:, :, 0], None)
                if span is self.spans[0]
                else (joint.sum(axis=2), joint.sum(axis=1))
            )
            histogram[0, :, span], histogram[1, :, span] = sums.real, sums.imag


def _bundle_features(
    bins: FeatureBins, cells: np.ndarray, max_codes: int
) -> list[_FeatureBundle]:
    """Pack features into bundles, highest cardinality first.

    Validation rows may contain unseen categories, in which case their codes are invalid.
    """
    sizes = np.bincount(bins.column).tolist()
    bundles = []
    for column in sorted(range(bins.n_columns), key=lambda column: -sizes[column]):
        offset, size = sum(sizes[:column]), sizes[column]
        bundle = next(
            (bundle for bundle in bundles if bundle.size * size <= max_codes), None
        )
        if bundle is None:
            bundles.append(bundle := _FeatureBundle([], 1, cells[column] - offset))
        else:
            bundle.codes += (cells[column] - offset) * bundle.size
        bundle.spans.append(slice(offset, offset + size))
        bundle.size *= size
    return bundles


def _quantize_derivatives(chances: np.ndarray, is_true_class: np.ndarray) -> np.ndarray:
    """Return fixed-point hessians and gradients, packed as complex numbers so one exact addition sums both."""
    derivatives = np.empty(chances.shape, np.complex128)
    derivatives.real = np.maximum(
        np.rint(2 * FIXED_POINT_SCALE * chances * (1 - chances)), 1
    )
    derivatives.imag = np.rint(FIXED_POINT_SCALE * (chances - is_true_class))
    return derivatives


def start_round(
    measure_roots: Callable[[BoostingBlock], CellSums], block: BoostingBlock
) -> tuple:
    """Return the root histograms, each candidate's total training and validation loss, and both row counts."""
    n_models, _, n_rows = block.chances.shape
    label_probs = block.chances.reshape(n_models, -1).take(
        block.labels * np.intp(n_rows) + np.arange(n_rows), axis=1
    )
    row_losses = -np.log(label_probs).astype(np.float64)
    train_val_masks = np.column_stack([~block.held, block.held])
    return measure_roots(block), (
        row_losses @ train_val_masks,
        train_val_masks.sum(axis=0),
    )


def _add_leaf_values(
    scores: np.ndarray,
    bitmaps: np.ndarray,
    trees: np.ndarray,
    paths: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    """Add the values of the leaves that each row reaches to `scores` in place. `trees` indexes its first axis."""
    # An unpickled array has its own copy of its dtype, which makes `add.at` many times slower.
    n_rows = scores.shape[1]
    values = values.astype(np.float64)
    for chunk in _iter_slices(len(values), _MEMBERSHIPS_PER_CHUNK // max(n_rows, 1)):
        leaves, rows = _members(_compute_path_bitmaps(bitmaps, paths[chunk]), n_rows)
        np.add.at(
            scores.ravel(),
            (trees[chunk] * n_rows).take(leaves) + rows,
            values[chunk].take(leaves),
        )
    return scores


def _compute_leaf_indices(
    bitmaps: np.ndarray, paths: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return each row's 1-based index among the given leaves of one tree, or 0 if it reaches none of them.

    Each bit plane of the indices is a union of leaf bitmaps, which avoids listing the rows of each leaf.
    """
    leaf_ids = np.arange(1, len(paths) + 1)
    bit_planes = np.zeros((len(paths).bit_length(), bitmaps.shape[1]), np.uint8)
    for chunk in _iter_slices(len(paths), 4 * _MEMBERSHIPS_PER_CHUNK // n_rows):
        path_bitmaps = _compute_path_bitmaps(bitmaps, paths[chunk])
        for bit, plane in enumerate(bit_planes):
            plane |= np.bitwise_or.reduce(
                path_bitmaps.compress(leaf_ids[chunk] >> bit & 1, axis=0)
            )
    leaf_indices = np.zeros(n_rows, np.min_scalar_type(len(paths)))
    for plane in bit_planes[::-1]:
        leaf_indices += leaf_indices + np.unpackbits(plane, count=n_rows)
    return leaf_indices


def _lookup_leaf_values(
    shape: tuple[int, int],
    bitmaps: np.ndarray,
    trees: np.ndarray,
    paths: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    """Return a trees-by-rows array of each row's leaf value, or 0 if its leaf is not in `paths`."""
    leaf_values = np.zeros(shape)
    if shape[1] < _FEWEST_NUMBERED_ROWS:
        return _add_leaf_values(leaf_values, bitmaps, trees, paths, values)
    for tree, in_tree in enumerate(trees == np.arange(len(leaf_values))[:, None]):
        leaf_values[tree] = np.append(0, values[in_tree]).take(
            _compute_leaf_indices(bitmaps, paths[in_tree], shape[1])
        )
    return leaf_values


def add_leaves(
    bins: FeatureBins,
    common: np.ndarray,
    trees: np.ndarray,
    paths: np.ndarray,
    values: np.ndarray,
    block: BoostingBlock,
) -> BoostingBlock:
    """Update probabilities by adding each tree's `common` value to all logits, plus `values` in the given leaves."""
    n_models, n_classes, n_rows = block.chances.shape
    bitmaps = _build_branch_bitmaps(bins, block.cells, paths)
    probs = np.empty_like(block.chances)
    for chunk in _iter_slices(n_models, _SCORES_PER_CHUNK // (n_classes * n_rows)):
        start = chunk.start * n_classes
        end = min(chunk.stop, n_models) * n_classes
        leaves = np.flatnonzero((trees >= start) & (trees < end))
        deltas = _lookup_leaf_values(
            (end - start, n_rows),
            bitmaps,
            trees[leaves] - start,
            paths[leaves],
            values[leaves],
        )
        deltas += common[start:end, None]
        deltas = deltas.reshape(-1, n_classes, n_rows).astype(np.float32)
        unnormalized = block.chances[chunk] * np.exp(
            deltas - deltas.max(axis=1, keepdims=True)
        )
        np.maximum(
            unnormalized / unnormalized.sum(axis=1, keepdims=True),
            _MIN_PROBABILITY,
            out=probs[chunk],
        )
    return replace(block, chances=probs)


def raw_scores(
    bins: FeatureBins,
    n_classes: int,
    labels: np.ndarray,
    paths: np.ndarray,
    values: np.ndarray,
    numbers: np.ndarray,
    slots: np.ndarray,
) -> np.ndarray:
    bitmaps = _build_branch_bitmaps(bins, bins.cells_of(numbers, slots), paths)
    return _add_leaf_values(
        np.zeros((n_classes, len(numbers))), bitmaps, labels, paths, values
    ).T


def prepare_scores(
    bins: FeatureBins, n_models: int, n_classes: int, block: Block
) -> HoldoutBlock:
    scores = np.zeros((n_models, n_classes, len(block.labels)))
    return HoldoutBlock(block.labels, bins.cells_of(block.numbers, block.slots), scores)


def add_scores(
    bins: FeatureBins,
    trees: np.ndarray,
    paths: np.ndarray,
    values: np.ndarray,
    block: HoldoutBlock,
) -> HoldoutBlock:
    """Add leaf values to the holdout scores in the same order as `raw_scores`, so the results are bit-identical."""
    scores = block.scores.astype(np.float64).reshape(-1, len(block.labels))
    _add_leaf_values(
        scores, _build_branch_bitmaps(bins, block.cells, paths), trees, paths, values
    )
    return replace(block, scores=scores.reshape(block.scores.shape))


def confusion_counts(n_labels: int, block: HoldoutBlock) -> np.ndarray:
    """Count rows by candidate, true label and highest-scoring class. Ties go to the first class."""
    n_models, n_classes, _ = block.scores.shape
    indices = (
        np.arange(n_models)[:, None] * n_labels + block.labels
    ) * n_classes + block.scores.argmax(axis=1)
    return np.bincount(
        indices.ravel(), minlength=n_models * n_labels * n_classes
    ).reshape(n_models, n_labels, -1)
