"""Tests for how much data a forest aggregates and shuffles during training and prediction."""

import numpy as np
from pyspark.sql import functions as F

from blotter.models.trees import layout
from blotter.models.trees.bins import FeatureBins
from blotter.models.trees.forest import fit_forests
from blotter.models.trees.splitting import Splitter, TreeParams
from tests.helpers import rows


def test_randomised_tree_builds_histograms_only_for_sampled_features(
    train, monkeypatch
):
    bins = FeatureBins(train.encoder)
    n_rows = 5_000
    rng = np.random.default_rng(0)
    bins_by_column = [
        np.flatnonzero(bins.column[:-1] == column) for column in range(bins.n_columns)
    ]
    bin_ids = np.array(
        [rng.choice(column_bins, n_rows) for column_bins in bins_by_column], np.uint16
    )
    sample = bin_ids, rng.integers(4, size=n_rows), rng.integers(1, 4, n_rows, np.int8)
    splitters = [
        Splitter(bins, TreeParams(randomised=True, max_depth=1), np.ones(4), salt)
        for salt in range(20)
    ]
    expected = [
        s.decide(np.array([1]), s.count(np.zeros(n_rows, np.int64), *sample)).cell[0]
        for s in splitters
    ]
    scan_sizes, original_count = [], Splitter.count

    def spy_count(self, nodes, bin_ids, *args):
        scan_sizes.append(bin_ids.size)
        return original_count(self, nodes, bin_ids, *args)

    monkeypatch.setattr(Splitter, "count", spy_count)
    assert [splitter.grow(1, *sample).cell[0] for splitter in splitters] == expected
    assert sum(scan_sizes) < len(splitters) * bin_ids.size / 4


def test_non_broadcast_prediction_preserves_rows_with_null_or_duplicate_keys(
    train, held_out, monkeypatch
):
    (model,) = fit_forests(train, [TreeParams(trees=2, randomised=True, max_depth=5)])
    test_df = held_out.withColumn("row_index", F.expr("nullif(row_index % 3, 0)"))
    expected = rows(model.predict(test_df))
    monkeypatch.setattr(layout, "MAX_BROADCAST_NODES", 2)
    monkeypatch.setattr(layout, "ROUTED_ROWS", 25)
    assert rows(model.predict(test_df)) == expected
    assert model.predict(test_df.limit(0)).isEmpty()
