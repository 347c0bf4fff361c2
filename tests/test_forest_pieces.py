"""Tests that forests stay in packed chunks from training to prediction, and models read and save only their own levels."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from blotter.models.store import load_model, save_model
from blotter.models.training_set import TrainingSet
from blotter.models.trees import layout, pieces
from blotter.models.trees.forest import fit_forests
from blotter.models.trees.splitting import SplitDecisions, TreeParams
from tests.helpers import rows
from tests.invented import make_labelled_rows


@pytest.fixture(scope="module")
def forests(spark):
    train = TrainingSet(make_labelled_rows(spark, range(1_000)))
    small_params = TreeParams(trees=2, randomised=True, max_depth=3)
    return fit_forests(
        train, [small_params, replace(small_params, trees=3, max_depth=None)]
    )


def test_packed_forest_has_far_fewer_rows_than_nodes(forests):
    _, full_forest = forests
    assert (
        50 * full_forest.pieces.count()
        < pieces.count_nodes(full_forest.pieces)
        == full_forest.nodes.count()
    )


def test_saved_model_contains_only_its_own_nodes_and_preserves_predictions(
    spark, forests, tmp_path, monkeypatch
):
    (small_forest, _), test_df = forests, make_labelled_rows(spark, range(1_000, 1_100))
    save_model(spark, small_forest, f"{tmp_path}/model")
    loaded = load_model(spark, f"{tmp_path}/model").model
    expected = rows(small_forest.predict(test_df))
    assert loaded.nodes.count() <= 2 * 15
    monkeypatch.setattr(layout, "MAX_BROADCAST_NODES", 2)
    assert rows(loaded.predict(test_df)) == expected


def test_packed_chunks_round_trip_and_never_span_trees(monkeypatch):
    monkeypatch.setattr(pieces, "NODES_PER_PIECE", 4)
    rng = np.random.default_rng(0)
    keys = (layout.roots([0, 7])[:, None] + np.arange(9)).ravel()
    splits = rng.integers(-1, 700, 18, np.int32)
    counts = rng.integers(2**40, size=(18, 3))
    decisions = SplitDecisions(
        rng.permutation(keys), splits, rng.random(18), counts, counts[:, 0].copy()
    )
    packed = pieces.pack(
        nodes := pieces.build_node_table(layout.TOP_TREE_ID, decisions)
    )
    assert packed["n_nodes"].to_pylist() == [4, 4, 1] * 2
    assert pa.Table.from_batches(
        pieces._unpack_batches(packed.to_batches())
    ) == nodes.sort_by("node")
