"""Tests that stored tree nodes are collected to the driver in compressed chunks."""

from blotter.models.training_set import TrainingSet
from blotter.models.trees import voting
from blotter.models.trees.forest import fit_forests
from blotter.models.trees.splitting import TreeParams
from tests.invented import make_labelled_rows


def test_full_tree_is_collected_in_under_ten_bytes_per_node(spark, monkeypatch):
    (model,) = fit_forests(
        TrainingSet(make_labelled_rows(spark, range(3_000))), [TreeParams()]
    )
    expected = [
        tuple(node)
        for node in model.nodes.select("node", "cell", "counts")
        .orderBy("node")
        .collect()
    ]
    collected_tables = []
    original_to_arrow = type(model.nodes).toArrow

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(model.nodes), "toArrow", spy_to_arrow)
    tree = voting._Nodes.broadcast(model.bins, model.trees, model.nodes).value
    assert (
        list(zip(tree.router.keys, tree.router.splits, tree.counts.tolist()))
        == expected
    )
    assert 0 < sum(table.nbytes for table in collected_tables) < 10 * len(expected)
