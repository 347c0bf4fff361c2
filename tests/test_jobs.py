"""End-to-end job tests covering outputs, reruns, restarts and the CLI."""

import csv
from dataclasses import replace

import pytest

from blotter import cli
from blotter.models.catalogue import SEARCHES
from blotter.models.store import load_model
from blotter.plans.training import ModelSettings
from blotter.queries.inputs import table_path
from blotter.sources.tables import read_table

COMMON_TABLES = "search_results model predictions metrics class_report confusion_matrix roc_points importance"
MODEL_SPECIFIC_TABLES = {
    "decision_tree": "top_levels",
    "boosted_trees": "loss_curve attributions",
    "neural_network": "loss_curve",
}


def make_small_search(model_key, choices, **baseline_overrides):
    search = SEARCHES[model_key]
    return type(search)(
        search.fit, replace(search.baseline, **baseline_overrides), choices, folds=2
    )


SMALL_SEARCHES = {
    "logistic_regression": make_small_search("logistic_regression", {"c": (0.1, 1.0)}),
    "decision_tree": make_small_search("decision_tree", {"max_depth": (2, None)}),
    "random_forest": make_small_search("random_forest", {"max_depth": (3, 6)}, trees=5),
    "boosted_trees": make_small_search(
        "boosted_trees", {"max_depth": (1, 2)}, rounds=3
    ),
    "neural_network": make_small_search(
        "neural_network", {"hidden_layers": ((4,), (8, 4))}, max_epochs=3
    ),
    "naive_bayes": make_small_search("naive_bayes", {"var_smoothing": (0.01, 0.1)}),
}


def test_cli_runs_stages_individually(spark, small_tables, tmp_path):
    input_path = table_path(small_tables, "incident_reports")

    def run_cli(command):
        cli.main(command.replace("@", f"{tmp_path}/").split())

    with pytest.raises(SystemExit, match="Run the feature job first"):
        run_cli("train @features @split @results")
    run_cli(f"clean {input_path} @cleaned @reports --as-of 2025-01-01")
    run_cli("features @cleaned @features @reports --without hour month --format csv")
    (tmp_path / "own.toml").write_text(
        "test_share = 0.5\nfolds = 2\nmodels.naive_bayes.grid.var_smoothing = [0.1, 1]"
    )
    run_cli("split @features @split @reports --settings @own.toml")
    run_cli(
        "train @features @split @results --models naive_bayes --settings @own.toml --csv-reports"
    )
    run_cli("export @published sides=@split")
    run_cli("score @results/model-naive_bayes/model @features @scored")
    run_cli("learn @cleaned @tree --family decision_tree")
    run_cli(f"classify @tree {input_path} @classified")

    model = load_model(spark, f"{tmp_path}/results/model-naive_bayes/model").model
    assert [feature.name for feature in model.encoder.numbers] == [
        "lat",
        "lon",
        "vict_age",
        "day_of_week",
    ]
    assert (
        len(
            {
                read_table(spark, f"{tmp_path}/{name}").count()
                for name in ("cleaned", "scored", "classified")
            }
        )
        == 1
    )

    def read_published_csv(table):
        (csv_path,) = tmp_path.glob(f"{table}/snapshot-*/*.csv")
        return list(csv.DictReader(csv_path.read_text().splitlines()))

    split_labels = [record["split"] for record in read_published_csv("published/sides")]
    assert split_labels.count("test") == -(-len(split_labels) // 2)
    search_results = read_published_csv("results/model-naive_bayes/csv/search_results")
    assert {
        (row["var_smoothing"], row["fold_scores"].count(",")) for row in search_results
    } == {("0.1", 1), ("1.0", 1)}
    assert len(read_published_csv("results/csv/model_comparison")) == 2
