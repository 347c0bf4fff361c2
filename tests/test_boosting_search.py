"""Tests that the boosting hyperparameter search scores candidates incrementally during training."""

from dataclasses import replace

from blotter.models.catalogue import SEARCHES
from blotter.models.search import compute_holdout_f1
from blotter.models.training_set import TrainingSet
from blotter.models.trees import boosting
from blotter.models.trees.boosting import BoostingParams, assess_boosting, fit_boosting
from tests.invented import make_labelled_rows


def test_incremental_scores_match_full_model_scores(spark, monkeypatch):
    train = TrainingSet(make_labelled_rows(spark, range(400)))
    holdout_df = make_labelled_rows(spark, range(400, 600)).replace(
        "Other", "Unseen", "category"
    )
    base_params = BoostingParams(
        rounds=3, patience=None, max_depth=3, min_child_weight=1, min_split_gain=0
    )
    candidates = [
        base_params,
        replace(base_params, rounds=20, patience=2, learning_rate=3),
        replace(base_params, rounds=1, max_depth=1),
    ]
    models = fit_boosting(train, candidates)
    assert models[1].best_round < len(models[1].losses)
    monkeypatch.setattr(boosting, "LEAVES_PER_INSTALMENT", 40)
    assert assess_boosting(train, candidates, holdout_df) == compute_holdout_f1(
        models, holdout_df
    )
    assert assess_boosting(train, candidates, holdout_df.limit(0)) == [0, 0, 0]


def test_search_retains_at_most_two_rounds_per_candidate(spark, monkeypatch):
    retained_rounds = []
    original_add_round = boosting._BoosterState.add_round

    def spy_add_round(self, *args):
        original_add_round(self, *args)
        retained_rounds.append(len(self.leaves))

    monkeypatch.setattr(boosting._BoosterState, "add_round", spy_add_round)
    base_params = BoostingParams(rounds=5, patience=None)
    overrides = {
        "baseline": replace(base_params, rounds=1),
        "search_base": base_params,
        "choices": {"max_depth": (1,)},
        "folds": 2,
    }
    replace(SEARCHES["boosted_trees"], **overrides).tune(
        TrainingSet(make_labelled_rows(spark, range(200)))
    )
    assert len(retained_rounds) == 2 * 5 + 1 and max(retained_rounds) == 2
