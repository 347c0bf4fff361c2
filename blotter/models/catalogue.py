"""The six model families with their baseline hyperparameters and search grids."""

from dataclasses import replace

from blotter.models.classifier import Classifier
from blotter.models.logistic import LogisticParams, fit_logistic
from blotter.models.naive_bayes import NaiveBayesParams, fit_bayes
from blotter.models.network import NetworkParams, fit_networks
from blotter.models.search import GridSearch, ValidationSearch
from blotter.models.training_set import TrainingSet
from blotter.models.trees.boosting import BoostingParams, assess_boosting, fit_boosting
from blotter.models.trees.forest import fit_forests
from blotter.models.trees.splitting import TreeParams

_FOREST_SEARCH_PARAMS = TreeParams(trees=200, randomised=True)

SEARCHES = {
    "logistic_regression": GridSearch(
        fit_logistic,
        LogisticParams(),
        {"c": (0.01, 0.1, 1.0, 10.0), "penalty": ("l1", "l2")},
    ),
    "decision_tree": GridSearch(
        fit_forests,
        TreeParams(),
        {
            "max_depth": (5, 10, 20, None),
            "min_samples_split": (2, 10, 50),
            "min_samples_leaf": (1, 5, 20),
            "criterion": ("gini", "entropy"),
            "class_weight": ("none", "balanced"),
        },
    ),
    "random_forest": GridSearch(
        fit_forests,
        TreeParams(trees=300, randomised=True),
        {"max_depth": (10, 20), "min_samples_leaf": (1, 5)},
        search_base=_FOREST_SEARCH_PARAMS,
        refit_base=_FOREST_SEARCH_PARAMS,
    ),
    "boosted_trees": GridSearch(
        fit_boosting,
        BoostingParams(),
        {
            "max_depth": (3, 5, 7),
            "learning_rate": (0.05, 0.1),
            "min_child_weight": (1, 5),
            "min_split_gain": (0.0, 1.0),
        },
        search_base=BoostingParams(
            rounds=300, patience=None, row_share=1, feature_share=1, l1=0, l2=1
        ),
        baseline_meanwhile=True,
        assess=assess_boosting,
    ),
    "neural_network": ValidationSearch(
        fit_networks,
        NetworkParams(),
        {"learning_rate": (1e-3, 5e-4), "hidden_layers": ((128, 64), (256, 128))},
    ),
    "naive_bayes": GridSearch(
        fit_bayes,
        NaiveBayesParams(),
        {"var_smoothing": tuple(1 / 10**exponent for exponent in range(11, 0, -1))},
    ),
}

# Hyperparameters that work well on incident data, for jobs that need a tuned model without the cost of a search.
RECOMMENDED_PARAMS = {
    "logistic_regression": LogisticParams(c=10.0),
    "decision_tree": TreeParams(
        criterion="entropy", min_samples_split=50, min_samples_leaf=5
    ),
    "random_forest": replace(_FOREST_SEARCH_PARAMS, max_depth=20),
    "boosted_trees": BoostingParams(
        max_depth=7, learning_rate=0.1, min_child_weight=1, min_split_gain=0.0
    ),
    "neural_network": NetworkParams(hidden_layers=(256, 128)),
    "naive_bayes": NaiveBayesParams(var_smoothing=0.01),
}


def fit_recommended(model_key: str, train: TrainingSet) -> Classifier:
    """Fit one model family with its `RECOMMENDED_PARAMS`."""
    return SEARCHES[model_key].fit(train, [RECOMMENDED_PARAMS[model_key]])[0]
