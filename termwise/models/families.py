"""Supported classifier families and their hyperparameter search spaces."""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)

from termwise.operators.sampling import SEED


@dataclass(frozen=True)
class ModelFamily:
    """A Spark ML classifier with the project's default hyperparameters and a search space for tuning."""

    estimator: type[Estimator]
    defaults: Mapping[str, object]
    search_space: Mapping[str, Sequence[object]]


# The iterative learners stop on a tolerance. This limit only guards against non-convergence.
MAX_ITERATIONS = 1_000

# Every level of every boosted tree takes a pass over the data, so boosting uses shallow trees and a high
# learning rate. A random forest grows all its trees in the same passes, so they can be deeper.
MODEL_FAMILIES = {
    "logistic": ModelFamily(
        LogisticRegression,
        {"regParam": 0.001, "tol": 1e-4, "maxIter": MAX_ITERATIONS},
        {
            "regParam": (0.0001, 0.0003, 0.001, 0.003, 0.01, 0.03, 0.1),
            "elasticNetParam": (0.0, 0.25, 0.5, 1.0),
        },
    ),
    "linear_svm": ModelFamily(
        LinearSVC,
        {"regParam": 0.01, "tol": 1e-3, "maxIter": MAX_ITERATIONS},
        {"regParam": (0.001, 0.01, 0.1, 1.0)},
    ),
    "naive_bayes": ModelFamily(NaiveBayes, {"modelType": "gaussian"}, {}),
    "decision_tree": ModelFamily(
        DecisionTreeClassifier,
        {"maxDepth": 5, "minInstancesPerNode": 20},
        {
            "maxDepth": (5, 6, 7, 8),
            "minInstancesPerNode": (20, 50, 100),
            "impurity": ("gini", "entropy"),
        },
    ),
    "random_forest": ModelFamily(
        RandomForestClassifier,
        {
            "numTrees": 20,
            "maxDepth": 6,
            "minInstancesPerNode": 10,
            "featureSubsetStrategy": "onethird",
        },
        {
            "maxDepth": (5, 6, 7, 8),
            "minInstancesPerNode": (5, 10, 20),
            "featureSubsetStrategy": ("sqrt", "onethird"),
        },
    ),
    "boosted_trees": ModelFamily(
        GBTClassifier,
        {
            "maxIter": MAX_ITERATIONS,
            "maxDepth": 2,
            "stepSize": 0.4,
            "maxBins": 16,
            "minInstancesPerNode": 10,
        },
        {
            "maxDepth": (2, 3),
            "stepSize": (0.2, 0.3, 0.4, 0.5),
            "minInstancesPerNode": (5, 20, 50),
        },
    ),
}


@dataclass(frozen=True)
class Candidate:
    """A model family and the hyperparameters that override its defaults."""

    family: str
    settings: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.family not in MODEL_FAMILIES:
            raise ValueError(
                f"unknown classifier family {self.family!r}; choose from {sorted(MODEL_FAMILIES)}"
            )

    @property
    def settings_json(self) -> str:
        """The hyperparameter overrides, serialized as a JSON object."""
        return json.dumps(dict(self.settings), sort_keys=True)

    def estimator(self, seed: int = SEED) -> Estimator:
        """Create a new, unfitted classifier."""
        family = MODEL_FAMILIES[self.family]
        estimator = family.estimator(**{**family.defaults, **self.settings})
        return estimator.setSeed(seed) if estimator.hasParam("seed") else estimator


def sample_candidates(
    family: str, num_candidates: int, seed: int = SEED
) -> list[Candidate]:
    """Sample up to ``num_candidates`` candidates from a family's search space, without replacement."""
    search_space = MODEL_FAMILIES[family].search_space
    param_grid = [
        dict(zip(search_space, values, strict=True))
        for values in product(*search_space.values())
    ]
    return [
        Candidate(family, settings)
        for settings in random.Random(seed).sample(
            param_grid, min(num_candidates, len(param_grid))
        )
    ]
