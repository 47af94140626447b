"""The four model families, each with a baseline config and a hyperparameter search space."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from random import Random
from typing import Any

from claimsift.operators.learners import (
    BoostConfig,
    ForestConfig,
    LogisticConfig,
    LearnerConfig,
)

ParamSampler = Callable[[Random], Any]

# Boosting trials sample the denial weight between 1 and this multiple of the class ratio.
MAX_WEIGHT_OVER_CLASS_RATIO = 1.5


def int_uniform(low: int, high: int) -> ParamSampler:
    return lambda rng: rng.randint(low, high)


def uniform(low: float, high: float) -> ParamSampler:
    return lambda rng: rng.uniform(low, high)


def log_uniform(low: float, high: float) -> ParamSampler:
    return lambda rng: math.exp(rng.uniform(math.log(low), math.log(high)))


def categorical(*choices: Any) -> ParamSampler:
    return lambda rng: rng.choice(choices)


@dataclass(frozen=True)
class ModelFamily:
    """A learner's ``baseline`` config and its hyperparameter search space, ``ranges``."""

    name: str
    baseline: LearnerConfig
    ranges: Mapping[str, ParamSampler]

    def draw(self, seed: int, trial: int, class_ratio: float) -> LearnerConfig:
        """Sample a trial's config. Adding trials or parameters does not change existing samples."""
        search_space = dict(self.ranges)
        if isinstance(self.baseline, BoostConfig):
            max_weight = max(1.0, MAX_WEIGHT_OVER_CLASS_RATIO * class_ratio)
            search_space.setdefault("denial_weight", uniform(1.0, max_weight))
        return self.baseline.with_values(
            {
                param: sampler(Random(f"{seed}:{self.name}:{trial}:{param}"))
                for param, sampler in search_space.items()
            }
        )


_BOOSTING_SEARCH_SPACE = {
    "learning_rate": log_uniform(0.01, 0.3),
    "row_share": uniform(0.5, 1.0),
    "feature_share": uniform(0.4, 1.0),
}

LINEAR = ModelFamily("linear", LogisticConfig(), {"c_value": log_uniform(0.001, 100)})
FOREST = ModelFamily(
    "forest",
    ForestConfig(),
    {
        "tree_count": int_uniform(200, 500),
        "max_depth": int_uniform(5, 20),
        "min_leaf_rows": int_uniform(1, 20),
        "feature_rule": categorical("sqrt", "log2", "0.3", "0.5"),
    },
)
LEAFBOOST = ModelFamily(
    "leafboost",
    BoostConfig(row_share=1.0, min_leaf_rows=20, min_leaf_weight=0.001, l2_penalty=0.0),
    {
        "rounds": int_uniform(100, 700),
        "max_depth": int_uniform(3, 20),
        "min_leaf_rows": int_uniform(5, 100),
        "max_leaves": int_uniform(15, 500),
        "l1_penalty": log_uniform(1e-8, 10),
        "l2_penalty": log_uniform(1e-8, 10),
        **_BOOSTING_SEARCH_SPACE,
    },
)
DEPTHBOOST = ModelFamily(
    "depthboost",
    BoostConfig(),
    {
        "rounds": int_uniform(100, 600),
        "max_depth": int_uniform(2, 20),
        "min_leaf_weight": int_uniform(1, 20),
        "min_gain": log_uniform(1e-8, 5),
        "l1_penalty": log_uniform(1e-8, 5),
        "l2_penalty": log_uniform(1e-8, 5),
        **_BOOSTING_SEARCH_SPACE,
    },
)
MODEL_FAMILIES = (LINEAR, FOREST, LEAFBOOST, DEPTHBOOST)
