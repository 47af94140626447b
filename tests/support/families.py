"""Small versions of the four model families that train in seconds, for job-level tests."""

from claimsift.operators.families import ModelFamily, log_uniform, int_uniform
from claimsift.operators.learners import BoostConfig, ForestConfig, LogisticConfig

FAST_LINEAR = ModelFamily(
    "linear", LogisticConfig(max_iterations=8), {"c_value": log_uniform(0.1, 9)}
)
FAST_FOREST = ModelFamily(
    "forest", ForestConfig(tree_count=6, max_depth=3), {"max_depth": int_uniform(2, 4)}
)
FAST_LEAFBOOST = ModelFamily(
    "leafboost",
    BoostConfig(rounds=3, max_depth=2, row_share=1.0),
    {"max_leaves": int_uniform(2, 4)},
)
FAST_DEPTHBOOST = ModelFamily(
    "depthboost",
    BoostConfig(rounds=3, max_depth=3),
    {"learning_rate": log_uniform(0.01, 0.3)},
)
FAST_FAMILIES = (FAST_LINEAR, FAST_FOREST, FAST_LEAFBOOST, FAST_DEPTHBOOST)
