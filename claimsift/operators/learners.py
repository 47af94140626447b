"""Configs for the three classifier types, and helpers to fit many configs on one training set."""

import json
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, fields, replace
from functools import partial
from typing import Any, Self

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp

from claimsift.operators.boosting import (
    BoostParams,
    fit_boosted_trees,
    predict_held_out_margins,
)
from claimsift.operators.classifiers import (
    BoostedClassifier,
    Classifier,
    ForestClassifier,
    LargeForestClassifier,
    LinearClassifier,
)
from claimsift.operators.forest import ForestRecipe, grow_forests
from claimsift.operators.logistic import NewtonFit, run_newton
from claimsift.operators.training_set import MAX_ROWS_PER_TASK, TrainingSet
from claimsift.operators.tree_shapes import TreeConstraints
from claimsift.session import WeightedSemaphore, run_concurrently

MAX_TREE_DEPTH = 30
FEATURE_SUBSET_STRATEGIES = ("sqrt", "log2", "all")

# Each running tree learner caches its rows at one byte per feature. Learners on all threads share a
# cache budget of this many rows per cluster core. Boosting searches only use a few cores, so
# training the forests concurrently with them improves utilization.
_CACHED_ROWS_PER_CORE = 10 * MAX_ROWS_PER_TASK
_CACHE_BUDGET = WeightedSemaphore()

# Caching each row's node ID per tree speeds up forest training without changing the result. Spark
# ML holds three copies of the cache and checkpoints it, so it is limited to about 1 GB per core.
_NODE_IDS_PER_CORE = 80_000_000

# Spark ML stores a count per row and tree, so larger training sets use the block-based forest.
MAX_SPARK_ML_ROWS = 50_000


class UnsupportedConfigError(ValueError):
    """Raised for an unsupported hyperparameter. Values are never silently ignored or adjusted."""


@dataclass(frozen=True)
class LearnerConfig(ABC):
    """Hyperparameters that, together with the training data and seed, fully determine a fit."""

    def shares_rows(self, train: TrainingSet) -> bool:
        """Return whether the learner can fit multiple configs on one cached copy of the data."""
        return True

    @classmethod
    @abstractmethod
    def fit_together(
        cls, settings: Sequence[Self], train: TrainingSet, seed: int
    ) -> list[Classifier]:
        """Train one classifier per config on the cluster."""

    @classmethod
    def score_together(
        cls,
        settings: Sequence[Self],
        train: TrainingSet,
        held_out_df: DataFrame,
        seed: int,
    ) -> list[DataFrame]:
        """Fit each config and return its ``score`` for every labelled held-out example."""
        return [
            classifier.score(held_out_df)
            for classifier in cls.fit_together(settings, train, seed)
        ]

    def fit(self, train: TrainingSet, seed: int) -> Classifier:
        return fit_all([self], train, seed)[0]

    def with_values(self, overrides: Mapping[str, Any]) -> Self:
        """Return a copy of this config with ``overrides`` applied."""
        field_names = [field.name for field in fields(self)]
        if unknown := [name for name in overrides if name not in field_names]:
            raise UnsupportedConfigError(
                f"cannot honour {unknown}; the settings are {field_names}"
            )
        return replace(self, **overrides)

    def after_oversampling(self) -> Self:
        """Return the config to use on data oversampled with synthetic denials."""
        return self

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    def _require(self, **conditions: bool) -> None:
        for name, is_valid in conditions.items():
            if not is_valid:
                raise UnsupportedConfigError(
                    f"cannot honour {name}={getattr(self, name)!r}"
                )


def fit_all(
    settings: Sequence[LearnerConfig], train: TrainingSet, seed: int
) -> list[Classifier]:
    """Fit one classifier per config, concurrently as memory allows. Results keep the input order."""
    return _fit_in_batches(
        settings,
        train,
        lambda batch, cached_train: batch[0].fit_together(batch, cached_train, seed),
    )


def score_all(
    settings: Sequence[LearnerConfig],
    train: TrainingSet,
    held_out_df: DataFrame,
    seed: int,
) -> list[DataFrame]:
    """Fit as in ``fit_all``, but return only each classifier's held-out scores."""
    return _fit_in_batches(
        settings,
        train,
        lambda batch, cached_train: batch[0].score_together(
            batch, cached_train, held_out_df, seed
        ),
    )


def _fit_in_batches(
    settings: Sequence[LearnerConfig],
    train: TrainingSet,
    fit_fn: Callable[[list[LearnerConfig], TrainingSet], list],
) -> list:
    spark = train.rows.sparkSession
    max_cached_rows = math.ceil(
        spark.sparkContext.defaultParallelism * _CACHED_ROWS_PER_CORE
    )
    batches: dict[object, list[LearnerConfig]] = {}
    for config in dict.fromkeys(settings):
        key = type(config) if config.shares_rows(train) else config
        batches.setdefault(key, []).append(config)

    def fit_batch(
        batch: list[LearnerConfig], cached_train: TrainingSet
    ) -> list[tuple[LearnerConfig, Any]]:
        with _CACHE_BUDGET.occupied(train.size, max_cached_rows):
            return list(zip(batch, fit_fn(batch, cached_train), strict=True))

    with train.cached() as cached_train:
        results = run_concurrently(
            spark,
            [partial(fit_batch, batch, cached_train) for batch in batches.values()],
        )
    results_by_config = dict(pair for pairs in results for pair in pairs)
    return [results_by_config[config] for config in settings]


@dataclass(frozen=True, kw_only=True)
class LogisticConfig(LearnerConfig):
    """Class-balanced logistic regression with an L2 penalty of 1 / ``c_value`` on raw features.

    The fit converges when a step's expected relative decrease in the objective is below
    ``tolerance``.
    """

    c_value: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-7

    def __post_init__(self) -> None:
        self._require(
            c_value=self.c_value > 0,
            max_iterations=self.max_iterations >= 1,
            tolerance=self.tolerance >= 0,
        )

    @classmethod
    def fit_together(
        cls, settings: Sequence[Self], train: TrainingSet, seed: int
    ) -> list[Classifier]:
        fits = [
            NewtonFit(1 / cfg.c_value, cfg.max_iterations + 1, cfg.tolerance)
            for cfg in settings
        ]
        run_newton(train, fits)
        return [
            LinearClassifier(float(f.terms[0]), tuple(f.terms[1:].tolist()))
            for f in fits
        ]


@dataclass(frozen=True, kw_only=True)
class TreeConfig(LearnerConfig):
    """Per-tree constraints shared by the tree-based learners."""

    max_depth: int
    min_leaf_rows: int | None = None

    def __post_init__(self) -> None:
        self._require(
            max_depth=1 <= self.max_depth <= MAX_TREE_DEPTH,
            min_leaf_rows=self.min_leaf_rows is None or self.min_leaf_rows >= 1,
        )


@dataclass(frozen=True, kw_only=True)
class ForestConfig(TreeConfig):
    """A class-balanced random forest.

    ``feature_rule`` sets the number of candidate features per split: either one of
    ``FEATURE_SUBSET_STRATEGIES`` or a fraction. Training uses Spark ML for up to
    ``MAX_SPARK_ML_ROWS`` rows and ``grow_forests`` above that. Both follow the same algorithm, but
    their random sampling and bin edges differ.
    """

    max_depth: int = 8
    min_leaf_rows: int | None = 5
    tree_count: int = 500
    feature_rule: str = "sqrt"

    def __post_init__(self) -> None:
        super().__post_init__()
        digits = self.feature_rule.removeprefix("0.")
        is_fraction = (
            digits != self.feature_rule and digits.isdecimal() and int(digits) > 0
        )
        self._require(
            tree_count=self.tree_count >= 1,
            feature_rule=is_fraction or self.feature_rule in FEATURE_SUBSET_STRATEGIES,
        )

    def shares_rows(self, train: TrainingSet) -> bool:
        return train.size > MAX_SPARK_ML_ROWS

    @classmethod
    def fit_together(
        cls, settings: Sequence[Self], train: TrainingSet, seed: int
    ) -> list[Classifier]:
        if train.size > MAX_SPARK_ML_ROWS:
            forest_params = [
                cfg.recipe(train.balanced_weights, seed) for cfg in settings
            ]
            return [
                LargeForestClassifier(trees)
                for trees in grow_forests(train, forest_params)
            ]
        num_cores = train.rows.sparkSession.sparkContext.defaultParallelism
        estimators = (
            RandomForestClassifier(
                numTrees=config.tree_count,
                maxDepth=config.max_depth,
                minInstancesPerNode=config.min_leaf_rows or 1,
                featureSubsetStrategy=config.feature_rule,
                weightCol="weight",
                cacheNodeIds=train.size * config.tree_count
                <= num_cores * _NODE_IDS_PER_CORE,
                seed=seed,
            )
            for config in settings
        )
        return [
            ForestClassifier(estimator.fit(train.balanced()))
            for estimator in estimators
        ]

    def recipe(self, class_weights: tuple[float, float], seed: int) -> ForestRecipe:
        constraints = (self.max_depth, self.min_leaf_rows or 1)
        return ForestRecipe(
            self.tree_count, *constraints, self.feature_rule, class_weights, seed
        )


@dataclass(frozen=True, kw_only=True)
class BoostConfig(TreeConfig):
    """Gradient-boosted trees with logistic loss. All ``rounds`` run, with no early stopping.

    Each tree subsamples ``row_share`` of the rows and ``feature_share`` of the features.
    ``denial_weight`` is the positive class weight, by default the ratio of accepted to denied rows.

    Each tree keeps its highest-gain splits, up to ``max_leaves`` leaves. A leaf needs a Hessian sum
    of at least ``min_leaf_weight``, and a split must reduce the loss by more than ``min_gain`` / 2.
    The L1 and L2 penalties apply to the leaf values.
    """

    max_depth: int = 5
    rounds: int = 400
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    denial_weight: float | None = None
    max_leaves: int | None = None
    min_leaf_weight: float = 1.0
    min_gain: float = 0.0
    l1_penalty: float = 0.0
    l2_penalty: float = 1.0

    def __post_init__(self) -> None:
        super().__post_init__()
        self._require(
            rounds=self.rounds >= 1,
            learning_rate=0 < self.learning_rate <= 1,
            row_share=0 < self.row_share <= 1,
            feature_share=0 < self.feature_share <= 1,
            denial_weight=self.denial_weight is None or self.denial_weight > 0,
            max_leaves=self.max_leaves is None or self.max_leaves >= 2,
            min_leaf_weight=self.min_leaf_weight >= 0,
            min_gain=self.min_gain >= 0,
            l1_penalty=self.l1_penalty >= 0,
            l2_penalty=self.l2_penalty >= 0,
        )

    def after_oversampling(self) -> Self:
        return replace(self, denial_weight=1.0)

    @classmethod
    def fit_together(
        cls, settings: Sequence[Self], train: TrainingSet, seed: int
    ) -> list[Classifier]:
        ensembles, bin_edges = fit_boosted_trees(
            train, [cfg.recipe(train.class_ratio, seed) for cfg in settings]
        )
        return [BoostedClassifier.of(trees, bin_edges) for trees in ensembles]

    @classmethod
    def score_together(
        cls,
        settings: Sequence[Self],
        train: TrainingSet,
        held_out_df: DataFrame,
        seed: int,
    ) -> list[DataFrame]:
        boost_params = [cfg.recipe(train.class_ratio, seed) for cfg in settings]
        margins_df = predict_held_out_margins(train, boost_params, held_out_df)
        scores_df = margins_df.withColumn("score", 1 / (1 + exp(-col("margin")))).drop(
            "margin"
        )
        return [
            scores_df.filter(col("model") == i).drop("model")
            for i in range(len(boost_params))
        ]

    def recipe(self, class_ratio: float, seed: int) -> BoostParams:
        constraints = TreeConstraints(
            max_depth=self.max_depth,
            max_leaves=self.max_leaves,
            min_rows=self.min_leaf_rows or 1,
            min_curvature=self.min_leaf_weight,
            min_gain=self.min_gain,
            l1_penalty=self.l1_penalty,
            l2_penalty=self.l2_penalty,
        )
        subsample_rates = (self.row_share, self.feature_share)
        pos_weight = self.denial_weight or class_ratio
        return BoostParams(
            self.rounds,
            self.learning_rate,
            *subsample_rates,
            pos_weight,
            constraints,
            seed,
        )
