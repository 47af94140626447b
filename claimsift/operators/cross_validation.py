"""Stratified cross-validation of recall at review capacity. Folds are fitted concurrently."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from statistics import fmean
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from claimsift.functions.numbers import deterministic_uniform
from claimsift.operators.feature_matrix import (
    PRECOMPUTED_FEATURES,
    FeatureModel,
    FeatureSource,
)
from claimsift.operators.learners import LearnerConfig, score_all
from claimsift.operators.metrics import compute_scorecards
from claimsift.operators.ordering import with_rank
from claimsift.operators.training_set import TrainingSet
from claimsift.session import run_concurrently
from claimsift.settings import NUM_FOLDS, SEED, RunSettings
from claimsift.sources.scratch import materialize, force_shuffle_join

_LABEL_COLUMNS = ("claim_id", "is_denied")


def stratified_folds(
    train: DataFrame, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Order each label's distinct claims by a seeded hash and assign them to folds round-robin.

    Duplicates of a claim share a fold, so no claim is scored by a model that was trained on it.
    """
    claims = materialize(train.select(*_LABEL_COLUMNS).distinct())
    sort_keys = [deterministic_uniform(seed, "fold", "claim_id"), col("claim_id")]
    ranked_df = with_rank(claims, sort_keys, "place", by=["is_denied"])
    return ranked_df.select(
        *_LABEL_COLUMNS, ((col("place") - 1) % num_folds).cast("int").alias("fold")
    )


@dataclass(frozen=True)
class Fold:
    """One fold's deduplicated held-out examples, and a training set built from the other folds."""

    number: int
    train: TrainingSet
    held_out: DataFrame

    @classmethod
    def of(
        cls,
        number: int,
        train_df: DataFrame,
        held_out_df: DataFrame,
        features: FeatureSource,
    ) -> Self:
        examples = features.examples(materialize(held_out_df), _LABEL_COLUMNS)
        return cls(number, TrainingSet.of(train_df, features), examples)

    def score(self, candidates: Sequence[LearnerConfig], seed: int) -> DataFrame:
        """Return every candidate's held-out scores, tagged with a zero-based ``candidate`` index."""
        scored_dfs = score_all(candidates, self.train, self.held_out, seed)

        def materialize_scores(index: int) -> DataFrame:
            tags = (lit(index).alias("candidate"), lit(self.number).alias("fold"))
            return materialize(
                scored_dfs[index].select(*_LABEL_COLUMNS, *tags, "score")
            )

        jobs = [partial(materialize_scores, index) for index in range(len(scored_dfs))]
        return reduce(
            DataFrame.union, run_concurrently(self.held_out.sparkSession, jobs)
        )


@dataclass(frozen=True)
class ValidationResult:
    """One candidate's out-of-fold score for every training claim, and its recall per fold."""

    scores: DataFrame
    fold_recalls: tuple[float, ...]

    @property
    def cv_recall(self) -> float:
        return fmean(self.fold_recalls)

    def report(self) -> DataFrame:
        fold_recall = get(lit(list(self.fold_recalls)), "fold")
        return self.scores.withColumns(
            {"fold_recall": fold_recall, "cv_recall": lit(self.cv_recall)}
        )


@dataclass(frozen=True)
class CrossValidation:
    """Folds that are prepared once and reused across candidate configurations."""

    folds: Sequence[Fold]
    settings: RunSettings

    @classmethod
    def of_examples(
        cls,
        examples: DataFrame,
        settings: RunSettings,
        features: FeatureSource = PRECOMPUTED_FEATURES,
    ) -> Self:
        """Split featurized training examples, or training claims with already fitted ``features``.

        Their payer statistics leak every training label, so the recall estimates are optimistic.
        """

        def build_fold(
            number: int, train_df: DataFrame, held_out_df: DataFrame
        ) -> Fold:
            return Fold.of(number, train_df, held_out_df, features)

        return cls(_build_folds(examples, settings, build_fold), settings)

    @classmethod
    def without_leakage(cls, train: DataFrame, settings: RunSettings) -> Self:
        """Split raw training claims, and fit each fold's features on the other folds only."""

        def build_fold(
            number: int, train_df: DataFrame, held_out_df: DataFrame
        ) -> Fold:
            return Fold.of(
                number,
                train_df,
                held_out_df,
                FeatureModel.fit(train_df, settings.roles),
            )

        return cls(
            _build_folds(train.drop("denial_reason"), settings, build_fold), settings
        )

    def validate(self, candidates: Sequence[LearnerConfig]) -> list[ValidationResult]:
        """Fit every candidate on every fold, then rank all their scores in one job."""
        jobs = [
            partial(fold.score, candidates, self.settings.seed) for fold in self.folds
        ]
        fold_scores = run_concurrently(self.folds[0].held_out.sparkSession, jobs)
        scores = reduce(DataFrame.union, fold_scores)
        scorecards = compute_scorecards(
            scores, ["candidate", "fold"], self.settings.capacity
        )
        scorecards = scorecards.take(len(candidates) * len(self.folds))
        recalls = {(row.candidate, row.fold): row.recall_at_k for row in scorecards}
        return [
            ValidationResult(
                scores.filter(col("candidate") == index).drop("candidate"),
                tuple(recalls.get((index, fold.number), 0.0) for fold in self.folds),
            )
            for index in range(len(candidates))
        ]


def _build_folds(
    df: DataFrame,
    settings: RunSettings,
    build_fold: Callable[[int, DataFrame, DataFrame], Fold],
) -> list[Fold]:
    assignments = stratified_folds(df, settings.folds, settings.seed).select(
        "claim_id", "fold"
    )
    assigned_df = materialize(force_shuffle_join(df).join(assignments, "claim_id"))

    def prepare_fold(number: int) -> Fold:
        is_held_out = col("fold") == number
        held_out_df = (
            assigned_df.filter(is_held_out).drop("fold").dropDuplicates(["claim_id"])
        )
        return build_fold(
            number, assigned_df.filter(~is_held_out).drop("fold"), held_out_df
        )

    return run_concurrently(
        df.sparkSession, [partial(prepare_fold, n) for n in range(settings.folds)]
    )
