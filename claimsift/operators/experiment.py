"""Fit the feature model once on a claim history and reuse it to train and evaluate many models."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from claimsift.operators.cross_validation import CrossValidation
from claimsift.operators.denial_model import DenialModel
from claimsift.operators.families import ModelFamily
from claimsift.operators.feature_matrix import FeatureModel
from claimsift.operators.learners import LearnerConfig, fit_all
from claimsift.operators.selection import BASE, OVERSAMPLED, TUNED
from claimsift.operators.tallies import denial_rate, count_denials
from claimsift.operators.training_set import TrainingSet
from claimsift.operators.tuning import SearchResults
from claimsift.schema import HELD_OUT_SPLITS, TRAIN
from claimsift.session import run_concurrently
from claimsift.settings import DEFAULT_SETTINGS, RunSettings
from claimsift.sources.scratch import materialize, repartition_for_parallelism

_LABEL_COLUMNS = ("claim_id", "split", "is_denied")


@dataclass(frozen=True)
class Experiment:
    """Shared training state. ``train`` holds the train split's raw claims, including duplicates."""

    history: DataFrame
    features: FeatureModel
    train: DataFrame
    settings: RunSettings

    @classmethod
    def prepare(
        cls, history: DataFrame, settings: RunSettings = DEFAULT_SETTINGS
    ) -> Self:
        train_df = history.filter(col("split") == TRAIN)
        feature_model = FeatureModel.fit(train_df, settings.roles)
        return cls(
            history,
            feature_model,
            materialize(repartition_for_parallelism(train_df.drop("denial_reason"))),
            settings,
        )

    @cached_property
    def train_examples(self) -> DataFrame:
        """Training rows with their ``features`` array, which is recomputed on every action."""
        return self.features.examples(self.train, _LABEL_COLUMNS)

    def folds(self) -> CrossValidation:
        return CrossValidation.of_examples(self.train, self.settings, self.features)

    def summary(self) -> DataFrame:
        """Return the row count, denial count, denial rate and feature count of each split."""
        known_splits_df = self.history.filter(
            col("split").isin(TRAIN, *HELD_OUT_SPLITS)
        )
        return count_denials(known_splits_df, "split").withColumns(
            {
                "denial_rate": denial_rate(),
                "feature_count": lit(len(self.features.names)),
            }
        )

    def fit(
        self, configs: Mapping[str, LearnerConfig], examples: DataFrame | None = None
    ) -> list[DenialModel]:
        """Fit one model per named config concurrently, on ``examples`` or the full train split."""
        train_args = (self.train, self.features) if examples is None else (examples,)
        classifiers = fit_all(
            list(configs.values()), TrainingSet.of(*train_args), self.settings.seed
        )
        return [
            DenialModel(name, self.features, clf)
            for name, clf in zip(configs, classifiers, strict=True)
        ]

    def fit_baselines(self, families: Sequence[ModelFamily]) -> list[DenialModel]:
        configs = {f"{family.name}_{BASE}": family.baseline for family in families}
        return self.fit(configs)

    def search(self, families: Sequence[ModelFamily]) -> SearchResults:
        row_count, denial_count = count_denials(self.train).first()
        return SearchResults.run(
            self.folds(),
            families,
            class_ratio=(row_count - denial_count) / denial_count,
        )

    def fit_winners(self, search_results: SearchResults) -> list[DenialModel]:
        """Refit each family's best config, unchanged, on the full train split."""
        configs = {
            f"{name}_{TUNED}": trial.setting
            for name, trial in search_results.winners().items()
        }
        return self.fit(configs)

    def fit_winners_oversampled(
        self, search_results: SearchResults, oversampled_df: DataFrame
    ) -> list[DenialModel]:
        """Refit each family's best config on training data oversampled with synthetic denials."""
        configs = {
            f"{name}_{OVERSAMPLED}": trial.setting.after_oversampling()
            for name, trial in search_results.winners().items()
        }
        return self.fit(configs, oversampled_df)

    def score(self, models: Iterable[DenialModel], *splits: str) -> DataFrame:
        """Return labelled scores, with one row per model and distinct claim in ``splits``."""
        claims = (
            self.history.filter(col("split").isin(*splits))
            .drop("denial_reason")
            .distinct()
        )
        examples = self.features.examples(
            repartition_for_parallelism(materialize(claims)), _LABEL_COLUMNS
        )

        def score_model(model: DenialModel) -> DataFrame:
            scored_df = model.classifier.score(examples)
            return materialize(
                scored_df.select(lit(model.name).alias("model_name"), "*")
            )

        jobs = [partial(score_model, model) for model in models]
        return reduce(DataFrame.union, run_concurrently(self.features.spark, jobs))
