"""Seeded random hyperparameter search that maximizes cross-validated recall at capacity."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from claimsift.operators.cross_validation import CrossValidation
from claimsift.operators.families import ModelFamily
from claimsift.operators.learners import LearnerConfig

_TRIAL_SCHEMA = (
    "family string, trial int, settings string, fold_recalls array<double>, cv_recall double,"
    " is_best int, c_value double, tree_count int, rounds int, max_depth int, min_leaf_rows int,"
    " feature_rule string, learning_rate double, row_share double, feature_share double,"
    " denial_weight double"
)


@dataclass(frozen=True)
class Trial:
    family: str
    number: int
    setting: LearnerConfig
    fold_recalls: tuple[float, ...]
    cv_recall: float


@dataclass(frozen=True)
class SearchResults:
    """The completed trials of one or more model families, all evaluated on the same folds."""

    trials: tuple[Trial, ...]

    @classmethod
    def run(
        cls, cv: CrossValidation, families: Sequence[ModelFamily], class_ratio: float
    ) -> Self:
        """Run the search, sampling all configs first so bad ones fail fast and fits can overlap."""
        # The boosting families are listed last and take longest to fit, so start them first.
        candidates = [
            (
                family.name,
                trial_number,
                family.draw(cv.settings.seed, trial_number, class_ratio),
            )
            for family in reversed(families)
            for trial_number in range(1, cv.settings.trials + 1)
        ]
        results = cv.validate([config for _, _, config in candidates])
        pairs = zip(candidates, results, strict=True)
        return cls(
            tuple(
                Trial(*candidate, r.fold_recalls, r.cv_recall) for candidate, r in pairs
            )
        )

    def winners(self) -> dict[str, Trial]:
        """Return each family's best trial, breaking ties in favour of the earliest."""
        sorted_trials = sorted(
            self.trials, key=lambda trial: (trial.cv_recall, -trial.number)
        )
        return {trial.family: trial for trial in sorted_trials}

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per trial with its full config as JSON, recalls and main hyperparameters."""
        best_trials = self.winners()
        rows = [
            {
                **asdict(trial.setting),
                "family": trial.family,
                "trial": trial.number,
                "settings": trial.setting.to_json(),
                "fold_recalls": list(trial.fold_recalls),
                "cv_recall": trial.cv_recall,
                "is_best": int(trial is best_trials[trial.family]),
            }
            for trial in self.trials
        ]
        return spark.createDataFrame(rows, _TRIAL_SCHEMA)
