"""Run configuration: review capacity, random seed, hyperparameter search and column roles."""

from dataclasses import dataclass

from claimsift.schema import CATEGORY_COLUMNS

REVIEW_CAPACITY = 0.25
SEED = 42
NUM_FOLDS = 3


@dataclass(frozen=True)
class ColumnRoles:
    """Defines how input columns map to features.

    ``categorical`` columns are replaced by a category code and a smoothed denial rate,
    ``excluded`` columns are dropped, and all others are treated as numeric. The claim ID, split,
    label and denial reason are never used as features, regardless of these settings.
    """

    categorical: tuple[str, ...] = CATEGORY_COLUMNS
    excluded: tuple[str, ...] = ("service_month",)


@dataclass(frozen=True)
class RunSettings:
    """Settings shared by training, tuning and triage.

    ``capacity`` is the fraction of claims that the review team can check. For each model family,
    ``trials`` hyperparameter sets are evaluated by cross-validation over ``folds`` folds.
    """

    capacity: float = REVIEW_CAPACITY
    seed: int = SEED
    folds: int = NUM_FOLDS
    trials: int = 4
    roles: ColumnRoles = ColumnRoles()

    def __post_init__(self) -> None:
        validate_capacity(self.capacity)
        if self.folds < 2:
            raise ValueError(
                f"cross-validation needs at least 2 folds, got {self.folds}"
            )
        if self.trials < 1:
            raise ValueError(f"a search needs at least 1 trial, got {self.trials}")


def validate_capacity(capacity: float) -> float:
    """Return ``capacity`` if it is a fraction in (0, 1], otherwise raise ``ValueError``."""
    if not 0 < capacity <= 1:
        raise ValueError(f"capacity must be above 0 and at most 1, got {capacity}")
    return capacity


DEFAULT_ROLES = ColumnRoles()
DEFAULT_SETTINGS = RunSettings()
