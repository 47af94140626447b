"""Model selection based on labelled scores for the validation and test splits.

Models are named ``<family>_<variant>``. Ties go to the family, variant or candidate listed first.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    concat_ws,
    count,
    desc,
    lit,
    max_by,
    row_number,
    struct,
    substring_index,
)

from claimsift.functions.numbers import flag
from claimsift.functions.risk import meets_threshold
from claimsift.operators import metrics
from claimsift.schema import TEST, VALIDATION
from claimsift.settings import REVIEW_CAPACITY
from claimsift.sources.scratch import as_lookup, materialize

FAMILY_NAMES = ("linear", "forest", "leafboost", "depthboost")
BASE, TUNED, OVERSAMPLED = VARIANTS = ("base", "tuned", "smote")
DEFAULT_CANDIDATE_MODELS = (
    "forest_tuned",
    "leafboost_tuned",
    "depthboost_tuned",
    "forest_smote",
    "leafboost_smote",
    "depthboost_smote",
)


@dataclass(frozen=True)
class ModelSelectionResult:
    """The result of comparing models by denial capture rate at their validation thresholds.

    ``standings`` has one row per model. ``flagged`` holds the champion's scores on the evaluation
    split with ``predicted_denial``. If no model could be evaluated, both are empty and ``champion``
    is None.
    """

    standings: DataFrame
    champion: str | None
    threshold: float | None
    flagged: DataFrame


def build_leaderboard(
    scored_df: DataFrame, capacity: float = REVIEW_CAPACITY
) -> DataFrame:
    """Rank models by recall at review capacity on the validation split."""
    scorecards_df = metrics.compute_scorecards(
        _filter_split(scored_df, VALIDATION), ["split", "model_name"], capacity
    )
    # The window runs over one row per model.
    rank_window = Window.partitionBy("split").orderBy(desc("recall_at_k"), "model_name")
    rank = row_number().over(rank_window).alias("model_rank")
    return scorecards_df.select("model_name", "claims", "recall_at_k", "roc_auc", rank)


def select_best_variants(leaderboard_df: DataFrame) -> DataFrame:
    """Select each family's highest-recall variant. Unrecognized model names are ignored."""
    known_models = [
        f"{family}_{variant}" for family in FAMILY_NAMES for variant in VARIANTS
    ]
    family, variant = (substring_index("model_name", "_", index) for index in (1, -1))
    sort_key = struct("recall_at_k", -_position_in(VARIANTS, variant))
    return (
        leaderboard_df.filter(col("model_name").isin(known_models))
        .groupBy(family.alias("family"))
        .agg(
            max_by(variant, sort_key).alias("variant"),
            F.max("recall_at_k").alias("recall_at_k"),
        )
    )


def flag_at_validation_threshold(
    scored_df: DataFrame, capacity: float = REVIEW_CAPACITY, split: str = TEST
) -> DataFrame:
    """Add each model's validation ``threshold`` and ``predicted_denial`` to one split's scores."""
    thresholds_df = metrics.compute_review_thresholds(
        _filter_split(scored_df, VALIDATION), ["model_name"], capacity
    )
    joined_df = _filter_split(scored_df, split).join(
        as_lookup(thresholds_df), "model_name"
    )
    return joined_df.withColumn(
        "predicted_denial", meets_threshold(col("score"), col("threshold"))
    )


def select_champion_model(
    scored_df: DataFrame,
    pool: Sequence[str] = DEFAULT_CANDIDATE_MODELS,
    capacity: float = REVIEW_CAPACITY,
    eval_split: str = TEST,
) -> ModelSelectionResult:
    """Select the model in ``pool`` with the highest denial capture rate on ``eval_split``.

    Selecting on the test split makes the champion's test metrics slightly optimistic; select on
    validation to keep them unbiased.
    """
    candidates_df = scored_df.filter(col("model_name").isin(list(pool)))
    flagged_df = flag_at_validation_threshold(candidates_df, capacity, eval_split)
    capture_rates_df = materialize(
        flagged_df.filter(col("is_denied") == 1)
        .groupBy("model_name", "threshold")
        .agg(
            count("*").alias("denials"),
            F.sum("predicted_denial").alias("captured"),
            F.sum(1 - col("predicted_denial")).alias("missed"),
            avg("predicted_denial").alias("capture_rate"),
        )
    )
    best = capture_rates_df.orderBy(
        desc("capture_rate"), _position_in(pool, col("model_name"))
    ).first()
    champion, threshold = (best.model_name, best.threshold) if best else (None, None)
    is_champion = col("model_name") == lit(champion)
    standings_df = capture_rates_df.withColumn("is_champion", flag(is_champion))
    return ModelSelectionResult(
        standings_df, champion, threshold, flagged_df.filter(is_champion)
    )


def compare_family_finalists(
    scored_df: DataFrame, capacity: float = REVIEW_CAPACITY
) -> DataFrame:
    """Select each family's best variant on validation, then compare them on the test split."""
    model_name = concat_ws("_", "family", "variant").alias("model_name")
    finalists_df = materialize(
        select_best_variants(build_leaderboard(scored_df, capacity)).select(
            "*", model_name
        )
    )
    sorted_df = finalists_df.orderBy(_position_in(FAMILY_NAMES, col("family")))
    pool = [row.model_name for row in sorted_df.take(len(FAMILY_NAMES))]
    return finalists_df.join(
        select_champion_model(scored_df, pool, capacity).standings, "model_name"
    ).select(
        "family",
        "model_name",
        col("recall_at_k").alias("validation_recall"),
        "threshold",
        "capture_rate",
        "is_champion",
    )


def _filter_split(scored_df: DataFrame, split: str) -> DataFrame:
    return scored_df.filter(col("split") == split)


def _position_in(names: Sequence[str], name: Column) -> Column:
    return array_position(lit(list(names)).cast("array<string>"), name)
