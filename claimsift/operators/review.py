"""Build the review queue from a batch of claims scored with a ``denial_probability``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from claimsift.functions.numbers import double_lit, number
from claimsift.functions.risk import risk_tier
from claimsift.operators.estimates import THRESHOLD_RANK_ERROR, approx_quantiles
from claimsift.operators.metrics import compute_review_thresholds
from claimsift.operators.ordering import with_rank
from claimsift.settings import REVIEW_CAPACITY, validate_capacity
from claimsift.sources.scratch import materialize, materialize_as_parquet

PROBABILITY_COLUMN = "denial_probability"
SCORED_COLUMNS = (PROBABILITY_COLUMN, "predicted_denial", "risk_tier")
# limit() collects its rows in a single task, so larger requests filter the full ranking instead.
MAX_TOP_K_ROWS = 10_000


def join_logged_scores(
    claims_df: DataFrame, scores_df: DataFrame, model_name: str
) -> DataFrame:
    """Inner-join claims to a model's logged scores, deduplicating repeated log entries."""
    model_scores_df = scores_df.filter(col("model_name") == model_name)
    deduplicated_df = model_scores_df.select(
        "claim_id", col("score").alias(PROBABILITY_COLUMN)
    ).distinct()
    return claims_df.join(deduplicated_df, "claim_id")


def batch_threshold(
    batch_df: DataFrame, capacity: float = REVIEW_CAPACITY
) -> float | None:
    """Return the exact probability threshold that fills the capacity; None for an empty batch."""
    return compute_review_thresholds(
        batch_df, [], capacity, PROBABILITY_COLUMN
    ).first()[0]


def approx_batch_threshold(
    batch_df: DataFrame, capacity: float = REVIEW_CAPACITY
) -> float | None:
    """Approximate ``batch_threshold`` with a probability from the batch, within 0.1% rank error."""
    quantile = 1 - validate_capacity(capacity)
    return batch_df.agg(
        approx_quantiles(PROBABILITY_COLUMN, [quantile], THRESHOLD_RANK_ERROR)[0]
    ).first()[0]


def with_flag_and_tier(batch_df: DataFrame, threshold: float | None) -> DataFrame:
    """Flag the claims at or above a threshold, ties included, and add their risk tier.

    The flag means "review this", not "more likely denied than not"; the tier is independent of it.
    """
    probability = col(PROBABILITY_COLUMN)
    is_flagged = probability >= double_lit(threshold)
    return batch_df.withColumns(
        {
            "predicted_denial": is_flagged.cast("int"),
            "risk_tier": risk_tier(probability),
        }
    )


def flag_to_capacity(
    batch_df: DataFrame, capacity: float = REVIEW_CAPACITY
) -> DataFrame:
    """Flag and tier a batch at its own threshold, materializing it so it is scored only once."""
    materialized_df = materialize_as_parquet(batch_df)
    return with_flag_and_tier(
        materialized_df, batch_threshold(materialized_df, capacity)
    )


def sort_by_risk_desc(batch_df: DataFrame) -> DataFrame:
    return batch_df.orderBy(_queue_order())


def with_queue_rank(batch_df: DataFrame) -> DataFrame:
    """Add each claim's ``queue_rank``, starting at 1 for the highest risk."""
    return with_rank(batch_df, _queue_order(), "queue_rank").drop("queue_rank_total")


def get_queue_head(batch_df: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` claims with ``queue_rank``. Small counts avoid a full sort."""
    candidates_df = _limit_if_small(batch_df, _queue_order(), count)
    return with_queue_rank(candidates_df).filter(col("queue_rank") <= count)


def get_queue_tail(batch_df: DataFrame, count: int) -> DataFrame:
    """Return the last ``count`` claims with ``queue_rank``. Small counts avoid a full sort."""
    candidates_df = _limit_if_small(
        batch_df, [key.desc() for key in _queue_order()], count
    )
    offset_from_end = col("queue_rank_total") - col("queue_rank")
    tail_df = with_rank(candidates_df, _queue_order(), "queue_rank").filter(
        offset_from_end < count
    )
    return tail_df.withColumn("queue_rank", batch_df.count() - offset_from_end).drop(
        "queue_rank_total"
    )


def summarize_workload(flagged_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate claim count, flagged count, expected denials and payment at risk by ``keys``."""
    payment_at_risk = col(PROBABILITY_COLUMN) * number("expected_payment")
    return flagged_df.groupBy(*keys).agg(
        F.count("*").alias("claims"),
        F.sum("predicted_denial").alias("flagged"),
        F.sum(PROBABILITY_COLUMN).alias("expected_denials"),
        zeroifnull(F.sum(payment_at_risk)).alias("payment_at_risk"),
    )


def _queue_order() -> list[Column]:
    return [-col(PROBABILITY_COLUMN), col("claim_id")]


def _limit_if_small(batch_df: DataFrame, order: list[Column], count: int) -> DataFrame:
    return (
        materialize(batch_df.orderBy(order).limit(count))
        if count <= MAX_TOP_K_ROWS
        else batch_df
    )
