"""Upsert corrections into a batch of claims, and payer decisions into the claim history.

Each row of a merged table stores the timestamp and sequence number of the last change applied to it.
Merges are therefore idempotent: replayed changes and older, late-arriving ones have no effect.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import any_value, coalesce, col, lit, max_by, struct, when

from claimsift.schema import CLAIM_COLUMNS, TRAIN

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"

# Changes are ordered by timestamp (nulls first), with the sequence number as a tiebreaker.
FEED_ORDER = ("changed_at", "feed_id")
DECISION_ORDER = ("decided_at", "decision_id")
DECISION_COLUMNS = ("is_denied", "denial_reason")


def deduplicate_claims(df: DataFrame) -> DataFrame:
    """Keep one of each claim's identical rows. Cheaper than ``dropDuplicates`` on wide rows."""
    payload = struct(*(name for name in df.columns if name != "claim_id"))
    deduped_df = df.groupBy("claim_id").agg(any_value(payload).alias("copy"))
    return deduped_df.select("claim_id", "copy.*")


def get_latest_per_claim(changes_df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Return each claim's latest row. With partial aggregation, a task emits one row per claim."""
    value_cols = [name for name in changes_df.columns if name != "claim_id"]
    latest_row = max_by(struct(*value_cols), struct(*order_cols)).alias("newest")
    return changes_df.groupBy("claim_id").agg(latest_row).select("claim_id", "newest.*")


def init_merge_target(claims: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Initialize a merge target from deduplicated claims, with no changes applied yet."""
    timestamp_col, sequence_col = order_cols
    return claims.withColumns(
        {
            timestamp_col: lit(None).cast("timestamp"),
            sequence_col: lit(None).cast("long"),
            "merge_action": lit(KEPT),
        }
    )


def rebase(
    stored_df: DataFrame,
    base_df: DataFrame,
    update_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Reapply the changes in a stored merged table to ``base_df``, a newly initialized merge target.

    Each change updates ``update_cols``. Stored claims missing from ``base_df`` are kept unchanged.
    """
    changes_df = stored_df.dropna(subset=order_cols[-1]).select(
        *dict.fromkeys(["claim_id", *update_cols, *order_cols])
    )
    unmatched_df = stored_df.join(base_df, "claim_id", "left_anti")
    return _apply_newer_changes(base_df, changes_df, order_cols, "left").unionByName(
        unmatched_df
    )


def merge_corrections(target_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Upsert the latest full version of each claim in the change feed into the target."""
    changes_df = feed_df.dropna(subset="claim_id").select(*CLAIM_COLUMNS, *FEED_ORDER)
    return _apply_newer_changes(
        target_df, get_latest_per_claim(changes_df, FEED_ORDER), FEED_ORDER, "full"
    )


def merge_decisions(
    target_df: DataFrame, current_df: DataFrame, decisions_df: DataFrame
) -> DataFrame:
    """Relabel history claims with their latest decision, and add decided current claims to train."""
    decided_df = decisions_df.dropna(subset="is_denied")
    outcomes_df = decided_df.select("claim_id", *DECISION_COLUMNS, *DECISION_ORDER)
    latest_df = get_latest_per_claim(outcomes_df, DECISION_ORDER)
    newly_decided_df = current_df.join(latest_df, "claim_id").join(
        target_df, "claim_id", "left_anti"
    )
    inserts_df = newly_decided_df.withColumns(
        {"split": lit(TRAIN), "merge_action": lit(INSERTED)}
    )
    relabelled_df = _apply_newer_changes(target_df, latest_df, DECISION_ORDER, "left")
    common_cols = [name for name in target_df.columns if name in inserts_df.columns]
    return relabelled_df.unionByName(
        inserts_df.select(common_cols), allowMissingColumns=True
    )


def init_history_target(history: DataFrame) -> DataFrame:
    """Initialize a merge target from the history, deduplicated to one row per claim."""
    return init_merge_target(deduplicate_claims(history), DECISION_ORDER)


def find_unmatched_decisions(
    decisions_df: DataFrame, *claim_tables: DataFrame
) -> DataFrame:
    """Return the distinct decisions whose ``claim_id`` is not in any of ``claim_tables``."""
    unmatched_df = decisions_df.distinct()
    for claims in claim_tables:
        unmatched_df = unmatched_df.join(claims, "claim_id", "left_anti")
    return unmatched_df


def is_newer(source_alias: str, target_alias: str, order_cols: Sequence[str]) -> Column:
    """Check that the ``source_alias`` row exists and is newer than the ``target_alias`` row, if any."""
    source_version, target_version = (
        struct(*(f"{alias}.{name}" for name in order_cols))
        for alias in (source_alias, target_alias)
    )
    return source_version > target_version


def _apply_newer_changes(
    target_df: DataFrame, changes_df: DataFrame, order_cols: Sequence[str], how: str
) -> DataFrame:
    should_apply = is_newer("change", "old", order_cols)
    previous_action = col("old.merge_action")

    def merge_column(name: str) -> Column:
        if name == "claim_id":
            return col(name)
        if name == "merge_action":
            updated_action = when(should_apply & (previous_action == KEPT), UPDATED)
            return coalesce(updated_action, previous_action, lit(INSERTED))
        if name in changes_df.columns:
            return when(should_apply, col(f"change.{name}")).otherwise(
                col(f"old.{name}")
            )
        return col(f"old.{name}")

    joined_df = target_df.alias("old").join(changes_df.alias("change"), "claim_id", how)
    return joined_df.select(
        [merge_column(name).alias(name) for name in target_df.columns]
    )
