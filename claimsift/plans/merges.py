"""Jobs that upsert corrections and decisions into stored copies of the batch and the history.

Each run writes a new table version, so an interrupted run leaves the previous version readable.
A run starts from the current base table and reapplies all changes merged by earlier runs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimsift.operators import merging
from claimsift.schema import CLAIM_COLUMNS
from claimsift.session import run_concurrently
from claimsift.sources.outputs import OutputFolder
from claimsift.sources.tables import TableCatalog
from claimsift.sources.versions import VersionedTable


def merge_claim_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the current batch, quarantining versions with a null ``claim_id``."""
    tables = TableCatalog(spark, data_dir)
    outputs = OutputFolder(spark, output_dir)
    feed = tables.feed()
    base_df = merging.init_merge_target(tables.current(), merging.FEED_ORDER)
    stored_table = VersionedTable(spark, outputs.path("current_claims"), base_df.schema)
    target_df = _resume_from_stored(
        stored_table, base_df, CLAIM_COLUMNS, merging.FEED_ORDER
    )
    missing_id_df = feed.filter(col("claim_id").isNull()).dropDuplicates(["feed_id"])
    merged_df, _ = run_concurrently(
        spark,
        [
            lambda: stored_table.write(merging.merge_corrections(target_df, feed)),
            lambda: outputs.write_table(missing_id_df, "versions_without_claim_id"),
        ],
    )
    return merged_df.drop("changed_at")


def merge_decisions_into_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert appeals and newly decided claims into history, quarantining unmatched decisions."""
    tables = TableCatalog(spark, data_dir)
    outputs = OutputFolder(spark, output_dir)
    current = tables.current()
    decisions = tables.decisions()
    base_df = merging.init_history_target(tables.history())
    stored_table = VersionedTable(spark, outputs.path("claims_history"), base_df.schema)
    target_df = _resume_from_stored(
        stored_table, base_df, merging.DECISION_COLUMNS, merging.DECISION_ORDER
    )
    unmatched_df = merging.find_unmatched_decisions(decisions, current, target_df)
    merged_df, _ = run_concurrently(
        spark,
        [
            lambda: stored_table.write(
                merging.merge_decisions(target_df, current, decisions)
            ),
            lambda: outputs.write_table(unmatched_df, "decisions_on_unknown_claims"),
        ],
    )
    return merged_df.drop(*merging.DECISION_ORDER)


def _resume_from_stored(
    stored_table: VersionedTable,
    base_df: DataFrame,
    update_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    return (
        merging.rebase(stored_table.read_latest(), base_df, update_cols, order_cols)
        if stored_table.exists()
        else base_df
    )
