"""Streaming jobs that process all available input and return the resulting table.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from claimsift.operators import review
from claimsift.operators.review import PROBABILITY_COLUMN
from claimsift.plans.queue import logged_batch
from claimsift.plans.stored_models import SCORING_MODEL, StoredModels, distinct_claims
from claimsift.schema import DECISION_SCHEMA, FEED_SCHEMA, LABELLED_SCHEMA, VALIDATION
from claimsift.settings import REVIEW_CAPACITY
from claimsift.sources.outputs import OutputFolder
from claimsift.sources.tables import TableCatalog
from claimsift.streaming.base import read_table_stream
from claimsift.streaming.counts import DailyGapCounts, StreamingTargetEncoding
from claimsift.streaming.revised_totals import StreamingPayerProfile, RealizedCapture
from claimsift.streaming.scoring import FeedScorer, ScoringRule
from claimsift.streaming.worklist import Worklist


def stream_score_claims(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    capacity: float = REVIEW_CAPACITY,
) -> DataFrame:
    """Score every claim version in the feed and flag at the stored model's validation threshold."""

    def build_scoring_rule() -> ScoringRule:
        tables = TableCatalog(spark, data_dir)
        models = StoredModels.open(tables, SCORING_MODEL)
        validation_scores = models.score(
            distinct_claims(tables, VALIDATION), batch_profile=False
        )
        threshold = review.batch_threshold(validation_scores, capacity)
        return ScoringRule(models.features, models.trees[SCORING_MODEL], threshold)

    scorer = FeedScorer(
        OutputFolder(spark, output_dir).folder("feed_scores"), build_scoring_rule
    )
    return scorer.catch_up(_read_feed_stream(spark, data_dir))


def stream_worklist_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into a worklist of claims with unresolved administrative issues."""
    worklist = Worklist(OutputFolder(spark, output_dir).folder("worklist"))
    return worklist.catch_up(_read_feed_stream(spark, data_dir))


def stream_payer_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute payer profiles from the latest version of each claim in the feed."""
    profile = StreamingPayerProfile(
        OutputFolder(spark, output_dir).folder("payer_profile")
    )
    return profile.catch_up(_read_feed_stream(spark, data_dir))


def stream_daily_gap_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count compliance gaps in the feed by day and payer type."""
    counts = DailyGapCounts(OutputFolder(spark, output_dir).folder("daily_gap_counts"))
    return counts.catch_up(_read_feed_stream(spark, data_dir))


def stream_target_encoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the smoothed target encoding as labelled claims arrive."""
    path = TableCatalog(spark, data_dir).path("claims_history")
    encodings = StreamingTargetEncoding(
        OutputFolder(spark, output_dir).folder("live_target_encoding")
    )
    return encodings.catch_up(read_table_stream(spark, path, LABELLED_SCHEMA))


def stream_realized_capture(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    capacity: float = REVIEW_CAPACITY,
) -> DataFrame:
    """Count actual denials captured by the review queue as decisions and appeals arrive."""
    tables = TableCatalog(spark, data_dir)
    batch = logged_batch(tables).select("claim_id", PROBABILITY_COLUMN)
    folder = OutputFolder(spark, output_dir).folder("realized_capture")
    report = RealizedCapture(folder, review.flag_to_capacity(batch, capacity))
    decisions = read_table_stream(
        spark, tables.path("claim_decisions"), DECISION_SCHEMA
    )
    return report.catch_up(decisions)


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(
        spark, TableCatalog(spark, data_dir).path("claim_feed"), FEED_SCHEMA
    )
