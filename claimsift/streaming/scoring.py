"""Streaming job that scores each claim version as it arrives."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimsift.functions.risk import meets_threshold, risk_tier
from claimsift.operators.feature_matrix import FeatureModel
from claimsift.operators.review import PROBABILITY_COLUMN
from claimsift.operators.trees import TreeEnsemble, Vote
from claimsift.schema import FEED_SCHEMA
from claimsift.session import run_concurrently
from claimsift.sources.filesystem import HadoopPath
from claimsift.sources.outputs import OutputFolder
from claimsift.streaming.base import StreamJob, deduplicate_by_feed_id


@dataclass(frozen=True)
class ScoringRule:
    """The fitted feature lookups, model and review threshold used to score a stream."""

    features: FeatureModel
    model: TreeEnsemble
    threshold: float | None

    @classmethod
    def kept_in(cls, folder: OutputFolder, prepare_rule: Callable[[], Self]) -> Self:
        """Load the rule saved in ``folder``, or prepare and save one if none exists."""
        spark = folder.spark
        marker = HadoopPath(folder.spark, folder.path("_COMPLETE"))
        if marker.exists():
            features = FeatureModel.load(spark, folder.path("features"))
            nodes = spark.read.parquet(folder.path("trees"))
            metadata = folder.read_document("rule")
            model = TreeEnsemble.load(
                nodes, "model", Vote(metadata["vote"]), features.names
            )
            return cls(features, model, metadata["threshold"])

        rule = prepare_rule()
        rule_metadata = {"vote": rule.model.vote.value, "threshold": rule.threshold}
        write_tasks = [
            lambda: rule.features.save(folder.path("features")),
            lambda: folder.write_table(rule.model.nodes(spark, "model"), "trees"),
            lambda: folder.write_document(rule_metadata, "rule"),
        ]
        run_concurrently(spark, write_tasks)
        marker.touch()
        return rule


class FeedScorer(StreamJob):
    """Appends deduplicated claim versions and their scores, quarantining rows with no claim ID.

    The rule is prepared on the first run and saved alongside the checkpoint, so a score is
    independent of both the other claims in its micro-batch and later changes to the history.
    """

    def __init__(
        self, folder: OutputFolder, prepare_rule: Callable[[], ScoringRule]
    ) -> None:
        super().__init__(folder)
        self.rule = ScoringRule.kept_in(folder.folder("rule"), prepare_rule)
        self.probability = self.rule.model.probability()
        self.versions = self.table("versions", FEED_SCHEMA)
        self.rejected = self.table("without_claim_id", FEED_SCHEMA)
        self.scores = self.table(
            "scores",
            f"feed_id long, claim_id string, {PROBABILITY_COLUMN} double, predicted_denial int,"
            " risk_tier string",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_by_feed_id(stream)

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        # Write the batch and read it back to get adaptive query execution, which stateful streams lack.
        versions = self.versions.write(batch, batch_id)
        has_claim_id = col("claim_id").isNotNull()
        self.rejected.write(versions.filter(~has_claim_id), batch_id)
        features_df = self.rule.features.transform(
            versions.filter(has_claim_id), ["feed_id", "claim_id"]
        )
        probability = col(PROBABILITY_COLUMN)
        scored_df = features_df.select(
            "feed_id", "claim_id", self.probability.alias(PROBABILITY_COLUMN)
        )
        prediction_columns = {
            "predicted_denial": meets_threshold(probability, self.rule.threshold),
            "risk_tier": risk_tier(probability),
        }
        self.scores.write(scored_df.withColumns(prediction_columns), batch_id)

    def read(self) -> DataFrame:
        return self.scores.read_all()
