"""Streaming worklist of claims whose latest version still has an administrative problem."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from claimsift.functions.risk import driver_count, top_risk_factors
from claimsift.operators.merging import FEED_ORDER
from claimsift.sources.outputs import OutputFolder
from claimsift.streaming.base import ClaimChangelog, StreamJob, deduplicate_by_feed_id


class Worklist(StreamJob):
    """Upserts claims as new versions arrive and filters out resolved claims on read.

    The streaming state retains the latest version of every claim, including resolved ones, so a
    late-arriving older version cannot put a claim back on the worklist.
    """

    output_mode = "update"

    def __init__(self, folder: OutputFolder) -> None:
        super().__init__(folder)
        schema = (
            "claim_id string, feed_id long, changed_at timestamp, payer_id string, versions long,"
            " driver_count int, top_risk_factors string"
        )
        self.claims = ClaimChangelog(self.table("claims", schema), order=["versions"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        version = struct(
            *FEED_ORDER,
            "payer_id",
            driver_count().alias("driver_count"),
            top_risk_factors().alias("top_risk_factors"),
        )
        valid_df = stream.dropna(subset="claim_id")
        return (
            deduplicate_by_feed_id(
                valid_df.select("feed_id", "claim_id", version.alias("version"))
            )
            .groupBy("claim_id")
            .agg(F.max("version").alias("latest"), count("*").alias("versions"))
            .select("claim_id", "versions", "latest.*")
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        self.claims.upsert(batch, batch_id)

    def read(self) -> DataFrame:
        return self.claims.read().filter(col("driver_count") > 0)
