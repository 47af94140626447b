"""Incremental totals over each claim's latest row. An update retracts the previous contribution."""

from abc import abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, try_divide, zeroifnull

from claimsift.functions.numbers import number
from claimsift.operators.merging import (
    DECISION_ORDER,
    FEED_ORDER,
    is_newer,
    get_latest_per_claim,
)
from claimsift.operators.payers import PROFILE_MEANS
from claimsift.sources.outputs import OutputFolder
from claimsift.sources.scratch import materialize
from claimsift.streaming.base import ClaimChangelog, StreamJob

# Sum as decimals, since retracting a double would leave an order-dependent rounding error.
_EXACT_SUM_TYPE = "decimal(38, 12)"


class IncrementalTotals(StreamJob):
    """Maintains each claim's latest contribution and the sums of ``amounts`` grouped by ``keys``.

    Each micro-batch applies deltas for the claims it updates instead of recomputing the sums.
    Both ``keys`` and ``amounts`` map column names to their types.
    """

    def __init__(
        self,
        folder: OutputFolder,
        order: Sequence[str],
        keys: Mapping[str, str],
        amounts: Mapping[str, str],
    ) -> None:
        super().__init__(folder)
        self.order = order
        self.keys = keys
        self.amounts = amounts
        totals_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in {**keys, **amounts}.items()
        )
        timestamp_col, sequence_col = order
        claims_ddl = f"claim_id string, {timestamp_col} timestamp, {sequence_col} long, {totals_ddl}"
        self.claims = ClaimChangelog(self.table("claims", claims_ddl), order)
        self.totals = self.table("totals", totals_ddl)

    @abstractmethod
    def contributions(self, latest_df: DataFrame) -> DataFrame:
        """Add the key and amount columns to each claim's latest row in a micro-batch."""

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        columns = self.claims.table.schema.names
        latest_df = self.contributions(get_latest_per_claim(batch_df, self.order))
        incoming_df = materialize(latest_df.select(columns))
        existing_df = self.claims.look_up(incoming_df, before=batch_id)

        def to_struct(df: DataFrame, alias: str) -> DataFrame:
            return df.select("claim_id", struct(columns).alias(alias))

        joined_df = to_struct(incoming_df, "new").join(
            to_struct(existing_df, "old"), "claim_id", "left"
        )
        updates_df = materialize(joined_df.filter(is_newer("new", "old", self.order)))
        added_df = updates_df.select("new.*")
        retracted_df = updates_df.dropna(subset="old").select("old.*")
        totals_df = (
            self.totals.read_latest(before=batch_id)
            .union(added_df.select(*self.keys, *self.amounts))
            .union(
                retracted_df.select(*self.keys, *(-col(name) for name in self.amounts))
            )
            .groupBy(*self.keys)
            .agg(*(F.sum(name).alias(name) for name in self.amounts))
        )
        self.claims.upsert(added_df, batch_id)
        self.totals.write(totals_df, batch_id)


class StreamingPayerProfile(IncrementalTotals):
    """Maintains claim volume and means per payer, using each claim's latest version in the feed.

    An update may move a claim to a different payer.
    """

    def __init__(self, folder: OutputFolder) -> None:
        amounts = {"payer_claim_vol": "long"}
        for column in PROFILE_MEANS.values():
            amounts |= {f"{column}_sum": _EXACT_SUM_TYPE, f"{column}_count": "long"}
        super().__init__(folder, FEED_ORDER, {"payer_id": "string"}, amounts)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        columns = ("claim_id", "payer_id", *FEED_ORDER, *PROFILE_MEANS.values())
        return stream_df.dropna(subset="claim_id").select(*columns)

    def contributions(self, latest_df: DataFrame) -> DataFrame:
        amounts = {"payer_claim_vol": lit(1)}
        for column in PROFILE_MEANS.values():
            value = number(column)
            amounts |= {
                f"{column}_sum": zeroifnull(value),
                f"{column}_count": value.isNotNull(),
            }
        return latest_df.withColumns(
            {c: amounts[c].cast(dtype) for c, dtype in self.amounts.items()}
        )

    def read(self) -> DataFrame:
        def mean(column: str) -> Column:
            return try_divide(col(f"{column}_sum").cast("double"), f"{column}_count")

        mean_exprs = (
            mean(column).alias(name) for name, column in PROFILE_MEANS.items()
        )
        payers_df = self.totals.read_latest().filter(
            "payer_id IS NOT NULL AND payer_claim_vol > 0"
        )
        return payers_df.select("payer_id", "payer_claim_vol", *mean_exprs)


class RealizedCapture(IncrementalTotals):
    """Tracks actual denials by a review queue's risk tier and prediction as decisions arrive.

    The queue is persisted on the first run and never updated, so restarts evaluate the same queue.
    """

    def __init__(self, folder: OutputFolder, queue_df: DataFrame) -> None:
        keys = {"risk_tier": "string", "predicted_denial": "int"}
        super().__init__(
            folder, DECISION_ORDER, keys, {"decided": "long", "denials": "long"}
        )
        queue_table = self.table(
            "queue", "claim_id string, risk_tier string, predicted_denial int"
        )
        self.queue = (
            queue_table.read_latest()
            if queue_table.exists()
            else queue_table.write(queue_df)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.dropna(subset="is_denied").select(
            "claim_id", "is_denied", *DECISION_ORDER
        )

    def contributions(self, latest_df: DataFrame) -> DataFrame:
        amounts = {
            "decided": lit(1).cast("long"),
            "denials": col("is_denied").cast("long"),
        }
        return latest_df.join(self.queue, "claim_id").withColumns(amounts)

    def read(self) -> DataFrame:
        keys = list(self.keys)
        totals_df = self.totals.read_latest()
        claim_counts_df = self.queue.groupBy(keys).agg(count("*").alias("claims"))
        total_denials = totals_df.agg(F.sum("denials")).scalar()
        return (
            claim_counts_df.join(totals_df, keys, "left")
            .fillna(0, list(self.amounts))
            .withColumn("denial_rate", try_divide("denials", "decided"))
            .withColumn("denial_share", try_divide("denials", total_denials))
        )
