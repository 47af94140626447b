"""Cumulative streaming counts: daily gap counts and category counts for target encoding."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    unix_micros,
    unix_seconds,
)

from claimsift.functions import gaps
from claimsift.operators import encoding
from claimsift.schema import CATEGORY_COLUMNS, TRAIN
from claimsift.sources.outputs import OutputFolder
from claimsift.streaming.base import StreamJob, deduplicate_by_feed_id

LATE_THRESHOLD_HOURS = 24
GAP_CONDITIONS = {
    "auth_gaps": gaps.lacks_authorization,
    "ref_gaps": gaps.lacks_referral,
    "elig_gaps": gaps.eligibility_unverified,
    "network_gaps": gaps.out_of_network,
    "documentation_gaps": gaps.lacks_documentation,
}

_MICROS_PER_HOUR = 3600 * 10**6
_SECONDS_PER_DAY = 24 * 3600


class DailyGapCounts(StreamJob):
    """Counts claim versions and gaps per payer type and UTC day, by event time, not arrival."""

    output_mode = "complete"

    def __init__(self, folder: OutputFolder) -> None:
        super().__init__(folder)
        counts_ddl = ", ".join(
            f"{name} long" for name in ("versions", *GAP_CONDITIONS, "late_versions")
        )
        self.counts = self.table(
            "counts", f"change_day date, payer_type string, {counts_ddl}"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Use epoch arithmetic so that results do not depend on the session time zone.
        epoch_day = floor(unix_seconds("changed_at") / _SECONDS_PER_DAY).cast("int")
        delay_micros = unix_micros("received_at") - unix_micros("changed_at")
        flags = {name: condition() for name, condition in GAP_CONDITIONS.items()}
        flags["late_versions"] = delay_micros > LATE_THRESHOLD_HOURS * _MICROS_PER_HOUR
        flagged_df = stream_df.dropna(subset=["claim_id", "changed_at"]).select(
            "feed_id",
            date_from_unix_date(epoch_day).alias("change_day"),
            "payer_type",
            *(flag.alias(name) for name, flag in flags.items()),
        )
        grouped = deduplicate_by_feed_id(flagged_df).groupBy("change_day", "payer_type")
        return grouped.agg(
            count("*").alias("versions"), *(count_if(c).alias(c) for c in flags)
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.counts.read_latest()


class StreamingTargetEncoding(StreamJob):
    """Maintains the target encoding of all training rows so far, using counts in streaming state.

    Each new label changes the global rate and therefore every category's encoding, so the table is
    rewritten in full.
    """

    output_mode = "complete"

    def __init__(self, folder: OutputFolder) -> None:
        super().__init__(folder)
        counts_ddl = "column_name string, category string, row_count long, denials long"
        self.tallies = self.table("tallies", counts_ddl)
        self.encodings = self.table(
            "encodings", f"{counts_ddl}, global_rate double, target_rate double"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return encoding.count_by_category(
            stream_df.filter(col("split") == TRAIN), CATEGORY_COLUMNS
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = self.tallies.write(batch_df, batch_id)
        self.encodings.write(encoding.target_encoding(counts_df), batch_id)

    def read(self) -> DataFrame:
        return self.encodings.read_latest()
