"""Shared streaming components: file source, deduplication, base job and per-claim changelog."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from claimsift.operators.merging import get_latest_per_claim
from claimsift.sources.outputs import OutputFolder
from claimsift.sources.scratch import broadcast_if_small
from claimsift.sources.versions import VersionedTable

MAX_BYTES_PER_BATCH = 1024**3
BATCHES_PER_SNAPSHOT = 32


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a Parquet file or landing directory in micro-batches of bounded size."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    glob_pattern = f"{parent}{separator}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(glob_pattern)
    )


def drop_local_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on a numeric key within the current and previous Arrow batch, without a shuffle.

    A hot key appears in every batch of a partition, so each task emits only one row for it.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_keys = np.zeros(0, np.int64)
        for batch in batches:
            keys, first_indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices[~np.isin(keys, previous_keys)])
            previous_keys = keys

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_by_feed_id(stream_df: DataFrame) -> DataFrame:
    """Deduplicate on ``feed_id``.

    Duplicates are first dropped locally to avoid skew, since ``dropDuplicates`` alone would
    shuffle all rows with the same ID to a single task.
    """
    return drop_local_duplicates(stream_df, "feed_id").dropDuplicates(["feed_id"])


class StreamJob(ABC):
    """Base class for streaming jobs that keep a table and a checkpoint in their own folder.

    Each micro-batch writes versions under its batch ID and reads only earlier ones, so replays
    after a restart are idempotent: no rows are lost or duplicated. There is no watermark, so late
    data is never dropped.
    """

    output_mode = "append"

    def __init__(self, folder: OutputFolder) -> None:
        self.folder = folder

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which may be stateful."""

    @abstractmethod
    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return the configured stream writer. The caller sets a trigger and starts it."""
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.folder.path("checkpoint"))
            .foreachBatch(self.commit)
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the table."""
        self.writer(stream_df).trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def table(self, name: str, schema_or_ddl: str | StructType) -> VersionedTable:
        schema = (
            StructType.fromDDL(schema_or_ddl)
            if isinstance(schema_or_ddl, str)
            else schema_or_ddl
        )
        return VersionedTable(self.folder.spark, self.folder.path(name), schema)


@dataclass(frozen=True)
class ClaimChangelog:
    """Tracks the latest row for each claim, as determined by the ``order`` columns.

    Each micro-batch writes only the claims it changed. A full snapshot is written every
    ``BATCHES_PER_SNAPSHOT`` batches, which bounds the number of versions that a read must scan.
    """

    table: VersionedTable
    order: Sequence[str]

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and batch_id % BATCHES_PER_SNAPSHOT == 0:
            existing_df = self.table.read(self._since_snapshot(batch_id))
            updates_df = get_latest_per_claim(
                updates_df.unionByName(existing_df), self.order
            )
        self.table.write(updates_df, batch_id)

    def read(self) -> DataFrame:
        return get_latest_per_claim(self.table.read(self._since_snapshot()), self.order)

    def look_up(self, claims_df: DataFrame, before: int) -> DataFrame:
        """Return the latest row for each of the given claims prior to micro-batch ``before``.

        A semi join filters out other claims first, to avoid shuffling them.
        """
        versions = self._since_snapshot(before)
        df = self.table.read(versions)
        if versions:
            df = df.join(
                broadcast_if_small(claims_df.select("claim_id")),
                "claim_id",
                "left_semi",
            )
        return get_latest_per_claim(df, self.order)

    def _since_snapshot(self, before: int | None = None) -> list[int]:
        versions = []
        for version in self.table.versions(before):
            versions.append(version)
            if version % BATCHES_PER_SNAPSHOT == 0:
                break
        return versions
