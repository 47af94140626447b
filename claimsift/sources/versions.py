"""Versioned Parquet tables, stored as one immutable numbered directory per version."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimsift.sources.filesystem import HadoopPath

_VERSION_PREFIX = "version-"


@dataclass(frozen=True)
class VersionedTable:
    """A table of numbered versions, which are either full snapshots or incremental appends.

    A version is committed by a marker file written after its data, so an interrupted run leaves the
    table unchanged. Cleanup of old versions is left to the storage retention policy.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def versions(self, before: int | None = None) -> Iterator[int]:
        """Yield committed versions, newest first, optionally only those older than ``before``."""
        for version in self._started():
            if (before is None or version < before) and self._marker(version).exists():
                yield version

    def exists(self) -> bool:
        return next(self.versions(), None) is not None

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write the next version, or overwrite a given one, e.g. when a micro-batch is replayed."""
        if version is None:
            version = next(self.versions(), -1) + 1
        df.select(self.schema.names).write.mode("overwrite").parquet(
            self._folder(version)
        )
        self._marker(version).touch()
        return self.read([version])

    def read_latest(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or return an empty DataFrame if there is none."""
        return self.read(islice(self.versions(before), 1))

    def read_all(self) -> DataFrame:
        """Read all committed versions. Assumes that each is committed before the next starts."""
        latest_version = next(self.versions(), -1)
        return self.read(
            version for version in self._started() if version <= latest_version
        )

    def read(self, versions: Iterable[int]) -> DataFrame:
        paths = [self._folder(version) for version in versions]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _started(self) -> list[int]:
        names = HadoopPath(self.spark, self.path).child_names()
        versions = [
            int(name.removeprefix(_VERSION_PREFIX))
            for name in names
            if name.startswith(_VERSION_PREFIX)
        ]
        return sorted(versions, reverse=True)

    def _folder(self, version: int) -> str:
        return f"{self.path}/{_VERSION_PREFIX}{version:08d}"

    def _marker(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self._folder(version)}/_COMPLETE")
