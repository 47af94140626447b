"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, octet_length
from pyspark.sql.types import NumericType

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_FIELD = 16


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be set unless local."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="claimsift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and truncate its lineage, for results that are read several times."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and delete its shuffle files without waiting for garbage collection."""
    materialized_df = materialize(df)
    df.rdd.cleanShuffleDependencies()
    return materialized_df


class RollingCheckpoint:
    """Keeps only the latest checkpoint of an iterative job. Spark would otherwise keep them all."""

    def __init__(self) -> None:
        self._written: RDD | None = None

    def move_to(self, rdd: RDD) -> None:
        """Checkpoint an RDD that has not been computed yet, then delete the previous checkpoint."""
        rdd.checkpoint()
        rdd.count()
        self.discard()
        self._written = rdd

    def discard(self) -> None:
        """Delete the latest checkpoint. Anything that depends on it becomes unreadable."""
        rdd, self._written = self._written, None
        if rdd is not None:
            path = rdd.context._jvm.org.apache.hadoop.fs.Path(rdd.getCheckpointFile())
            path.getFileSystem(rdd.context._jsc.hadoopConfiguration()).delete(
                path, True
            )


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, for wide tables whose readers benefit from column pruning."""
    path = f"{get_shared_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is within the size limit.

    Larger tables use a shuffle join, where adaptive query execution handles skewed keys.
    """
    return broadcast(table) if fits_broadcast(table) else force_shuffle_join(table)


def fits_broadcast(table: DataFrame) -> bool:
    """Scan a materialized table and return whether it is small enough to broadcast."""
    non_numeric = [
        f.name for f in table.schema if not isinstance(f.dataType, NumericType)
    ]
    text_bytes = octet_length(
        concat_ws("", *(col(name).cast("string") for name in non_numeric))
    )
    row_bytes = text_bytes + _BYTES_PER_FIELD * len(table.columns)
    total_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= MAX_BROADCAST_BYTES


def force_shuffle_join(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since Spark greatly underestimates the size of long arrays."""
    return table.hint("merge")


def as_lookup(table: DataFrame) -> DataFrame:
    """Materialize an aggregate and broadcast it if small, to join it without shuffling claims."""
    return broadcast_if_small(materialize(table))


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a stored table to the default parallelism if it has fewer partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
