"""Labelled feature vectors, partitioned deterministically by row content alone."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from io import BytesIO
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from claimsift.functions.vectors import to_matrix
from claimsift.operators.feature_matrix import PRECOMPUTED_FEATURES, FeatureSource
from claimsift.sources.scratch import materialize, materialize_and_release

# Every dataset gets a minimum number of partitions. Medium datasets get enough to use a machine's
# cores, and large ones enough for each task to hold its rows in memory as one matrix.
MIN_PARTITIONS = 4
MIDDLING_PARTITIONS = 16
MIDDLING_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 100_000

# A feature is dictionary-encoded until its distinct values reach this size in bytes.
_DICTIONARY_PAGE_BYTES = 65_536


def compute_class_weights(train: DataFrame) -> DataFrame:
    """Return each label's row count and share, balanced weight and denial-upweighting factor."""
    class_counts = train.groupBy("is_denied").agg(count("*").alias("row_count"))
    summary = class_counts.agg(
        collect_list(struct("is_denied", "row_count")).alias("classes"),
        F.sum("row_count").alias("total"),
    )
    return summary.select("total", inline("classes")).selectExpr(
        "is_denied",
        "row_count",
        "row_count / total AS class_share",
        "total / (2 * row_count) AS balanced_weight",
        "if(is_denied = 1, (total - row_count) / row_count, 1D) AS boost_weight",
    )


class PartitionBlock(NamedTuple):
    """The feature matrix and labels of one partition."""

    number: int
    matrix: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class TrainingSet:
    """Partitioned rows with ``is_denied`` and a ``features`` array, plus the class counts."""

    rows: DataFrame
    accepted: int
    denied: int
    packed: RDD[Row] | None = None

    @classmethod
    def of(
        cls, examples: DataFrame, features: FeatureSource = PRECOMPUTED_FEATURES
    ) -> Self:
        """Hash-partition the examples and sort within each partition.

        Learners sample per partition, so this makes a seeded fit reproducible on any cluster and
        for any input order. Duplicate rows are spread round-robin over consecutive partitions.

        Raw claims are partitioned exactly as their ``features`` would be, but only the claims are
        shuffled and stored, unless building the features would itself require a shuffle.
        """
        if not features.keeps_partitions:
            return cls.of(materialize(features.examples(examples, ["is_denied"])))
        label = col("is_denied")
        accepted, denied = examples.agg(
            count_if(label == 0), count_if(label == 1)
        ).first()
        if not accepted or not denied:
            raise ValueError(
                f"training needs both labels: {accepted} accepted, {denied} denied"
            )
        num_partitions = max(
            MIN_PARTITIONS,
            min(
                MIDDLING_PARTITIONS,
                math.ceil((accepted + denied) / MIDDLING_ROWS_PER_TASK),
            ),
            math.ceil((accepted + denied) / MAX_ROWS_PER_TASK),
        )
        duplicate_counts = _count_duplicates(examples, features)
        salted = duplicate_counts.selectExpr(
            "*", f"explode(sequence(0, least(copies, {num_partitions}) - 1)) AS hand"
        )
        partition_id = pmod(
            pmod("row_hash", lit(num_partitions)) + col("hand"), lit(num_partitions)
        )
        partitioned = _repartition_deterministically(
            salted, num_partitions, partition_id
        )
        repeat_count = f"int((copies - hand - 1) div {num_partitions} + 1)"
        expanded = partitioned.selectExpr(
            f"inline(array_repeat(struct(is_denied, inputs), {repeat_count}))"
        )
        materialized = materialize_and_release(expanded.select("is_denied", "inputs.*"))
        return cls(features.examples(materialized, ["is_denied"]), accepted, denied)

    @property
    def size(self) -> int:
        return self.accepted + self.denied

    @property
    def class_ratio(self) -> float:
        return self.accepted / self.denied

    @property
    def balanced_weights(self) -> tuple[float, float]:
        """Per-label weights that give each class a total weight of half the row count."""
        return self.size / (2 * self.accepted), self.size / (2 * self.denied)

    def balanced(self) -> DataFrame:
        """Return the rows with their ``balanced_weights``, using Spark ML's column names."""
        return self.rows.select(
            array_to_vector(col("features")).alias("features"),
            col("is_denied").alias("label"),
            get(lit(list(self.balanced_weights)), "is_denied").alias("weight"),
        )

    def blocks(self) -> RDD[PartitionBlock]:
        """Return one ``PartitionBlock`` per non-empty partition, for iterative learners."""
        return self._packed().map(_deserialize_block)

    @contextmanager
    def cached(self) -> Iterator[Self]:
        """Yield this set with its ``blocks`` built once and cached with lossless compression."""
        if self.packed is not None:
            yield self
            return
        serialized = self._packed().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Cache eagerly, or concurrent learners would each build the blocks on different executors.
            serialized.count()
            yield replace(self, packed=serialized)
        finally:
            serialized.unpersist()

    def _packed(self) -> RDD[Row]:
        if self.packed is not None:
            return self.packed
        serialized = self.rows.mapInArrow(
            _serialize_partition, "matrix binary, labels binary"
        )
        return serialized.withColumn("number", spark_partition_id()).rdd


def to_claim_blocks(examples: DataFrame) -> RDD[tuple[pa.Array, PartitionBlock]]:
    """Convert labelled examples to one (claim ids, ``PartitionBlock``) pair per Arrow batch."""
    serialized = examples.mapInArrow(
        _serialize_batches, "matrix binary, labels binary, ids array<string>"
    )
    with_partition_id = serialized.withColumn("number", spark_partition_id())
    return with_partition_id.rdd.map(
        lambda row: (pa.array(row.ids, pa.string()), _deserialize_block(row))
    )


def _count_duplicates(df: DataFrame, features: FeatureSource) -> DataFrame:
    """Group by label and features, returning ``row_hash``, ``copies`` and one row's ``inputs``."""
    with_inputs = df.withColumn("_inputs", struct(*features.inputs(df)))
    hash_columns = (
        _row_hash().alias("row_hash"),
        xxhash64("features").alias("exact_hash"),
    )
    grouped = features.examples(with_inputs, ["is_denied", "_inputs"]).groupBy(
        *hash_columns, "is_denied"
    )
    return grouped.agg(count("*").alias("copies"), any_value("_inputs").alias("inputs"))


def _row_hash() -> Column:
    """Hash label and features as float32, since a mean's low bits depend on summation order."""
    return xxhash64(col("features").cast("array<float>"), "is_denied")


def _repartition_deterministically(
    df: DataFrame, num_partitions: int, partition_id: Column
) -> DataFrame:
    partitioned = df.repartitionById(num_partitions, partition_id.cast("int"))
    return partitioned.sortWithinPartitions("row_hash", "inputs", "is_denied")


def _serialize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        table = pa.Table.from_batches(batch_list)
        matrix = to_matrix(table["features"])
        labels = table["is_denied"].to_numpy().astype(np.int8)
        yield pa.record_batch(
            {"matrix": [_compress_matrix(matrix)], "labels": [labels.tobytes()]}
        )


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = pa.ListArray.from_arrays([0, len(batch)], batch["claim_id"])
        yield next(_serialize_partition(iter([batch]))).append_column("ids", ids)


def _compress_matrix(matrix: np.ndarray) -> bytes:
    """Encode the matrix as Parquet. Most features are low-cardinality and take a few bits per row."""
    table = pa.table({str(i): column for i, column in enumerate(matrix.T)})
    buffer = BytesIO()
    options = {
        "dictionary_pagesize_limit": _DICTIONARY_PAGE_BYTES,
        "write_statistics": False,
    }
    pq.write_table(table, buffer, compression="none", **options)
    return buffer.getvalue()


def _deserialize_block(row: Row) -> PartitionBlock:
    table = pq.ParquetFile(pa.BufferReader(row.matrix)).read(use_threads=False)
    matrix = np.array([column.to_numpy() for column in table]).T
    return PartitionBlock(row.number, matrix, np.frombuffer(row.labels, np.int8))
