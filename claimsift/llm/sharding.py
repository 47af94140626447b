"""Shard a table along a Hilbert curve to enable file skipping for filters on any dimension."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count, expr, lit, struct, when

from claimsift.functions.vectors import to_matrix
from claimsift.llm.frames import write_new_table
from claimsift.operators.ordering import (
    sort_with_rank,
    value_counts,
    with_running_totals,
)
from claimsift.session import run_concurrently
from claimsift.sources.outputs import OutputFolder

HILBERT_BITS = 6
# Document rows are wide, so they are sorted in much smaller slices than score rows.
_ROWS_PER_SLICE = 64


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates (Skilling's transform, 2004)."""
    axes = cells.T.astype(np.int64)
    for bit in reversed(range(1, bits)):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_set, low_mask, swap_mask)

    # The interleaved bits are now the Gray code of the index.
    index = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


def quantise(rows: DataFrame, dimension: str, bits: int = HILBERT_BITS) -> Column:
    """Bucket a column into ``2 ** bits`` grid cells by the exact global rank of each value.

    Supports any orderable type. Equal values share a cell, and nulls go in the lowest cell.
    """
    counts = value_counts(rows.select(col(dimension).alias("value")), "value")
    ranked = with_running_totals(counts, [col("value")], {"seen": col("row_count")})
    cell = expr(f"(2 * seen - row_count) * {2**bits} div (2 * seen_total)").alias(
        "cell"
    )
    boundaries = sorted(
        ranked.groupBy(cell).agg(F.min("value").alias("lowest")).take(2**bits)
    )

    def binary_search(bounds: list[Row]) -> Column:
        if len(bounds) <= 1:
            return lit(bounds[0].cell if bounds else 0)
        mid = len(bounds) // 2
        upper = when(col(dimension) >= bounds[mid].lowest, binary_search(bounds[mid:]))
        return upper.otherwise(binary_search(bounds[:mid]))

    return binary_search(boundaries)


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    bits: int = HILBERT_BITS,
) -> DataFrame:
    """Add each row's Hilbert index (``curve``), ``shard`` and position in the shard (``slot``).

    Shards and slots are zero-based. Shards are contiguous ranges of the curve whose row counts
    differ by at most one; some are empty if there are too few rows. Rows in the same grid cell are
    ordered by ``doc_id``, nulls first, and a skewed cell can span shards. Duplicate rows get
    separate slots. Document text is never inspected. Input columns are preserved unless an added
    column has the same name.
    """
    if num_shards < 1 or not 0 < len(dimensions) * bits < 64:
        raise ValueError(
            "sharding needs a shard, and a curve of 1 to 63 bits in all dimensions"
        )

    @arrow_udf("long")
    def curve_index(points: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(to_matrix(points), bits))

    quantise_tasks = [
        partial(quantise, docs, dimension, bits) for dimension in dimensions
    ]
    indexed = docs.select(
        struct("*").dropFields("curve", "shard", "slot").alias("row"),
        curve_index(array(*run_concurrently(docs.sparkSession, quantise_tasks))).alias(
            "curve"
        ),
        "doc_id",
    )
    ranked = sort_with_rank(
        indexed, [col("curve"), col("doc_id")], "place", _ROWS_PER_SLICE
    )
    sharded = ranked.withColumn(
        "shard", expr(f"int((place - 1) * {num_shards} div place_total)")
    )
    shard_offset = expr(f"(shard * place_total + {num_shards - 1}) div {num_shards}")
    slot = (col("place") - 1 - shard_offset).alias("slot")
    return sharded.select("row.*", "curve", "shard", slot)


def write_shards(
    docs: DataFrame,
    outputs: OutputFolder,
    dimensions: Sequence[str],
    num_shards: int,
    bits: int = HILBERT_BITS,
) -> DataFrame:
    """Write the ``assign_shards`` result to ``shards`` as shard-partitioned Parquet and return it.

    Also writes a ``manifest`` with each shard's row count and min/max values per dimension. Fails
    if the output folder already contains shards.
    """
    sharded = assign_shards(docs, dimensions, num_shards, bits)
    sorted_df = sharded.sortWithinPartitions("shard", "slot")
    written = write_new_table(sorted_df, outputs.path("shards"), "shard")
    manifest = written.groupBy("shard").agg(
        count("*").alias("row_count"),
        struct(*(F.min(name).alias(name) for name in dimensions)).alias("lowest"),
        struct(*(F.max(name).alias(name) for name in dimensions)).alias("highest"),
    )
    write_new_table(manifest, outputs.path("manifest"))
    return written


def find_overlapping_shards(
    outputs: OutputFolder, bounds: Mapping[str, tuple[Any, Any]]
) -> list[int]:
    """Return the shards whose min/max ranges overlap the inclusive per-dimension ``bounds``."""
    manifest = outputs.spark.read.parquet(outputs.path("manifest"))
    for name, (low, high) in bounds.items():
        manifest = manifest.filter(
            (col("lowest")[name] <= high) & (col("highest")[name] >= low)
        )
    return sorted(row.shard for row in manifest.select("shard").collect())


def read_within_bounds(
    outputs: OutputFolder, bounds: Mapping[str, tuple[Any, Any]]
) -> DataFrame:
    """Read the rows within ``bounds``, pruning partitions with ``find_overlapping_shards``."""
    df = outputs.spark.read.parquet(outputs.path("shards"))
    for name, value_range in bounds.items():
        df = df.filter(col(name).between(*value_range))
    return df.filter(col("shard").isin(find_overlapping_shards(outputs, bounds)))
