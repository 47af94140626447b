"""Exact ranks, running totals and quantiles, without sorting a whole group in one task.

A window partitioned by group would process a whole group, such as all scores of a model, in one
task. Instead, rows are range-partitioned into slices, with boundaries taken from a bounded sample
of the sort keys. Each slice is sorted independently and offset by the totals of the preceding
slices. The sample only affects load balancing: any boundaries give the same result, and because
they are embedded in the plan as a literal, a retried task sees the same slices.

Sort order is ascending with nulls first; negate a numeric column to sort descending. The input is
scanned three times but shuffled once, so pass a stored or materialized table.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    floor,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from claimsift.functions.numbers import deterministic_uniform
from claimsift.sources.scratch import as_lookup, materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

KEYS_PER_SLICE = 50_000
KEYS_PER_TASK = 100_000
MAX_SLICES = 65_535

_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column],
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's inclusive running sum as ``<name>`` and group total as ``<name>_total``.

    ``order`` must uniquely identify the rows within a group.
    """
    sliced_df = _with_slice_totals(df, order, measures, by, to_sort=lit(True))
    return _add_running_sums(sliced_df, order, measures)


def with_rank(
    df: DataFrame, order: Sequence[Column], name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the 1-based row number per group as ``name`` and the group size as ``<name>_total``."""
    return with_running_totals(df, order, {name: lit(1)}, by)


def sort_with_rank(
    df: DataFrame, order: Sequence[Column], name: str, keys_per_slice: int
) -> DataFrame:
    """Rank all rows like ``with_rank``, returning balanced, contiguous range partitions."""
    measures = {name: lit(1)}
    sliced_df = _with_slice_totals(df, order, measures, (), keys_per_slice)
    return _add_running_sums(sliced_df.repartitionByRange("_slice"), order, measures)


def fraction_to_row_count(count: Column, fraction: float | Column) -> Column:
    """Return ``ceil(fraction * count)``, with the product computed in double precision."""
    return ceil(lit(fraction).cast("double") * count)


def take_top_fraction(
    df: DataFrame,
    order: Sequence[Column],
    fraction: float,
    name: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``fraction`` of each group, ranked as ``name``. Later slices aren't sorted."""
    measures = {name: lit(1)}
    max_rank = fraction_to_row_count(F.col(f"{name}_total"), fraction)
    pruned_df = _with_slice_totals(
        df, order, measures, by, to_sort=F.col(f"{name}_before") < max_rank
    )
    ranked_df = _add_running_sums(pruned_df, order, measures)
    return ranked_df.filter(F.col(name) <= max_rank).drop(f"{name}_total")


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``row_count`` of each non-null value of a column, materialized for reuse."""
    grouped = df.filter(F.col(column).isNotNull()).groupBy(*by, column)
    return materialize(grouped.agg(F.count("*").alias("row_count")))


def compute_exact_quantiles(
    counts_df: DataFrame,
    column: str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute linearly interpolated quantiles from ``value_counts``, one column per quantile.

    ``percentile`` would hold all distinct values of a group in one buffer. Here only the slices
    that contain a requested quantile position are sorted.
    """
    value = F.col(column)
    measures = {"_seen": F.col("row_count")}
    offset = F.col("_seen_before")
    slice_size = F.col("_seen_within")
    positions = {
        name: (F.col("_seen_total") - 1) * float(q) for name, q in quantiles.items()
    }
    slice_filters = [
        (pos > offset - 1) & (pos < offset + slice_size) for pos in positions.values()
    ]

    pruned_df = _with_slice_totals(
        counts_df, [value], measures, by, to_sort=reduce(or_, slice_filters)
    )
    cumulative_df = _add_running_sums(pruned_df, [value], measures)

    def interpolate(pos: Column) -> Column:
        lower = F.min(when(F.col("_seen") > floor(pos), value))
        upper = F.min(when(F.col("_seen") > ceil(pos), value))
        return lower + (upper - lower) * F.max(pos - floor(pos))

    return cumulative_df.groupBy(*by).agg(
        *(interpolate(pos).alias(n) for n, pos in positions.items())
    )


def _with_slice_totals(
    df: DataFrame,
    order: Sequence[Column],
    measures: Mapping[str, Column],
    by: Sequence[str],
    keys_per_slice: int | None = None,
    to_sort: Column | None = None,
) -> DataFrame:
    """Add ``_slice`` and, for each measure, its ``_within``, ``_before`` and ``_total`` sums.

    These cover the row's slice, the preceding slices and the whole group, respectively. If
    ``to_sort`` is given, only matching slices are kept, repartitioned into tasks of bounded size.
    """
    key = struct(
        *(col.alias(f"k{i}") for i, col in enumerate([*map(F.col, by), *order]))
    )
    boundaries, num_boundaries = _sample_slice_boundaries(
        df.select(key.alias("_key")), keys_per_slice or KEYS_PER_SLICE
    )
    # Struct equality is null-safe on fields, so groups with null keys still match in the join.
    slice_index = _find_slice_index(key, boundaries, num_boundaries).alias("no")
    sliced_df = df.withColumn("_slice", struct(struct(*by).alias("group"), slice_index))
    if num_boundaries > 1:
        totals_df = _compute_slice_totals(sliced_df, measures)
        # Without grouping keys there are at most MAX_SLICES totals, so broadcasting is safe.
        sliced_df = sliced_df.join(
            as_lookup(totals_df) if by else broadcast(totals_df), "_slice"
        )
        return (
            sliced_df
            if to_sort is None
            else _repartition_by_slice(sliced_df.filter(to_sort), num_boundaries)
        )

    # The sample is empty, so the table is small and each group is a single slice.
    group_window = (
        Window.partitionBy("_slice").orderBy(*order).rowsBetween(*_UNBOUNDED_FRAME)
    )
    columns = {}
    for name, measure in measures.items():
        total = F.sum(measure).over(group_window)
        columns |= {
            f"{name}_within": total,
            f"{name}_before": lit(0),
            f"{name}_total": total,
        }
    sliced_df = sliced_df.withColumns(columns)
    return sliced_df if to_sort is None else sliced_df.filter(to_sort)


def _repartition_by_slice(sliced_df: DataFrame, num_slices: int) -> DataFrame:
    """Scale the partition count with the slice count, regardless of the session's setting."""
    num_tasks = math.ceil(num_slices * KEYS_PER_SLICE / KEYS_PER_TASK)
    parallelism = sliced_df.sparkSession.sparkContext.defaultParallelism
    return (
        sliced_df.repartition(max(num_tasks, parallelism), "_slice")
        if num_tasks > 1
        else sliced_df
    )


def _sample_slice_boundaries(
    keys_df: DataFrame, keys_per_slice: int
) -> tuple[Column, int]:
    """Return a sorted array literal of keys about ``keys_per_slice`` apart, and its length."""
    uniform = deterministic_uniform(0, "cut", "_key")
    sample_df = (
        keys_df.filter(uniform < 1 / keys_per_slice)
        .distinct()
        .sortWithinPartitions(uniform)
    )
    sampled_rows = sample_df.select(to_json("_key")).take(MAX_SLICES - 1)
    # The empty JSON object parses to the all-null key, the lower bound of the first slice.
    json_keys = ["{}", *(row[0] for row in sampled_rows)]
    boundaries = from_json(
        lit(f"[{','.join(json_keys)}]"), ArrayType(keys_df.schema[0].dataType)
    )
    return sort_array(boundaries), len(json_keys)


def _find_slice_index(key: Column, boundaries: Column, num_boundaries: int) -> Column:
    """Count the boundaries less than or equal to ``key`` using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return when(get(boundaries, index + step - 1) <= key, index + step).otherwise(
            index
        )

    steps = [1 << power for power in reversed(range(num_boundaries.bit_length()))]
    return aggregate(lit(steps), lit(0), advance)


def _compute_slice_totals(
    sliced_df: DataFrame, measures: Mapping[str, Column]
) -> DataFrame:
    sums_df = sliced_df.groupBy("_slice").agg(
        *(F.sum(measure).alias(f"{name}_within") for name, measure in measures.items())
    )
    # Each window partition has at most MAX_SLICES rows.
    group_window = Window.partitionBy("_slice.group").orderBy("_slice.no")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    columns = {}
    for name in measures:
        columns[f"{name}_before"] = zeroifnull(
            F.sum(f"{name}_within").over(preceding_window)
        )
        columns[f"{name}_total"] = F.sum(f"{name}_within").over(
            group_window.rowsBetween(*_UNBOUNDED_FRAME)
        )
    return sums_df.withColumns(columns)


def _add_running_sums(
    sliced_df: DataFrame, order: Sequence[Column], measures: Mapping[str, Column]
) -> DataFrame:
    window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        n: F.col(f"{n}_before") + F.sum(m).over(window) for n, m in measures.items()
    }
    temp_columns = [
        f"{name}_{suffix}" for name in measures for suffix in ("within", "before")
    ]
    return sliced_df.withColumns(running_sums).drop("_slice", *temp_columns)
