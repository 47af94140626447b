"""Row and denial counts per key: the additive aggregates from which all denial rates are derived."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from claimsift.functions.numbers import flag


def count_denials(claims_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``row_count`` and ``denials`` of labelled claims per key, including null keys."""
    return claims_df.groupBy(*keys).agg(
        count("*").alias("row_count"), count_if(col("is_denied") == 1).alias("denials")
    )


def to_unit_counts(claims_df: DataFrame) -> DataFrame:
    """Add per-row counts to labelled claims, for operators that accept pre-aggregated input."""
    return claims_df.withColumns(
        {"row_count": lit(1), "denials": flag(col("is_denied") == 1)}
    )


def roll_up_counts(counts_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate counts to a coarser grain."""
    return counts_df.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"), F.sum("denials").alias("denials")
    )


def denial_rate() -> Column:
    """Return ``denials / row_count``, or null if ``row_count`` is 0."""
    return try_divide("denials", "row_count")


def compute_global_denial_rate(counts_df: DataFrame) -> DataFrame:
    """Return the overall denial rate as a single-row, single-column DataFrame."""
    return roll_up_counts(counts_df).select(denial_rate())


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    name_column: str,
    value_column: str,
    keep: Sequence[str],
) -> DataFrame:
    """Unpivot to one row per input row and column, holding the column's name and string value.

    This lets a single aggregation cover several columns. It also works on streaming DataFrames.
    """
    pairs = [
        struct(lit(c).alias(name_column), col(c).cast("string").alias(value_column))
        for c in columns
    ]
    return df.select(inline(array(*pairs)), *keep)


def fill_missing_keys(
    summary_df: DataFrame, key: str, values: Sequence[str], zeros: Sequence[str]
) -> DataFrame:
    """Left-join a summary onto a small set of key values, filling null ``zeros`` columns with 0."""
    keys_df = summary_df.sparkSession.tvf.explode(lit(list(values))).toDF(key)
    return keys_df.join(summary_df, key, "left").fillna(0, list(zeros))
