"""Ordinal encoding and smoothed target encoding of categorical columns, fitted on the train split.

Encodings are stored as tables with one row per ``column_name`` and ``category`` and are applied with
joins, so cardinality is not limited by the memory of a single machine.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from claimsift.functions.numbers import double_lit
from claimsift.operators.ordering import with_rank
from claimsift.operators.tallies import (
    compute_global_denial_rate,
    roll_up_counts,
    unpivot_columns,
    count_denials,
)
from claimsift.session import run_concurrently
from claimsift.sources.scratch import broadcast_if_small, materialize

# Prior weight: the number of pseudo-rows at the global denial rate added to each category.
SMOOTHING = 10.0
# Placeholder category for null values.
NULL_CATEGORY = "nan"
CATEGORY_KEY = ("column_name", "category")


def code_column(column: str) -> str:
    return f"{column}_code"


def rate_column(column: str) -> str:
    return f"te_{column}"


def count_by_category(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows and denials per value of each column, including null. Supports streaming input."""
    return count_denials(
        unpivot_columns(train_df, columns, *CATEGORY_KEY, keep=["is_denied"]),
        *CATEGORY_KEY,
    )


def roll_up_categories(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``count_by_category`` from finer-grained counts, avoiding another scan of the claims."""
    return roll_up_counts(
        unpivot_columns(
            counts_df, columns, *CATEGORY_KEY, keep=["row_count", "denials"]
        ),
        *CATEGORY_KEY,
    )


def label_codes(category_counts: DataFrame) -> DataFrame:
    """Assign zero-based ordinal codes to each column's categories, sorted by code point."""
    categories_df = category_counts.select(
        "column_name", _fill_null_category(col("category")).alias("category")
    )
    return _with_ordinal_code(categories_df.distinct())


def target_encoding(
    category_counts: DataFrame, smoothing: float = SMOOTHING
) -> DataFrame:
    """Compute each non-null category's denial rate, smoothed toward the global rate."""
    # Every row is counted once per column, so the global rate is unaffected.
    with_global_rate_df = category_counts.withColumn(
        "global_rate", compute_global_denial_rate(category_counts).scalar()
    )
    return with_global_rate_df.dropna(subset="category").withColumn(
        "target_rate", _smoothed_rate(col("global_rate"), smoothing)
    )


@dataclass(frozen=True)
class CategoryEncoder:
    """Ordinal and target encoder. ``table`` holds each category's ``code`` and ``target_rate``.

    ``lookups`` holds one lookup table per column. Each is sized separately, so a high-cardinality
    column does not prevent the others from being broadcast.
    """

    table: DataFrame
    global_rate: float | None
    lookups: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, category_counts: DataFrame, columns: Sequence[str]) -> Self:
        """Fit the encoder on the output of ``count_by_category``."""
        global_rate = compute_global_denial_rate(category_counts).first()[0]
        category = col("category")
        rate = when(
            category.isNotNull(), _smoothed_rate(double_lit(global_rate), SMOOTHING)
        )
        grouped = category_counts.groupBy(
            "column_name", _fill_null_category(category).alias("category")
        )
        table = _with_ordinal_code(grouped.agg(F.max(rate).alias("target_rate")))
        return cls.of(materialize(table), global_rate, columns)

    @classmethod
    def of(
        cls, table: DataFrame, global_rate: float | None, columns: Sequence[str]
    ) -> Self:
        """Build an encoder from a stored encoding ``table``."""
        select_exprs = (
            "category AS _category",
            "code AS _code",
            "target_rate AS _rate",
        )
        column_dfs = [
            table.filter(col("column_name") == name).selectExpr(*select_exprs)
            for name in columns
        ]
        jobs = [partial(broadcast_if_small, df) for df in column_dfs]
        lookups = run_concurrently(table.sparkSession, jobs)
        return cls(table, global_rate, dict(zip(columns, lookups, strict=True)))

    def transform(self, claims: DataFrame) -> DataFrame:
        """Add ``<column>_code`` and ``te_<column>``. Unseen values get 0 and the global rate."""
        for column, lookup_df in self.lookups.items():
            value = (col(column) if column in claims.columns else lit(None)).cast(
                "string"
            )
            category_rate = when(value.isNotNull(), col("_rate"))
            encoded_cols = {
                code_column(column): zeroifnull("_code"),
                rate_column(column): coalesce(
                    category_rate, double_lit(self.global_rate)
                ),
            }
            joined_df = claims.join(
                lookup_df, _fill_null_category(value) == col("_category"), "left"
            )
            claims = joined_df.withColumns(encoded_cols).drop(*lookup_df.columns)
        return claims


def _fill_null_category(value: Column) -> Column:
    return coalesce(value, lit(NULL_CATEGORY))


def _smoothed_rate(global_rate: Column, smoothing: float) -> Column:
    return (col("denials") + smoothing * global_rate) / (col("row_count") + smoothing)


def _with_ordinal_code(categories_df: DataFrame) -> DataFrame:
    ranked_df = with_rank(categories_df, [col("category")], "code", by=["column_name"])
    return ranked_df.withColumn("code", (col("code") - 1).cast("int")).drop(
        "code_total"
    )
