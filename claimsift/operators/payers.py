"""Payer-level aggregates: prices, requirements and claim outcomes.

Every table here is a hash aggregate with partial aggregation before the shuffle, so skew is not a
problem: a payer with a third of all claims costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, lit, when

from claimsift.functions.numbers import DIVISOR_EPSILON, number, safe_divide
from claimsift.operators.row_features import with_gap_flags
from claimsift.operators.tallies import count_denials
from claimsift.schema import CATEGORY_COLUMNS

OUTCOME_LABELS = {"accepted": 0, "rejected": 1}
OUTCOME_STATISTICS = {
    "expected_payment": ("mean",),
    "num_procedures": ("min", "max"),
    "days_to_submit": ("min", "max", "mean"),
}
PROFILE_MEANS = {
    "payer_avg_billed": "total_billed",
    "payer_avg_expected": "expected_payment",
    "payer_avg_days_to_submit": "days_to_submit",
    "payer_auth_req_rate": "prior_auth_required",
    "payer_ref_req_rate": "referral_required",
}
DENIAL_RATE_COLUMN = "payer_hist_denial_rate"
PROFILE_COLUMNS = (
    "payer_claim_vol",
    *PROFILE_MEANS,
    DENIAL_RATE_COLUMN,
    "payer_payment_ratio",
    "payer_payment_gap",
)

# A cell is a (payer, payer type, visit type) combination. Its importances are denial rates: four
# grouped by cell and the value of one gap flag, and two grouped by payer and one segment column.
CELL_KEYS = CATEGORY_COLUMNS
GAP_IMPORTANCES = {
    "network_importance": "oon",
    "auth_importance": "auth_gap",
    "ref_importance": "ref_gap",
    "elig_importance": "elig_gap",
}
SEGMENT_IMPORTANCES = {
    "payer_importance": "payer_type",
    "visit_importance": "visit_type",
}
GAP_FLAGS = tuple(GAP_IMPORTANCES.values())
IMPORTANCE_COLUMNS = (*GAP_IMPORTANCES, *SEGMENT_IMPORTANCES)


def summarize_outcomes(train_df: DataFrame) -> DataFrame:
    """Summarize payment, procedures and filing delay per payer for accepted and rejected claims."""
    return _aggregate_by_payer(train_df, _outcome_aggregates())


def build_labelled_profile(train_df: DataFrame) -> DataFrame:
    """Compute volume, prices, requirements and denial rate per payer."""
    aggregates = [*_profile_aggregates(), _denial_rate_aggregate()]
    return _aggregate_by_payer(train_df, aggregates).select(
        "payer_id", *PROFILE_COLUMNS
    )


def build_unlabelled_profile(batch_df: DataFrame) -> DataFrame:
    """Compute the payer profile columns that do not require labels."""
    return _aggregate_by_payer(batch_df, _profile_aggregates())


def build_batch_profile(batch_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Profile each payer in a batch, join its training denial rate and fill nulls with 0."""
    rates_df = _aggregate_by_payer(train_df, [_denial_rate_aggregate()])
    profile_df = build_unlabelled_profile(batch_df).join(rates_df, "payer_id", "left")
    return profile_df.select("payer_id", *PROFILE_COLUMNS).fillna(0)


def payer_statistics(train_df: DataFrame) -> DataFrame:
    """Compute the outcome summary and the labelled profile in one pass over the training set."""
    aggregates = [
        *_outcome_aggregates(),
        *_profile_aggregates(),
        _denial_rate_aggregate(),
    ]
    return _aggregate_by_payer(train_df, aggregates)


def count_denials_by_gap(
    train_df: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Count rows and denials per cell and combination of gap flags."""
    keys = dict.fromkeys([*CELL_KEYS, *GAP_FLAGS, *extra_keys])
    return count_denials(with_gap_flags(train_df), *keys)


def cell_rates(counts_df: DataFrame) -> DataFrame:
    """Compute all importances from ``count_denials_by_gap`` output, one row per cell.

    Each gap importance is pivoted by flag value into ``<name>_0`` and ``<name>_1``, and is null for
    a value never seen in the cell. This gives up to 16 times fewer rows than one per combination.
    """

    def rate_where(condition: str) -> Column:
        row_count, denials = (
            f"sum({c}) FILTER (WHERE {condition})" for c in ("row_count", "denials")
        )
        return expr(f"{denials} / {row_count}")

    def rate_by_segment(segment: str) -> Column:
        # The window runs over one row per cell, not per claim.
        window = Window.partitionBy("payer_id", segment)
        return F.sum("denials").over(window) / F.sum("row_count").over(window)

    cells_df = counts_df.groupBy(*CELL_KEYS).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("denials").alias("denials"),
        *(
            rate_where(f"{gap} = {value}").alias(f"{name}_{value}")
            for name, gap in GAP_IMPORTANCES.items()
            for value in (0, 1)
        ),
    )
    segment_rates = {
        name: rate_by_segment(segment) for name, segment in SEGMENT_IMPORTANCES.items()
    }
    return (
        cells_df.withColumns(segment_rates)
        .dropna(subset=CELL_KEYS)
        .drop("row_count", "denials")
    )


def build_importance_table(cells_df: DataFrame) -> DataFrame:
    """Explode ``cell_rates`` into one row per cell and combination of its observed flag values."""
    for gap in GAP_FLAGS:
        cells_df = cells_df.withColumn(gap, explode(lit([0, 1])))
    importances_df = _select_importances(cells_df).dropna(subset=IMPORTANCE_COLUMNS)
    return importances_df.select(*CELL_KEYS, *GAP_FLAGS, *IMPORTANCE_COLUMNS)


def with_importances(flagged_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Add the six importances to claims with gap flags.

    All six are null unless the training set contains the claim's cell and, within that cell, each
    of the claim's four flag values.
    """
    return _select_importances(flagged_df.join(cells_df, list(CELL_KEYS), "left"))


def _select_importances(df: DataFrame) -> DataFrame:
    gap_rates = {
        name: f"CASE {gap} WHEN 0 THEN {name}_0 WHEN 1 THEN {name}_1 END"
        for name, gap in GAP_IMPORTANCES.items()
    }
    all_not_null = expr(
        " AND ".join(f"{rate} IS NOT NULL" for rate in gap_rates.values())
    )
    rates = gap_rates | {name: name for name in SEGMENT_IMPORTANCES}
    pivoted_columns = [
        f"{name}_{value}" for name in GAP_IMPORTANCES for value in (0, 1)
    ]
    importances = {name: when(all_not_null, expr(rate)) for name, rate in rates.items()}
    return df.withColumns(importances).drop(*pivoted_columns)


def _aggregate_by_payer(
    claims_df: DataFrame, aggregates: Sequence[Column]
) -> DataFrame:
    return (
        claims_df.filter(col("payer_id").isNotNull())
        .groupBy("payer_id")
        .agg(*aggregates)
    )


def _outcome_aggregates() -> list[Column]:
    return [
        expr(
            f"{statistic}({column}) FILTER (WHERE is_denied = {label} AND NOT isnan({column}))"
        ).alias(f"{column}_{statistic}_{outcome}")
        for column, statistics in OUTCOME_STATISTICS.items()
        for statistic in statistics
        for outcome, label in OUTCOME_LABELS.items()
    ]


def _profile_aggregates() -> list[Column]:
    means = {name: avg(number(column)) for name, column in PROFILE_MEANS.items()}
    billed = means["payer_avg_billed"]
    expected = means["payer_avg_expected"]
    return [
        count("*").alias("payer_claim_vol"),
        *(mean.alias(name) for name, mean in means.items()),
        safe_divide(billed, expected).alias("payer_payment_ratio"),
        (billed - (expected + DIVISOR_EPSILON)).alias("payer_payment_gap"),
    ]


def _denial_rate_aggregate() -> Column:
    return avg("is_denied").alias(DENIAL_RATE_COLUMN)
