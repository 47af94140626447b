"""Row-level features derived from a single claim. All are projections, so no shuffle is needed.

Arithmetic on a missing value returns null, while a condition on a missing value returns 0.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, log1p, when

from claimsift.functions import gaps
from claimsift.functions.months import month_of_service, year_of_service
from claimsift.functions.numbers import flag, number, safe_divide

# Billed-to-expected ratios, and days to submit, above which each flag is set.
COST_THRESHOLDS = {"hi_cost": 1.5, "vhi_cost": 2.0}
DELAY_THRESHOLDS = {"late_30": 30, "late_45": 45, "late_60": 60}

# Pairs of flags whose risks compound; each feature is the product of its pair.
INTERACTION_TERMS = {
    "auth_oon": ("auth_gap", "oon"),
    "auth_late": ("auth_gap", "late_45"),
    "auth_extreme_late": ("auth_gap", "late_60"),
    "oon_elig": ("oon", "elig_gap"),
    "miss_late": ("missing_documentation_flag", "late_45"),
    "miss_extreme_late": ("missing_documentation_flag", "late_60"),
    "hc_auth": ("hi_cost", "auth_gap"),
    "hc_oon": ("hi_cost", "oon"),
}


def with_gap_flags(claims: DataFrame) -> DataFrame:
    """Flag missing authorization, missing referral, unverified eligibility and out-of-network."""
    return claims.withColumns(
        {
            "auth_gap": flag(gaps.lacks_authorization()),
            "ref_gap": flag(gaps.lacks_referral()),
            "elig_gap": flag(gaps.eligibility_unverified()),
            "oon": expr("1 - is_in_network"),
        }
    )


def with_compliance_features(claims: DataFrame) -> DataFrame:
    """Add the gap flags and count compliance failures. Out-of-network is not counted as one."""
    failure_count = expr("auth_gap + ref_gap + missing_documentation_flag + elig_gap")
    return with_gap_flags(claims).withColumns(
        {
            "cf_total": failure_count,
            "cf_any": flag(failure_count > 0),
            "cf_multi": flag(failure_count >= 2),
            "cf_all4": flag(failure_count == 4),
            "is_admin_clean": flag((failure_count == 0) & expr("oon = 0")),
        }
    )


def with_financial_features(claims: DataFrame) -> DataFrame:
    """Add the markup, unit costs, procedures per diagnosis and the high-cost flags."""
    billed = number("total_billed")
    expected = number("expected_payment")
    procedures = col("num_procedures").cast("long")
    diagnoses = col("num_diagnoses")
    markup = safe_divide(billed, expected)
    procedures_per_diagnosis = safe_divide(procedures, diagnoses)
    item_count = procedures + diagnoses
    return claims.withColumns(
        {
            "b_e_ratio": markup,
            "e_gap": billed - expected,
            "cpp": safe_divide(billed, procedures),
            "cpd": safe_divide(billed, diagnoses),
            "pd_ratio": procedures_per_diagnosis,
            "pd_ratio_exp": procedures_per_diagnosis * expected,
            "pd_ratio_bill": procedures_per_diagnosis * billed,
            "items": item_count,
            "cost_per_item": safe_divide(billed, item_count),
            **{
                name: flag(markup > threshold)
                for name, threshold in COST_THRESHOLDS.items()
            },
        }
    )


def with_timeliness_features(claims: DataFrame) -> DataFrame:
    """Add the filing delay on a log scale, lateness flags, and the month and year of service."""
    days = col("days_to_submit")
    return claims.withColumns(
        {
            "days_log": when(days >= 0, log1p(days)),
            **{
                name: flag(days > threshold)
                for name, threshold in DELAY_THRESHOLDS.items()
            },
            "month_num": month_of_service(),
            "svc_year": year_of_service(),
        }
    )


def with_basic_features(claims: DataFrame) -> DataFrame:
    """Add the compliance, financial and timeliness features that interaction features require."""
    return with_timeliness_features(
        with_financial_features(with_compliance_features(claims))
    )


def with_interaction_features(featured: DataFrame) -> DataFrame:
    """Add gap, lateness and cost interactions to claims that already have the basic features."""
    products = {
        name: col(left) * col(right)
        for name, (left, right) in INTERACTION_TERMS.items()
    }
    is_high_payment = number("expected_payment") > 1000
    conditions = {
        "triple_risk": expr("auth_gap = 1 AND oon = 1 AND elig_gap = 1"),
        "overutilization_risk": expr("num_procedures > 3 AND num_diagnoses <= 1"),
        "clean_but_expensive": expr("is_admin_clean = 1 AND hi_cost = 1"),
        "high_yield_low_proc": is_high_payment & expr("num_procedures = 1"),
    }
    return featured.withColumns(
        products | {name: flag(cond) for name, cond in conditions.items()}
    )


def with_row_features(claims: DataFrame) -> DataFrame:
    """Add all 38 features defined in this module."""
    return with_interaction_features(with_basic_features(claims))
