"""Column expressions for the five administrative gaps that cause claim denials."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from claimsift.functions.numbers import flag

# Input columns required by the gap expressions.
GAP_INPUT_COLUMNS = (
    "prior_auth_required",
    "has_prior_auth",
    "referral_required",
    "referral_present",
    "eligibility_verified",
    "is_in_network",
    "missing_documentation_flag",
)


def lacks_authorization() -> Column:
    return expr("prior_auth_required = 1 AND has_prior_auth = 0")


def lacks_referral() -> Column:
    return expr("referral_required = 1 AND referral_present = 0")


def eligibility_unverified() -> Column:
    return expr("eligibility_verified = 0")


def out_of_network() -> Column:
    return expr("is_in_network = 0")


def lacks_documentation() -> Column:
    return expr("missing_documentation_flag = 1")


def gap_count() -> Column:
    """Count a claim's gaps. The result is null if ``missing_documentation_flag`` is null."""
    other_gaps = (
        lacks_authorization,
        lacks_referral,
        eligibility_unverified,
        out_of_network,
    )
    return sum((flag(gap()) for gap in other_gaps), col("missing_documentation_flag"))
