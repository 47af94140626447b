"""Reviewer-facing risk columns: risk tiers, the review flag and risk driver descriptions."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    size,
    when,
)

from claimsift.functions import gaps
from claimsift.functions.numbers import number
from claimsift.functions.text import one_decimal

# Minimum probability for each tier.
RISK_TIERS = {"High Risk": 0.75, "Moderate Risk": 0.5}
LOWEST_TIER = "Low Risk"

# Floating-point tolerance for comparing a score with a threshold computed from other claims.
THRESHOLD_TOLERANCE = 1e-12

LATE_THRESHOLD_DAYS = 30
HIGH_COST_RATIO_THRESHOLD = 2

# Description template for each risk driver, in report order. %s is filled with the claim's value.
DRIVER_DESCRIPTIONS = {
    "auth": "prior authorization required but not on file",
    "referral": "referral required but not present",
    "eligibility": "patient eligibility not verified",
    "network": "provider out of network for this payer",
    "documentation": "required documentation appears incomplete or missing",
    "late": "submitted late (%s days after service)",
    "cost": "billed amount is %sx the expected payment",
}
NO_DRIVER_DESCRIPTION = "no major administrative gaps identified"
NO_DRIVER_NAME = "none"


class _DriverRule(NamedTuple):
    holds: Column
    figure: Column | None = None


def risk_tier(probability: Column) -> Column:
    tier_cases = (
        when(probability >= cutoff, tier) for tier, cutoff in RISK_TIERS.items()
    )
    return coalesce(*tier_cases, lit(LOWEST_TIER))


def meets_threshold(score: Column, threshold: Column | float | None) -> Column:
    """Return 1 if the score reaches a precomputed threshold, else 0; null if either is null."""
    return (score >= lit(threshold).cast("double") - THRESHOLD_TOLERANCE).cast("int")


def driver_names() -> Column:
    """Return the names of the risk drivers that apply to a claim, as an array in report order."""
    return array_compact(
        array(*(when(rule.holds, name) for name, rule in _driver_rules().items()))
    )


def driver_count() -> Column:
    return size(driver_names())


def driver_combination() -> Column:
    """Concatenate a claim's risk driver names into a single key, such as ``auth+late``."""
    names = (when(rule.holds, name) for name, rule in _driver_rules().items())
    return _default_if_empty(concat_ws("+", *names), NO_DRIVER_NAME)


def top_risk_factors() -> Column:
    """Return a human-readable description of a claim's risk drivers."""

    def describe(name: str, rule: _DriverRule) -> Column:
        template = DRIVER_DESCRIPTIONS[name]
        return (
            lit(template)
            if rule.figure is None
            else format_string(template, rule.figure)
        )

    descriptions = (
        when(rule.holds, describe(name, rule)) for name, rule in _driver_rules().items()
    )
    return _default_if_empty(concat_ws("; ", *descriptions), NO_DRIVER_DESCRIPTION)


def _default_if_empty(text: Column, default: str) -> Column:
    return when(text == "", default).otherwise(text)


def _driver_rules() -> dict[str, _DriverRule]:
    days_to_submit = col("days_to_submit")
    expected_payment = number("expected_payment")
    cost_ratio = number("total_billed") / when(expected_payment < 1, 1.0).otherwise(
        expected_payment
    )
    return {
        "auth": _DriverRule(gaps.lacks_authorization()),
        "referral": _DriverRule(gaps.lacks_referral()),
        "eligibility": _DriverRule(gaps.eligibility_unverified()),
        "network": _DriverRule(gaps.out_of_network()),
        "documentation": _DriverRule(gaps.lacks_documentation()),
        "late": _DriverRule(days_to_submit > LATE_THRESHOLD_DAYS, days_to_submit),
        "cost": _DriverRule(
            cost_ratio > HIGH_COST_RATIO_THRESHOLD, one_decimal(cost_ratio)
        ),
    }
