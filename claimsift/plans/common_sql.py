"""SQL fragments and helpers shared by the ``*_sql`` modules.

Those modules define each job's expected result in DuckDB SQL, over views named after the input
tables. Tests compare the jobs against these reference queries, which favour readability over
scalability and share no code with the jobs.
"""

AUTH_GAP = "(prior_auth_required = 1 AND has_prior_auth = 0)"
REF_GAP = "(referral_required = 1 AND referral_present = 0)"
ELIG_GAP = "(eligibility_verified = 0)"
NETWORK_GAP = "(is_in_network = 0)"
DOCUMENTATION_GAP = "(missing_documentation_flag = 1)"

TEXT_COLUMNS = ("claim_id", "payer_id", "payer_type", "visit_type")
AMOUNT_COLUMNS = ("total_billed", "expected_payment")
INTEGER_COLUMNS = (
    "num_procedures",
    "num_diagnoses",
    "prior_auth_required",
    "has_prior_auth",
    "referral_required",
    "referral_present",
    "eligibility_verified",
    "is_in_network",
    "missing_documentation_flag",
    "days_to_submit",
)
CLAIM_TYPES = {
    **dict.fromkeys(TEXT_COLUMNS, "string"),
    **dict.fromkeys(AMOUNT_COLUMNS, "double"),
    **dict.fromkeys(INTEGER_COLUMNS, "int"),
    "service_month": "string",
}
HISTORY_TYPES = CLAIM_TYPES | {
    "split": "string",
    "is_denied": "int",
    "denial_reason": "string",
}


def nan_to_null(table: str) -> str:
    replacements = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in AMOUNT_COLUMNS
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def flag(condition: str) -> str:
    return f"coalesce({condition}, false)::INT"


def count_where(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def quantile(column: str, level: float) -> str:
    """Build a quantile aggregate that, unlike ``quantile_cont``, is exact between equal values."""
    position = f"({level}::DOUBLE * (count({column}) - 1))"
    lower, upper = (
        f"list_sort(list({column}))[{round_fn}{position}::BIGINT + 1]"
        for round_fn in ("floor", "ceil")
    )
    return f"({lower} + ({upper} - {lower}) * ({position} - floor{position}))"


def risk_tier_expr(probability: str) -> str:
    return f"""CASE WHEN {probability} >= 0.75 THEN 'High Risk'
        WHEN {probability} >= 0.5 THEN 'Moderate Risk' ELSE 'Low Risk' END"""


def extract_month_part(group: int) -> str:
    pattern = "^([0-9]{4})-(0?[1-9]|1[0-2])$"
    return f"nullif(regexp_extract(service_month, '{pattern}', {group}), '')"


HISTORY = nan_to_null("claims_history")
CURRENT = nan_to_null("current_claims")
TRAIN = f"(SELECT * FROM {HISTORY} WHERE split = 'train')"

_MARKUP_RATIO = "total_billed / greatest(expected_payment, 1)"
RISK_RULES = {
    "auth": (AUTH_GAP, "'prior authorization required but not on file'"),
    "referral": (REF_GAP, "'referral required but not present'"),
    "eligibility": (ELIG_GAP, "'patient eligibility not verified'"),
    "network": (NETWORK_GAP, "'provider out of network for this payer'"),
    "documentation": (
        DOCUMENTATION_GAP,
        "'required documentation appears incomplete or missing'",
    ),
    "late": (
        "days_to_submit > 30",
        "printf('submitted late (%d days after service)', days_to_submit)",
    ),
    "cost": (
        f"expected_payment IS NOT NULL AND {_MARKUP_RATIO} > 2",
        f"printf('billed amount is %.1fx the expected payment', {_MARKUP_RATIO})",
    ),
}
_RISK_DESCRIPTIONS = ", ".join(
    f"if({condition}, {description}, NULL)"
    for condition, description in RISK_RULES.values()
)
RISK_COLUMNS = f"""
    {" + ".join(flag(condition) for condition, _ in RISK_RULES.values())} AS driver_count,
    coalesce(nullif(concat_ws('; ', {_RISK_DESCRIPTIONS}), ''), 'no major administrative gaps identified')
        AS top_risk_factors"""

LATEST_VERSIONS = """(
    SELECT * FROM claim_feed WHERE claim_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY claim_id ORDER BY changed_at DESC NULLS LAST, feed_id DESC) = 1)"""

LATEST_DECISIONS = """(
    SELECT * FROM claim_decisions WHERE is_denied IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY claim_id ORDER BY decided_at DESC NULLS LAST, decision_id DESC) = 1)"""
