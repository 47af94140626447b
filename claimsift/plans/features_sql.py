"""DuckDB SQL equivalents of the jobs in ``features``."""

from claimsift.plans.common_sql import (
    AMOUNT_COLUMNS,
    AUTH_GAP,
    CURRENT,
    ELIG_GAP,
    HISTORY,
    REF_GAP,
    TRAIN,
    INTEGER_COLUMNS,
    count_where,
    flag,
    extract_month_part,
)

_CATEGORIES = ("payer_id", "payer_type", "visit_type")
_CELL_KEYS = ", ".join(_CATEGORIES)
_LOOKUP_KEY = f"{_CELL_KEYS}, oon, auth_gap, ref_gap, elig_gap"


def _ratio(dividend: str, divisor: str) -> str:
    return f"{dividend} / nullif({divisor} + 0.00001::DOUBLE, 0)"


_COMPLIANCE = f"""
    {flag(AUTH_GAP)} AS auth_gap, {flag(REF_GAP)} AS ref_gap, {flag(ELIG_GAP)} AS elig_gap,
    1 - is_in_network AS oon,
    auth_gap + ref_gap + missing_documentation_flag + elig_gap AS cf_total,
    {flag("cf_total > 0")} AS cf_any, {flag("cf_total >= 2")} AS cf_multi,
    {flag("cf_total = 4")} AS cf_all4, {flag("cf_total = 0 AND oon = 0")} AS is_admin_clean"""

_FINANCIAL = f"""
    {_ratio("total_billed", "expected_payment")} AS b_e_ratio,
    total_billed - expected_payment AS e_gap,
    {_ratio("total_billed", "num_procedures")} AS cpp,
    {_ratio("total_billed", "num_diagnoses")} AS cpd,
    {_ratio("num_procedures", "num_diagnoses")} AS pd_ratio,
    pd_ratio * expected_payment AS pd_ratio_exp, pd_ratio * total_billed AS pd_ratio_bill,
    num_procedures::BIGINT + num_diagnoses AS items,
    {_ratio("total_billed", "items")} AS cost_per_item,
    {flag("b_e_ratio > 1.5")} AS hi_cost, {flag("b_e_ratio > 2")} AS vhi_cost"""

_TIMELINESS = f"""
    ln(if(days_to_submit >= 0, days_to_submit::DOUBLE + 1, NULL)) AS days_log,
    {", ".join(f"{flag(f'days_to_submit > {days}')} AS late_{days}" for days in (30, 45, 60))},
    {extract_month_part(2)}::INT AS month_num, {extract_month_part(1)}::INT AS svc_year"""

_INTERACTIONS = f"""
    auth_gap * oon AS auth_oon, auth_gap * late_45 AS auth_late,
    auth_gap * late_60 AS auth_extreme_late, oon * elig_gap AS oon_elig,
    missing_documentation_flag * late_45 AS miss_late,
    missing_documentation_flag * late_60 AS miss_extreme_late,
    hi_cost * auth_gap AS hc_auth, hi_cost * oon AS hc_oon,
    {flag("auth_gap + oon + elig_gap = 3")} AS triple_risk,
    {flag("num_procedures > 3 AND num_diagnoses <= 1")} AS overutilization_risk,
    is_admin_clean * hi_cost AS clean_but_expensive,
    {flag("expected_payment > 1000 AND num_procedures = 1")} AS high_yield_low_proc"""

_BASIC_FEATURES = f"{_COMPLIANCE}, {_FINANCIAL}, {_TIMELINESS}"

COMPLIANCE_FEATURES = f"SELECT claim_id, {_COMPLIANCE} FROM {HISTORY}"
FINANCIAL_FEATURES = f"SELECT claim_id, {_FINANCIAL} FROM {HISTORY}"
TIMELINESS_FEATURES = f"SELECT claim_id, {_TIMELINESS} FROM {HISTORY}"
INTERACTION_FEATURES = f"SELECT claim_id, {_INTERACTIONS} FROM (SELECT *, {_BASIC_FEATURES} FROM {HISTORY})"

_OUTCOME_AGGREGATES = ", ".join(
    f"{statistic}({column}) FILTER (is_denied = {label}) AS {column}_{statistic}_{outcome}"
    for column, statistics in (
        ("expected_payment", ["mean"]),
        ("num_procedures", ["min", "max"]),
        ("days_to_submit", ["min", "max", "mean"]),
    )
    for statistic in statistics
    for label, outcome in enumerate(["accepted", "rejected"])
)
OUTCOME_SUMMARY = f"""
SELECT payer_id, {_OUTCOME_AGGREGATES} FROM {TRAIN} WHERE payer_id IS NOT NULL GROUP BY payer_id"""


def _payer_profile_query(claims: str, denial_rate: str) -> str:
    return f"""
    SELECT payer_id, count(*) AS payer_claim_vol, avg(total_billed) AS payer_avg_billed,
        avg(expected_payment) AS payer_avg_expected,
        avg(days_to_submit) AS payer_avg_days_to_submit,
        avg(prior_auth_required) AS payer_auth_req_rate,
        avg(referral_required) AS payer_ref_req_rate, {denial_rate} AS payer_hist_denial_rate,
        {_ratio("payer_avg_billed", "payer_avg_expected")} AS payer_payment_ratio,
        payer_avg_billed - (payer_avg_expected + 0.00001) AS payer_payment_gap
    FROM {claims} WHERE payer_id IS NOT NULL GROUP BY payer_id"""


TRAIN_PROFILE = _payer_profile_query(TRAIN, "avg(is_denied)")

_BATCH_WITH_DENIAL_RATE = f"""{CURRENT}
    LEFT JOIN (SELECT payer_id, avg(is_denied) AS rate FROM {TRAIN} GROUP BY 1) USING (payer_id)"""
BATCH_PROFILE = f"""
SELECT payer_id, coalesce(COLUMNS(* EXCLUDE payer_id), 0)
FROM ({_payer_profile_query(_BATCH_WITH_DENIAL_RATE, "max(rate)")})"""


def _rate(keys: str, alias: str) -> str:
    return f"(SELECT {keys}, avg(is_denied) AS {alias} FROM flagged GROUP BY ALL)"


IMPORTANCES = f"""
WITH flagged AS (SELECT *, {_COMPLIANCE} FROM {TRAIN})
SELECT {_LOOKUP_KEY}, COLUMNS('_importance')
FROM {_rate(f"{_CELL_KEYS}, oon", "network_importance")}
JOIN {_rate(f"{_CELL_KEYS}, auth_gap", "auth_importance")} USING ({_CELL_KEYS})
JOIN {_rate(f"{_CELL_KEYS}, ref_gap", "ref_importance")} USING ({_CELL_KEYS})
JOIN {_rate(f"{_CELL_KEYS}, elig_gap", "elig_importance")} USING ({_CELL_KEYS})
JOIN {_rate("payer_id, payer_type", "payer_importance")} USING (payer_id, payer_type)
JOIN {_rate("payer_id, visit_type", "visit_importance")} USING (payer_id, visit_type)
WHERE oon IS NOT NULL"""

_CATEGORY_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {name} AS category, is_denied FROM {TRAIN}"
    for name in _CATEGORIES
)
_GLOBAL_RATE = f"(SELECT avg(is_denied) FROM {TRAIN})"

LABEL_CODES = f"""
SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code
FROM (SELECT DISTINCT column_name, coalesce(category, 'nan') AS category FROM ({_CATEGORY_ROWS}))"""

TARGET_ENCODING = f"""
SELECT *, (denials + 10 * global_rate) / (row_count + 10) AS target_rate
FROM (
    SELECT column_name, category, count(*) AS row_count, {count_where("is_denied = 1")} AS denials,
        {_GLOBAL_RATE} AS global_rate
    FROM ({_CATEGORY_ROWS}) WHERE category IS NOT NULL GROUP BY 1, 2)"""

_ENCODINGS = f"codes AS ({LABEL_CODES}), rates AS ({TARGET_ENCODING})"
_CODES = ", ".join(
    f"""coalesce((SELECT code FROM codes
        WHERE column_name = '{name}' AND category = coalesce({name}, 'nan')), 0) AS {name}_code"""
    for name in _CATEGORIES
)
_TARGET_RATES = ", ".join(
    f"""coalesce((SELECT target_rate FROM rates
        WHERE column_name = '{name}' AND category = {name}), {_GLOBAL_RATE}) AS te_{name}"""
    for name in _CATEGORIES
)

ENCODED_BATCH = (
    f"WITH {_ENCODINGS} SELECT claim_id, {_CODES}, {_TARGET_RATES} FROM current_claims"
)


def feature_matrix_query(claims: str, profile: str) -> str:
    """Build a query for each claim's ID, split, label and features from the given payer profile."""
    return f"""(
    WITH {_ENCODINGS},
    numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM {claims}),
    derived AS (SELECT row_no, {_BASIC_FEATURES}, {_INTERACTIONS} FROM numbered),
    wide AS (
        SELECT claim_id, split, is_denied, {_CODES}, {", ".join(AMOUNT_COLUMNS + INTEGER_COLUMNS)},
            outcomes.* EXCLUDE payer_id, derived.* EXCLUDE row_no, profile.* EXCLUDE payer_id,
            importances.* EXCLUDE ({_LOOKUP_KEY}), {_TARGET_RATES}
        FROM numbered JOIN derived USING (row_no)
        LEFT JOIN ({OUTCOME_SUMMARY}) outcomes USING (payer_id)
        LEFT JOIN ({profile}) profile USING (payer_id)
        LEFT JOIN ({IMPORTANCES}) importances USING ({_LOOKUP_KEY}))
    SELECT claim_id, split, is_denied, coalesce(COLUMNS(* EXCLUDE (
        claim_id, split, is_denied, num_procedures_min_accepted, num_procedures_min_rejected,
        cf_all4, late_60, svc_year, auth_late, auth_extreme_late, miss_extreme_late, triple_risk,
        overutilization_risk))::DOUBLE, 0)
    FROM wide)"""


_LABELLED = f"(SELECT * FROM {HISTORY} WHERE split IN ('train', 'validation', 'test'))"
_UNLABELLED = f"(SELECT *, 'current' AS split, NULL::INT AS is_denied FROM {CURRENT})"
HISTORY_MATRIX = feature_matrix_query(_LABELLED, TRAIN_PROFILE)
BATCH_MATRIX = feature_matrix_query(_UNLABELLED, BATCH_PROFILE)
BATCH_MATRIX_WITH_TRAIN_PROFILE = feature_matrix_query(_UNLABELLED, TRAIN_PROFILE)
FEATURE_MATRIX = (
    f"SELECT * FROM {HISTORY_MATRIX} UNION ALL SELECT * FROM {BATCH_MATRIX}"
)


def _count_unseen(column: str) -> str:
    train_values = f"(SELECT {column} FROM {TRAIN} WHERE {column} IS NOT NULL)"
    return count_where(f"{column} IS NOT NULL AND {column} NOT IN {train_values}")


UNSEEN_AUDIT = f"""
WITH claims AS (
    SELECT *, {_COMPLIANCE} FROM (FROM claims_history UNION ALL BY NAME FROM {_UNLABELLED}))
SELECT split, count(claim_id) AS row_count, {_count_unseen("payer_id")} AS unseen_payer,
    {_count_unseen("payer_type")} AS unseen_payer_type, {_count_unseen("visit_type")} AS unseen_visit_type,
    count(claim_id) FILTER (payer_id || payer_type || visit_type IS NULL) AS null_category,
    count(claim_id) FILTER (payer_importance IS NULL) AS no_importances
FROM (SELECT unnest(['validation', 'test', 'current']) AS split)
LEFT JOIN claims USING (split) LEFT JOIN ({IMPORTANCES}) USING ({_LOOKUP_KEY})
GROUP BY split"""
