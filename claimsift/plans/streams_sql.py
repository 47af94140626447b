"""DuckDB SQL equivalents of the jobs in ``streams`` after all available input is processed."""

from claimsift.plans.common_sql import (
    AUTH_GAP,
    DOCUMENTATION_GAP,
    ELIG_GAP,
    LATEST_DECISIONS,
    LATEST_VERSIONS,
    NETWORK_GAP,
    REF_GAP,
    RISK_COLUMNS,
    count_where,
    quantile,
    risk_tier_expr,
    nan_to_null,
)
from claimsift.plans.features_sql import (
    HISTORY_MATRIX,
    TRAIN_PROFILE,
    feature_matrix_query,
)
from claimsift.plans.queue_sql import REVIEW_QUEUE
from claimsift.plans.stored_models_sql import tree_scores_query

_VERSIONS = "(SELECT DISTINCT * FROM claim_feed WHERE claim_id IS NOT NULL)"

# Use feed_id as the claim_id so that each version is scored as a separate claim.
_VERSIONS_AS_CLAIMS = f"""(
    SELECT * REPLACE (feed_id::VARCHAR AS claim_id), 'feed' AS split, NULL::INT AS is_denied
    FROM {nan_to_null(_VERSIONS)})"""
_VALIDATION_SCORES = tree_scores_query(
    f"(FROM {HISTORY_MATRIX} WHERE split = 'validation')"
)

FEED_SCORES = f"""
SELECT feed_id, versions.claim_id, score AS denial_probability,
    (score >= (SELECT {quantile("score", 0.75)} FROM {_VALIDATION_SCORES}) - 1e-12)::INT
        AS predicted_denial,
    {risk_tier_expr("score")} AS risk_tier
FROM {_VERSIONS} versions
JOIN {tree_scores_query(feature_matrix_query(_VERSIONS_AS_CLAIMS, TRAIN_PROFILE))} scores
    ON scores.claim_id = feed_id::VARCHAR"""

WORKLIST = f"""
SELECT claim_id, feed_id, changed_at, payer_id, versions, {RISK_COLUMNS}
FROM {nan_to_null(LATEST_VERSIONS)}
JOIN (SELECT claim_id, count(*) AS versions FROM {_VERSIONS} GROUP BY 1) USING (claim_id)
WHERE driver_count > 0"""

FEED_PROFILE = f"""
SELECT payer_id, count(*) AS payer_claim_vol, avg(total_billed) AS payer_avg_billed,
    avg(expected_payment) AS payer_avg_expected, avg(days_to_submit) AS payer_avg_days_to_submit,
    avg(prior_auth_required) AS payer_auth_req_rate, avg(referral_required) AS payer_ref_req_rate
FROM {nan_to_null(LATEST_VERSIONS)} WHERE payer_id IS NOT NULL GROUP BY 1"""

DAILY_GAP_COUNTS = f"""
SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_day, payer_type, count(*) AS versions,
    {count_where(AUTH_GAP)} AS auth_gaps, {count_where(REF_GAP)} AS ref_gaps,
    {count_where(ELIG_GAP)} AS elig_gaps, {count_where(NETWORK_GAP)} AS network_gaps,
    {count_where(DOCUMENTATION_GAP)} AS documentation_gaps,
    {count_where("epoch_us(received_at) - epoch_us(changed_at) > 86400000000")} AS late_versions
FROM {_VERSIONS} WHERE changed_at IS NOT NULL GROUP BY 1, 2"""

REALIZED_CAPTURE = f"""
SELECT risk_tier, predicted_denial, count(*) AS claims, count(is_denied) AS decided,
    {count_where("is_denied = 1")} AS denials, denials / nullif(decided, 0) AS denial_rate,
    denials / nullif(sum(denials) OVER (), 0) AS denial_share
FROM ({REVIEW_QUEUE}) LEFT JOIN {LATEST_DECISIONS} USING (claim_id) GROUP BY 1, 2"""
