"""DuckDB SQL equivalents of the jobs in ``queue``."""

from claimsift.plans.common_sql import (
    CLAIM_TYPES,
    CURRENT,
    RISK_COLUMNS,
    count_where,
    quantile,
    risk_tier_expr,
)
from claimsift.plans.evaluation_sql import labelled_scores_query


def flagged(batch: str) -> str:
    """Build a query adding risk tiers and flagging the top quartile by ``denial_probability``."""
    return f"""(
    WITH batch AS MATERIALIZED {batch}
    SELECT *, (denial_probability >= threshold)::INT AS predicted_denial,
        {risk_tier_expr("denial_probability")} AS risk_tier
    FROM (
        SELECT *, (SELECT {quantile("denial_probability", 0.75)} FROM batch) AS threshold
        FROM batch))"""


_FLAGGED = flagged(f"""(
    SELECT DISTINCT claims.*, score AS denial_probability
    FROM {CURRENT} claims JOIN model_scores USING (claim_id)
    WHERE model_name = 'depthboost_tuned')""")

REVIEW_QUEUE = f"""
SELECT claim_id, row_number() OVER (ORDER BY denial_probability DESC, claim_id) AS queue_rank,
    denial_probability, predicted_denial, risk_tier
FROM {_FLAGGED}"""

_CSV_ROUND_TRIP_COLUMNS = ", ".join(
    f"nullif({name}, '') AS {name}" if dtype == "string" else name
    for name, dtype in CLAIM_TYPES.items()
)
EXPORTED_CLAIMS = f"""
SELECT {_CSV_ROUND_TRIP_COLUMNS}, denial_probability, predicted_denial, risk_tier FROM {_FLAGGED}"""

FLAGS_AT_BOTH_THRESHOLDS = f"""
SELECT claim_id, denial_probability, validation_threshold, threshold AS batch_threshold,
    (denial_probability >= validation_threshold - 1e-12)::INT AS flag_at_validation,
    (denial_probability >= threshold - 1e-12)::INT AS flag_at_batch
FROM (
    SELECT *, (
        SELECT {quantile("score", 0.75)} FROM {labelled_scores_query("validation")}
        WHERE model_name = 'depthboost_tuned') AS validation_threshold
    FROM {_FLAGGED})"""

WORKLOAD = f"""
SELECT payer_id, risk_tier, count(*) AS claims, {count_where("predicted_denial = 1")} AS flagged,
    sum(denial_probability) AS expected_denials,
    coalesce(sum(denial_probability * expected_payment), 0) AS payment_at_risk
FROM {_FLAGGED} GROUP BY 1, 2"""

RISK_DRIVERS = f"SELECT claim_id, {RISK_COLUMNS} FROM {CURRENT}"
