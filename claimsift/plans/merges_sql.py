"""DuckDB SQL equivalents of the jobs in ``merges`` on their first run."""

from claimsift.plans.common_sql import CLAIM_TYPES, LATEST_DECISIONS, LATEST_VERSIONS

_CLAIM_COLUMNS = ", ".join(CLAIM_TYPES)

CORRECTED_BATCH = f"""
WITH latest AS {LATEST_VERSIONS}
SELECT {_CLAIM_COLUMNS}, feed_id,
    if(claim_id IN (SELECT claim_id FROM current_claims), 'updated', 'inserted') AS merge_action
FROM latest
UNION ALL SELECT {_CLAIM_COLUMNS}, NULL, 'kept' FROM current_claims ANTI JOIN latest USING (claim_id)"""

MERGED_HISTORY = f"""
WITH latest AS {LATEST_DECISIONS}, history AS (SELECT DISTINCT * FROM claims_history)
SELECT *, 'kept' AS merge_action FROM history ANTI JOIN latest USING (claim_id)
UNION ALL
SELECT {_CLAIM_COLUMNS}, split, latest.is_denied, latest.denial_reason, 'updated'
FROM history JOIN latest USING (claim_id)
UNION ALL
SELECT {_CLAIM_COLUMNS}, 'train', is_denied, denial_reason, 'inserted'
FROM current_claims JOIN latest USING (claim_id) ANTI JOIN history USING (claim_id)"""
