"""DuckDB SQL equivalents of the scoring jobs in ``stored_models``."""

from claimsift.plans.common_sql import risk_tier_expr
from claimsift.plans.evaluation_sql import short_scorecards_query
from claimsift.plans.features_sql import (
    BATCH_MATRIX,
    BATCH_MATRIX_WITH_TRAIN_PROFILE,
    HISTORY_MATRIX,
)
from claimsift.plans.queue_sql import flagged


def tree_scores_query(matrix: str, models: tuple[str, ...] = ("saved_boost",)) -> str:
    """Build a query that scores each distinct claim by traversing the stored models' trees."""
    return f"""(
    WITH RECURSIVE
    distinct_rows AS MATERIALIZED (SELECT DISTINCT * FROM {matrix}),
    cells AS MATERIALIZED (
        SELECT claim_id, feature, x FROM (
            UNPIVOT distinct_rows ON COLUMNS(* EXCLUDE (claim_id, split, is_denied))
            INTO NAME feature VALUE x)),
    walk AS (
        SELECT claim_id, unnest((
            SELECT list(DISTINCT tree_id) FROM saved_trees WHERE model_name IN {list(models)}
        )) AS node_id
        FROM distinct_rows
        UNION ALL
        SELECT claim_id, if(x <= threshold, left_id, right_id)
        FROM walk JOIN saved_trees USING (node_id) JOIN cells USING (claim_id, feature)
        WHERE is_leaf = 0),
    totals AS (
        SELECT claim_id, model_name, list_sum(list(node_value ORDER BY tree_id)) AS z,
            count(*) AS trees
        FROM walk JOIN saved_trees USING (node_id) WHERE is_leaf = 1 GROUP BY 1, 2)
    SELECT claim_id, split, is_denied, model_name,
        if(model_name = 'saved_boost', 1 / (1 + exp(-z)), z / trees) AS score
    FROM totals JOIN distinct_rows USING (claim_id))"""


_BATCH_SCORES = f"(SELECT claim_id, score AS denial_probability FROM {tree_scores_query(BATCH_MATRIX)})"
SCORED_BATCH = f"SELECT * EXCLUDE threshold FROM {flagged(_BATCH_SCORES)}"

SCORE_SHIFT = f"""
SELECT claim_id, denial_probability AS batch_probability, score AS train_probability,
    {risk_tier_expr("denial_probability")} AS batch_tier, {risk_tier_expr("score")} AS train_tier
FROM {_BATCH_SCORES} JOIN {tree_scores_query(BATCH_MATRIX_WITH_TRAIN_PROFILE)} USING (claim_id)"""

_HELD_OUT_MATRIX = f"(FROM {HISTORY_MATRIX} WHERE split <> 'train')"
BACK_TEST = short_scorecards_query(
    tree_scores_query(_HELD_OUT_MATRIX, ("saved_boost", "saved_forest")),
    "model_name, split",
)
