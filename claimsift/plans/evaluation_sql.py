"""DuckDB SQL equivalents of the jobs in ``evaluation``."""

from claimsift.plans.common_sql import (
    count_where,
    extract_month_part,
    quantile,
    risk_tier_expr,
)

_DENIAL_COUNT = count_where("is_denied = 1")
_FAMILIES = "['linear', 'forest', 'leafboost', 'depthboost']"
_VARIANTS = "['base', 'tuned', 'smote']"
_CANDIDATE_MODELS = """['forest_tuned', 'leafboost_tuned', 'depthboost_tuned',
    'forest_smote', 'leafboost_smote', 'depthboost_smote']"""


def labelled_scores_query(*splits: str) -> str:
    return f"""(
    SELECT DISTINCT model_name, score, claims_history.*
    FROM model_scores JOIN claims_history USING (claim_id) WHERE split IN {list(splits)})"""


def _ranked_scores_query(scores: str, keys: str) -> str:
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY score DESC, claim_id) AS score_rank,
        count(*) OVER (PARTITION BY {keys}) AS n,
        avg(is_denied) OVER (PARTITION BY {keys} ORDER BY score DESC) AS precision_here,
        rank() OVER (PARTITION BY {keys} ORDER BY score)
            + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS mid_rank
    FROM {scores})"""


def scorecards_query(scores: str, keys: str) -> str:
    """Build a query for per-group metrics. ROC-AUC uses the Mann-Whitney rank sum of denials."""
    return f"""
    SELECT {keys}, count(*) AS claims, {_DENIAL_COUNT} AS denials,
        sum(is_denied) FILTER (score_rank <= ceil(n / 4)) / (denials + 1e-9) AS recall_at_k,
        avg(is_denied) FILTER (score_rank <= ceil(n / 4)) AS precision_at_k,
        precision_at_k / (denials / claims + 1e-9) AS lift_at_k,
        (sum(mid_rank * is_denied) - denials * (denials + 1) / 2)
            / nullif(denials * (claims - denials), 0) AS roc_auc,
        coalesce(avg(precision_here) FILTER (is_denied = 1), 0) AS average_precision,
        avg((score - is_denied) ** 2) AS brier
    FROM {_ranked_scores_query(scores, keys)} GROUP BY {keys}"""


def short_scorecards_query(scores: str, keys: str) -> str:
    return f"""
    SELECT * EXCLUDE (precision_at_k, lift_at_k, average_precision)
    FROM ({scorecards_query(scores, keys)})"""


_TEST = labelled_scores_query("test")
_VALIDATION = labelled_scores_query("validation")

TOP_FRACTION = f"""
SELECT model_name, claim_id, score, score_rank, is_denied
FROM {_ranked_scores_query(_TEST, "model_name")} WHERE score_rank <= ceil(n / 4)"""

CAPACITY_THRESHOLDS = f"""
WITH scores AS {labelled_scores_query("validation", "test")},
thresholds AS (
    SELECT model_name, split, {quantile("score", 0.75)} AS threshold FROM scores GROUP BY 1, 2)
SELECT model_name, split, count(*) AS claims, threshold, ceil(claims / 4)::BIGINT AS capacity,
    {count_where("score >= threshold")} AS flagged
FROM scores JOIN thresholds USING (model_name, split) GROUP BY model_name, split, threshold"""

MODEL_SCORECARDS = scorecards_query(_TEST, "model_name")

PAYER_SCORECARDS = short_scorecards_query(
    f"(FROM {_TEST} WHERE payer_id IS NOT NULL)", "model_name, payer_id"
)

CAPACITY_CURVE = f"""
SELECT model_name, capacity_pct, ceil(capacity_pct / 100 * n)::BIGINT AS reviewed,
    {count_where("is_denied = 1 AND score_rank <= ceil(capacity_pct / 100 * n)")} AS captured,
    captured / ({_DENIAL_COUNT} + 1e-9) AS recall_at_k, captured / reviewed AS precision_at_k,
    precision_at_k / (avg(is_denied) + 1e-9) AS lift_at_k
FROM (SELECT *, unnest(range(5, 101, 5))::INT AS capacity_pct FROM {_ranked_scores_query(_TEST, "model_name")})
GROUP BY model_name, capacity_pct, n"""

THRESHOLD_CURVES = f"""
SELECT DISTINCT model_name, score AS cutoff, count(*) OVER downward AS flagged,
    (sum(is_denied) OVER downward)::BIGINT AS captured, captured / flagged AS precision_score,
    captured / nullif(sum(is_denied) OVER whole, 0) AS recall_score,
    (flagged - captured) / nullif(sum(1 - is_denied) OVER whole, 0) AS false_positive_rate
FROM {_TEST}
WINDOW whole AS (PARTITION BY model_name),
    downward AS (PARTITION BY model_name ORDER BY score DESC)"""

TIER_CALIBRATION = f"""
SELECT model_name, {risk_tier_expr("score")} AS risk_tier, count(*) AS claims, {_DENIAL_COUNT} AS denials,
    avg(score) AS mean_score, denials / claims AS denial_rate,
    denials / nullif(sum(denials) OVER (PARTITION BY model_name), 0) AS denial_share
FROM {_TEST} GROUP BY 1, 2"""

_FLAGGED = f"""(
    SELECT *, (score >= threshold - 1e-12)::INT AS predicted
    FROM {_TEST} JOIN (
        SELECT model_name, {quantile("score", 0.75)} AS threshold FROM {_VALIDATION} GROUP BY 1
    ) USING (model_name))"""

CLASSIFICATION_REPORTS = f"""
WITH classes AS (
    SELECT model_name, label::VARCHAR AS report_row,
        coalesce(avg((is_denied = label)::INT) FILTER (predicted = label), 0) AS precision_score,
        coalesce(avg((predicted = label)::INT) FILTER (is_denied = label), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
            AS f1_score,
        {count_where("is_denied = label")} AS support, avg((predicted = is_denied)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS label FROM {_FLAGGED}) GROUP BY model_name, label)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg(COLUMNS('_score')), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', sum(COLUMNS('_score') * support) / sum(support),
    sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name"""

MONTHLY_CAPTURE = f"""
SELECT model_name,
    coalesce({extract_month_part(1)} || '-' || lpad({extract_month_part(2)}, 2, '0'), 'unknown') AS service_period,
    count(*) AS claims, {_DENIAL_COUNT} AS denials, {count_where("predicted = 1")} AS flagged,
    {count_where("predicted = 1 AND is_denied = 1")} AS captured,
    captured / nullif(denials, 0) AS capture_rate
FROM {_FLAGGED} GROUP BY 1, 2"""

LEADERBOARD = f"""
SELECT model_name, claims, recall_at_k, roc_auc,
    row_number() OVER (ORDER BY recall_at_k DESC, model_name)::INT AS model_rank
FROM ({scorecards_query(_VALIDATION, "model_name")})"""

BEST_VARIANTS = f"""
SELECT split_part(model_name, '_', 1) AS family, split_part(model_name, '_', 2) AS variant,
    recall_at_k
FROM ({LEADERBOARD})
WHERE family IN {_FAMILIES} AND variant IN {_VARIANTS} AND model_name = family || '_' || variant
QUALIFY row_number() OVER (
    PARTITION BY family ORDER BY recall_at_k DESC, list_position({_VARIANTS}, variant)) = 1"""

_COHORT_COUNTS = f"{count_where('predicted = 0')} AS missed, {count_where('predicted = 1')} AS captured"
_CAPTURE_RATES = f"""(
    SELECT model_name, threshold, count(*) AS denials, {_COHORT_COUNTS}, avg(predicted) AS capture_rate
    FROM {_FLAGGED} WHERE is_denied = 1 GROUP BY 1, 2)"""

FINALISTS = f"""
SELECT family, model_name, recall_at_k AS validation_recall, threshold, capture_rate,
    (row_number() OVER (ORDER BY capture_rate DESC, list_position({_FAMILIES}, family)) = 1)::INT
        AS is_champion
FROM ({BEST_VARIANTS}) JOIN {_CAPTURE_RATES} ON model_name = family || '_' || variant"""

MODEL_COMPARISON = f"""
SELECT model_name, threshold, denials, captured, missed, capture_rate,
    (row_number() OVER (ORDER BY capture_rate DESC, list_position({_CANDIDATE_MODELS}, model_name)) = 1)::INT
        AS is_champion
FROM {_CAPTURE_RATES} WHERE model_name IN {_CANDIDATE_MODELS}"""

_CHAMPION_DENIALS = f"""(
    SELECT * FROM {_FLAGGED} WHERE is_denied = 1
        AND model_name = (SELECT model_name FROM ({MODEL_COMPARISON}) WHERE is_champion = 1))"""

CAPTURE_BY_REASON = f"""
SELECT denial_reason, {_COHORT_COUNTS},
    round_even(captured / (captured + missed) * 100 * 10, 0) / 10 AS capture_pct
FROM {_CHAMPION_DENIALS} WHERE denial_reason IS NOT NULL GROUP BY 1"""

MISSED_DENIALS = f"""
SELECT claim_id, payer_id, payer_type, visit_type, denial_reason, model_name, score,
    row_number() OVER (ORDER BY score DESC, claim_id) AS miss_rank
FROM {_CHAMPION_DENIALS} WHERE predicted = 0"""

_COHORT_SHARES = ", ".join(
    f"""round_even({cohort} / greatest(sum({cohort}) OVER (PARTITION BY dimension), 1) * 1000, 0)
        / 1000 AS {cohort}_share"""
    for cohort in ("missed", "captured")
)
COHORT_MIX = f"""
SELECT *, {_COHORT_SHARES} FROM (
    SELECT dimension, segment, {_COHORT_COUNTS}
    FROM (UNPIVOT {_CHAMPION_DENIALS} ON payer_type, visit_type INTO NAME dimension VALUE segment)
    GROUP BY 1, 2)"""
