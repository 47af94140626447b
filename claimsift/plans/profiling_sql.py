"""DuckDB SQL equivalents of the jobs in ``profiling``."""

from claimsift.plans.common_sql import (
    AMOUNT_COLUMNS,
    AUTH_GAP,
    CLAIM_TYPES,
    CURRENT,
    ELIG_GAP,
    HISTORY,
    HISTORY_TYPES,
    NETWORK_GAP,
    REF_GAP,
    RISK_RULES,
    TRAIN,
    INTEGER_COLUMNS,
    count_where,
    flag,
    quantile,
)

_GAP_COUNT = " + ".join(map(flag, (AUTH_GAP, REF_GAP, ELIG_GAP, NETWORK_GAP)))
_TRAIN_CTE = f"train AS (SELECT *, missing_documentation_flag + {_GAP_COUNT} AS n_cf FROM {TRAIN})"
_DENIAL_AGGREGATES = f"""count(is_denied) AS row_count, {count_where("is_denied = 1")} AS denials,
    avg(is_denied) AS denial_rate"""
_SEGMENTS_CTE = f"""segments AS (
    UNPIVOT (SELECT payer_id, payer_type, visit_type, is_denied FROM {TRAIN})
    ON payer_type, visit_type INTO NAME dimension VALUE segment)"""

KEY_FINDINGS = f"""
WITH {_TRAIN_CTE},
types AS (
    SELECT payer_type, avg(is_denied) AS rate FROM train WHERE payer_type IS NOT NULL GROUP BY 1)
SELECT count(DISTINCT claim_id) AS train_claims, {count_where("is_denied = 1")} AS denied_rows,
    (SELECT payer_type FROM types ORDER BY rate DESC, payer_type LIMIT 1) AS highest_payer_type,
    (SELECT max(rate) FROM types) AS highest_rate,
    (SELECT payer_type FROM types ORDER BY rate, payer_type LIMIT 1) AS lowest_payer_type,
    (SELECT min(rate) FROM types) AS lowest_rate,
    coalesce(avg(is_denied) FILTER (n_cf = 0), 0) AS rate_no_gap,
    avg(is_denied) FILTER (n_cf >= 3) AS rate_3plus_gaps,
    avg(is_denied) FILTER {AUTH_GAP} AS rate_auth_gap,
    avg(is_denied) FILTER {REF_GAP} AS rate_ref_gap,
    avg(is_denied) FILTER {ELIG_GAP} AS rate_unverified,
    avg(is_denied) FILTER {NETWORK_GAP} AS rate_out_of_network
FROM train"""

PREVIEW = "SELECT DISTINCT * FROM claims_history ORDER BY claim_id LIMIT 5"

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS column_no,
        '{dtype}' AS data_type, count(*) AS row_count, count({name}) AS non_null FROM {source}"""
    for table, source, column_types in (
        ("claims_history", HISTORY, HISTORY_TYPES),
        ("current_claims", CURRENT, CLAIM_TYPES),
    )
    for position, (name, dtype) in enumerate(column_types.items(), start=1)
)

SPLIT_SUMMARY = f"""
SELECT split, {_DENIAL_AGGREGATES}
FROM (SELECT unnest(['train', 'validation', 'test']) AS split)
LEFT JOIN claims_history USING (split) GROUP BY split
UNION ALL SELECT 'current', count(*), NULL, NULL FROM current_claims"""

REASON_COUNTS = f"""
SELECT denial_reason, count(*) AS history_rows,
    if(denial_reason IS NULL, NULL, {count_where("split = 'train' AND is_denied = 1")})
        AS train_denials
FROM claims_history GROUP BY denial_reason"""

RATE_BY_SEGMENT = f"""
WITH {_SEGMENTS_CTE}
SELECT dimension, segment, count(*) AS row_count, avg(is_denied) AS denial_rate,
    row_number() OVER (PARTITION BY dimension ORDER BY denial_rate DESC, segment)::INT AS rate_rank
FROM segments GROUP BY dimension, segment"""

RATE_BY_GAP_COUNT = f"""
WITH {_TRAIN_CTE} SELECT n_cf, {_DENIAL_AGGREGATES} FROM train WHERE n_cf IS NOT NULL GROUP BY n_cf"""

_RISK_DRIVER_NAMES = ", ".join(
    f"if({condition}, '{name}', NULL)" for name, (condition, _) in RISK_RULES.items()
)
RATE_BY_RISK_DRIVERS = f"""
WITH {_TRAIN_CTE}
SELECT coalesce(nullif(concat_ws('+', {_RISK_DRIVER_NAMES}), ''), 'none') AS drivers, {_DENIAL_AGGREGATES},
    avg(is_denied) / (SELECT nullif(avg(is_denied), 0) FROM train) AS lift
FROM train GROUP BY 1"""

OUTCOME_HISTOGRAMS = f"""
WITH {_TRAIN_CTE},
raw AS (
    SELECT 'days' AS measure, is_denied, days_to_submit::DOUBLE AS x, 200 AS top FROM train
    UNION ALL
    SELECT 'ratio', is_denied, total_billed / nullif(expected_payment + 1, 0), 5 FROM train),
clipped AS (
    SELECT measure, is_denied, least(greatest(x, 0), top) AS x FROM raw WHERE x IS NOT NULL),
ranges AS (
    SELECT measure, is_denied, count(*) AS n,
        min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM clipped GROUP BY ALL),
filled AS (
    SELECT measure, is_denied, least(39, floor((x - lo) * 40 / (hi - lo)))::INT AS bin_no,
        count(*) AS found
    FROM clipped JOIN ranges USING (measure, is_denied) GROUP BY ALL),
bins AS (SELECT *, (hi - lo) / 40 AS width, unnest(range(40))::INT AS bin_no FROM ranges)
SELECT measure, is_denied, bin_no, lo + bin_no * width AS bin_start, bin_start + width AS bin_end,
    coalesce(found, 0) AS row_count, row_count / (n * width) AS density
FROM bins LEFT JOIN filled USING (measure, is_denied, bin_no)"""

PAYER_RATE_GRID = f"""
WITH {_SEGMENTS_CTE},
cells AS (
    SELECT dimension, payer_id, segment, avg(is_denied) AS denial_rate
    FROM segments WHERE payer_id IS NOT NULL GROUP BY ALL)
SELECT dimension, payer_id, segment, denial_rate, coalesce(denial_rate, 0) AS shown_rate
FROM (SELECT DISTINCT dimension, payer_id FROM cells)
JOIN (SELECT DISTINCT dimension, segment FROM cells) USING (dimension)
LEFT JOIN cells USING (dimension, payer_id, segment)"""

NUMERIC_SUMMARY = f"WITH {_TRAIN_CTE} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(x) AS non_null, avg(x) AS mean_value,
        stddev_samp(x) AS std_value, min(x) AS min_value, {quantile("x", 0.25)} AS q25,
        {quantile("x", 0.5)} AS q50, {quantile("x", 0.75)} AS q75, max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM train)"""
    for name in (*AMOUNT_COLUMNS, *INTEGER_COLUMNS, "is_denied", "n_cf")
)
