"""DuckDB SQL equivalent of the class weight calculation in ``resampling``."""

from claimsift.plans.common_sql import TRAIN

CLASS_WEIGHTS = f"""
SELECT is_denied, count(*) AS row_count, row_count / sum(row_count) OVER () AS class_share,
    sum(row_count) OVER () / (2 * row_count) AS balanced_weight,
    if(is_denied = 0, 1, (sum(row_count) OVER () - row_count) / row_count) AS boost_weight
FROM {TRAIN} GROUP BY is_denied"""
