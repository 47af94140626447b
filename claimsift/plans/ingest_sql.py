"""DuckDB SQL equivalents of the jobs in ``ingest``."""

from claimsift.plans.common_sql import HISTORY_TYPES

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_NULL_MARKERS = "('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null')"
_DECIMAL_PATTERN = r"'-?[0-9]+(\.[0-9]+)?'"
_WHOLE_NUMBER_PATTERN = r"'-?[0-9]+(\.0+)?'"

_SPLIT_LINES = rf"""
trimmed AS (
    SELECT file_name, line_no, regexp_replace(raw_line, '\r$', '') AS text FROM claim_csv_lines),
lines AS (
    SELECT file_name, line_no,
        if(regexp_full_match(text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*'),
            [if(f[1] = '"', replace(f[2:-3], '""', '"'), left(f, -1))
                FOR f IN regexp_extract_all(text || ',', '{_FIELD_PATTERN},')],
            NULL) AS fields
    FROM trimmed WHERE text <> ''),
headers AS (SELECT file_name, fields AS names FROM lines WHERE line_no = 1)"""


def _is_invalid_number(column: str, dtype: str) -> str:
    if dtype == "double":
        return f"NOT regexp_full_match({column}, {_DECIMAL_PATTERN})"
    in_int_range = f"try_cast({column} AS DOUBLE) BETWEEN -2147483648 AND 2147483647"
    return (
        f"NOT (regexp_full_match({column}, {_WHOLE_NUMBER_PATTERN}) AND {in_int_range})"
    )


_HAS_INVALID_NUMBER = " OR ".join(
    _is_invalid_number(name, dtype)
    for name, dtype in HISTORY_TYPES.items()
    if dtype != "string"
)

PARSED_LINES = f"""
WITH {_SPLIT_LINES},
shaped AS (
    SELECT *, [if(f IN {_NULL_MARKERS}, NULL, f) FOR f IN fields] AS cells
    FROM lines LEFT JOIN headers USING (file_name) WHERE line_no > 1),
named AS (
    SELECT file_name, line_no, coalesce(len(fields) = len(names), false) AS fits,
        {", ".join(f"cells[list_position(names, '{name}')] AS {name}" for name in HISTORY_TYPES)}
    FROM shaped),
judged AS (
    SELECT *, CASE
        WHEN NOT fits THEN 'shape'
        WHEN {_HAS_INVALID_NUMBER} THEN 'number'
        WHEN claim_id IS NULL THEN 'no_id' END AS problem
    FROM named)
SELECT file_name, line_no, problem,
    {", ".join(f"if(problem IS NULL, {name}, NULL)::{dtype} AS {name}" for name, dtype in HISTORY_TYPES.items())}
FROM judged"""

INFERRED_TYPES = f"""
WITH {_SPLIT_LINES},
header_columns AS (
    SELECT file_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_no
    FROM headers),
used AS (
    SELECT file_name, fields FROM lines JOIN headers USING (file_name)
    WHERE len(fields) = len(names) AND fields <> names),
cells AS (
    SELECT *, if(fields[column_no] IN {_NULL_MARKERS}, NULL, fields[column_no]) AS cell
    FROM header_columns LEFT JOIN used USING (file_name))
SELECT file_name, column_name, column_no, count(fields) AS data_lines, count(cell) AS non_null,
    CASE WHEN count(cell) = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(cell, {_DECIMAL_PATTERN})) THEN 'double'
        ELSE 'string' END AS inferred_type
FROM cells GROUP BY ALL"""
