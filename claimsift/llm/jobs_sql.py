"""Equivalent DuckDB queries for the corpus jobs whose results can be fully expressed in SQL."""


def _words_sql(text_expr: str, pattern: str = r"[^\x20\x09-\x0D]+") -> str:
    return f"regexp_extract_all(coalesce({text_expr}, ''), '{pattern}')"


def _ascii_lower_sql(text_expr: str) -> str:
    return f"translate({text_expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _alnum_words_sql(table: str, key: str) -> str:
    return f"""(SELECT {key}, {_words_sql("lower(text)", r"[\pL\pN]+")} AS w FROM {table})"""


def _shingles_sql(words_table: str, key: str) -> str:
    return f"""
    SELECT DISTINCT {key},
        unnest([array_to_string(w[i : i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)])
            AS shingle
    FROM {words_table}"""


BENCHMARK_LEAKS = f"""
WITH item_words AS (
    SELECT *, least(len(w), 5) AS width
    FROM {_alnum_words_sql("benchmark", "item_id")}
    WHERE len(w) > 0
), doc_words AS (
    FROM {_alnum_words_sql("documents", "doc_id")}, (SELECT DISTINCT width FROM item_words)
), items AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS item_shingles
    FROM ({_shingles_sql("item_words", "item_id")})
)
SELECT doc_id, item_id, item_shingles, count(*) AS shared_shingles,
    count(*) / item_shingles AS containment
FROM ({_shingles_sql("doc_words", "doc_id")}) JOIN items USING (shingle)
GROUP BY doc_id, item_id, item_shingles
HAVING 100 * count(*) >= 75 * item_shingles
"""

ARCHIVE_RECORDS = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
        min(page_id) OVER (PARTITION BY payload) AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
), linked AS (
    SELECT *, if(payload_bytes >= 100, nullif(original, page_id), NULL) AS refers_to FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i : i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))])
            AS shingle
    FROM (SELECT doc_id, {_words_sql(_ascii_lower_sql("text"))} AS w FROM documents)
    WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
), reached (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, min(origin) AS component_id, min(origin) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
