"""DuckDB reference queries for the parts of the :mod:`.queries` results that can be expressed in SQL."""

_LOWERCASED_CTE = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)"""

EXACT_DUPLICATE_GROUPS = f"""{_LOWERCASED_CTE}
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM folded WINDOW equal AS (PARTITION BY text)
"""

NEAR_DUPLICATE_GROUPS = rf"""{_LOWERCASED_CTE.replace("WITH", "WITH RECURSIVE")},
split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM folded),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 3, 1) + 1)]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM folded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY a, b
),
links AS (
    SELECT a, b FROM shared JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * common >= 80 * (one.n + other.n - common)
),
reach AS (SELECT doc_id, doc_id AS reached FROM folded UNION SELECT doc_id, b FROM reach JOIN links ON a = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""
