"""Reference DuckDB SQL used to validate the corpus queries in tests."""

EXACT_DUPLICATES_SQL = """
WITH normalised AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS digest
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY digest) AS keep_id,
       count(*) OVER (PARTITION BY digest) AS group_size,
       row_number() OVER (PARTITION BY digest ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       digest AS text_sha256
FROM normalised
"""
