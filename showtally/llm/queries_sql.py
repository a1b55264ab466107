"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

EXACT_COPIES = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WHERE doc_id IS NOT NULL
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

BOILERPLATE_LINES = """
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source, text,
           string_split(coalesce(text, ''), chr(10)) AS pieces
    FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT row_no, source, unnest(pieces) AS line, unnest(range(len(pieces))) AS line_no
        FROM numbered
    )
), verdicts AS (
    SELECT content, content <> '' AND count(DISTINCT source) >= 5 AS is_boilerplate
    FROM lines GROUP BY content
), cleaned AS (
    SELECT row_no,
           string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_boilerplate) AS kept,
           count(*) AS n_lines,
           count(*) FILTER (is_boilerplate) AS n_removed
    FROM lines JOIN verdicts USING (content) GROUP BY row_no
)
SELECT doc_id, source, CASE WHEN text IS NOT NULL THEN coalesce(kept, '') END AS text,
       n_lines::INTEGER AS n_lines, n_removed::INTEGER AS n_removed
FROM numbered JOIN cleaned USING (row_no)
"""
