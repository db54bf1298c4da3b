"""DuckDB SQL for site boilerplate removal."""

TEXTS_WITHOUT_BOILERPLATE = """
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
),
trimmed AS (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare FROM lines),
hosts AS (SELECT source, count(*) AS host_pages FROM documents GROUP BY source),
counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, bare) AS n_pages FROM trimmed
),
judged AS (
    SELECT c.*, bare <> '' AND n_pages >= 3 AND 100 * n_pages > host_pages AS removed
    FROM counted c JOIN hosts h ON c.source IS NOT DISTINCT FROM h.source
),
rebuilt AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed), '') AS text,
           count(*) FILTER (removed) AS n_removed
    FROM judged GROUP BY doc_id
)
SELECT d.doc_id, d.source, r.text, coalesce(r.n_removed, 0) AS n_lines_removed
FROM documents d LEFT JOIN rebuilt r USING (doc_id)
"""
