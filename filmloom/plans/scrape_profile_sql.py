"""DuckDB reference queries for the jobs in `scrape_profile`."""

from filmloom.plans.scrape_sql import FIRST_SCRAPE_CTES

RECORD_KEY_PROFILE = f"""{FIRST_SCRAPE_CTES}
SELECT field, kind, count(*) AS n_records, count(*) FILTER (verdict = 'film') AS n_films
FROM entries JOIN verdicts USING (pos) GROUP BY field, kind
"""

FILMS_WITH_FIELD = f"""{FIRST_SCRAPE_CTES}
SELECT pos, field, url, text AS value_text
FROM entries JOIN films USING (pos) WHERE field IN ('Arabic', 'Literally') AND text IS NOT NULL
"""

PEEK_FILM_RECORDS = """
WITH indexed AS (
    SELECT row_number() OVER (ORDER BY pos) - 1 AS row_index, pos, json_text FROM film_records
)
SELECT 'head' AS section, * FROM indexed WHERE row_index < 5
UNION ALL SELECT 'middle', * FROM indexed WHERE row_index BETWEEN 3600 AND 3604
UNION ALL SELECT 'tail', * FROM indexed WHERE row_index >= (SELECT count(*) - 5 FROM indexed)
"""

WIDEN_FILM_RECORDS = f"""{FIRST_SCRAPE_CTES}
SELECT pos, field, text AS cell_text FROM entries WHERE text IS NOT NULL
"""
