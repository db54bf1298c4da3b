"""DuckDB reference queries for the jobs in `inspection`."""

from filmloom.plans.catalog_sql import CATALOG_FILE_ROWS, CLEAN_CATALOG
from filmloom.plans.rating_deliveries_sql import READ_RATING_FILES
from filmloom.plans.scrape_drift_sql import DELIVERED_ELEMENTS
from filmloom.plans.scrape_sql import FIRST_SCRAPE_CTES

AUDIT_DELIVERY_FILES = f"""
WITH uploads AS (
    SELECT 'record_files' AS table_name, * FROM record_files
    UNION ALL SELECT 'catalog_files', * FROM catalog_files
    UNION ALL SELECT 'rating_files', * FROM rating_files
), outcomes(table_name, file_id, is_accepted) AS (
    SELECT 'record_files', pos.file_id, (json_type(json_text) = 'OBJECT') IS TRUE
    FROM {DELIVERED_ELEMENTS}
    UNION ALL SELECT 'rating_files', file_id, problem IS NULL FROM ({READ_RATING_FILES})
    UNION ALL (
        {CATALOG_FILE_ROWS} SELECT 'catalog_files', file_id, cells IS NOT NULL
        FROM split LEFT JOIN arranged USING (file_id, row_no) WHERE row_no > 0
    )
), counts AS (
    SELECT table_name, file_id, count(*) FILTER (is_accepted) AS n_accepted,
        count(*) FILTER (NOT is_accepted) AS n_rejected
    FROM uploads LEFT JOIN outcomes USING (table_name, file_id) GROUP BY ALL
)
SELECT table_name, file_id, file_name,
    CASE WHEN file_text IS NULL THEN 'lost' WHEN file_text = '' THEN 'empty'
        WHEN table_name = 'record_files'
            AND IF(json_valid(file_text), json_type(file_text), '') != 'ARRAY' THEN 'unreadable'
        WHEN n_accepted = 0 THEN 'no_rows' ELSE 'usable' END AS status,
    n_accepted, n_rejected,
    nullif(min(file_id) FILTER (file_text != '') OVER same_text, file_id) AS copy_of
FROM uploads JOIN counts USING (table_name, file_id)
WINDOW same_text AS (PARTITION BY table_name, file_text)
"""

LOAD_STAGE_ENDS_WITHOUT_JSON = f"""{FIRST_SCRAPE_CTES}, stages AS (
    SELECT 'catalog_raw' AS stage, pos, imdb_id, title FROM film_catalog
    UNION ALL SELECT 'catalog_clean', pos, imdb_id, title FROM ({CLEAN_CATALOG})
    UNION ALL SELECT 'records_films', pos, imdb_id, text
        FROM films LEFT JOIN (FROM entries WHERE field = 'title') USING (pos)
    UNION ALL SELECT 'records_clean', pos, imdb_id, title FROM clean
), indexed AS (
    SELECT *, row_number() OVER (PARTITION BY stage ORDER BY pos) - 1 AS row_index,
        count(*) OVER (PARTITION BY stage) AS n_rows, unnest(['head', 'tail']) AS section
    FROM stages
)
SELECT stage, section, row_index, pos, imdb_id, title FROM indexed
WHERE IF(section = 'head', row_index < 5, row_index >= n_rows - 5)
"""
