"""DuckDB reference queries for the jobs in `scrape_drift`."""

from filmloom.plans.rules import FIELDS
from filmloom.plans.scrape_sql import (
    CLEAN_FILM_RECORDS,
    FIRST_SCRAPE_CTES,
    build_cleaning_ctes,
)

DELIVERED_ELEMENTS = """(
    SELECT {'file_id': file_id, 'item_no': generate_subscripts(elements, 1) - 1} AS pos,
        unnest(elements)::VARCHAR AS json_text
    FROM (
        SELECT file_id, IF(json_valid(file_text), json_extract(file_text, '$[*]'), NULL) AS elements
        FROM record_files
    )
)"""
_LATER_SCRAPE_CTES = build_cleaning_ctes(DELIVERED_ELEMENTS)
_COLUMN_FIELDS = ", ".join(
    f"('{name}', '{field.key}')" for name, field in FIELDS.items()
)
_KEY_USAGE = """
SELECT field, count(text) AS n, count(text) / (SELECT count(*) FROM objects) AS share,
    10 * count(text) > (SELECT count(*) FROM objects) AS is_dense
FROM entries GROUP BY field
"""

READ_RECORD_FILES = (
    f"{_LATER_SCRAPE_CTES} SELECT pos.*, field, kind, items FROM entries"
)

CLEAN_DRIFTED_SCRAPE = f"{_LATER_SCRAPE_CTES} SELECT pos.*, * EXCLUDE (pos) FROM clean"

DRIFTED_CLEANING_STEPS = f"""{_LATER_SCRAPE_CTES}
SELECT column_name, field, (SELECT count(*) FROM firsts) AS n_records, count(text) AS n_filled,
    field NOT IN (SELECT field FROM dense) AS skipped
FROM (VALUES {_COLUMN_FIELDS}) AS steps(column_name, field)
LEFT JOIN (FROM merged SEMI JOIN firsts USING (pos)) USING (field)
GROUP BY column_name, field
"""

SCRAPE_KEY_DRIFT = f"""
SELECT field, coalesce(earlier.n, 0) AS n_old, coalesce(later.n, 0) AS n_new,
    coalesce(earlier.share, 0) AS share_old, coalesce(later.share, 0) AS share_new,
    CASE WHEN n_old = 0 THEN 'appeared'
        WHEN n_new = 0 THEN 'vanished'
        WHEN earlier.is_dense > later.is_dense THEN 'became_sparse'
        WHEN earlier.is_dense < later.is_dense THEN 'became_dense'
        ELSE 'steady' END AS drift
FROM ({FIRST_SCRAPE_CTES} {_KEY_USAGE}) AS earlier
FULL JOIN ({_LATER_SCRAPE_CTES} {_KEY_USAGE}) AS later USING (field)
WHERE n_old + n_new > 0
"""

SCRAPED_FILM_CHANGES = f"""
SELECT imdb_id,
    CASE WHEN is_new THEN 'new' WHEN changes = [] THEN 'same' ELSE 'changed' END AS change_kind,
    IF(is_new, [], changes) AS changed_fields
FROM (
    SELECT imdb_id, a.pos IS NULL AS is_new, list_filter([
        IF(coalesce(abs(a.box_office - b.box_office) > 0.5,
            a.box_office IS DISTINCT FROM b.box_office), 'box_office', NULL),
        IF(a.director IS DISTINCT FROM b.director, 'director', NULL),
        IF(a.release_date IS DISTINCT FROM b.release_date, 'release_date', NULL),
        IF(a.running_time IS DISTINCT FROM b.running_time, 'running_time', NULL),
        IF(a.title IS DISTINCT FROM b.title, 'title', NULL)
    ], lambda name: name IS NOT NULL) AS changes
    FROM ({CLEAN_DRIFTED_SCRAPE}) AS b LEFT JOIN ({CLEAN_FILM_RECORDS}) AS a USING (imdb_id)
    WHERE imdb_id IS NOT NULL
)
"""
