"""DuckDB reference query for the job in `refresh`."""

from filmloom.plans.catalog_sql import CLEAN_CATALOG, UPSERT_CATALOG_DELIVERY
from filmloom.plans.films import FILM_COLUMNS
from filmloom.plans.films_sql import PUBLISHED_COLUMNS, build_merge_ctes
from filmloom.plans.rules import FIELDS
from filmloom.plans.scrape_drift_sql import CLEAN_DRIFTED_SCRAPE, DRIFTED_CLEANING_STEPS
from filmloom.plans.scrape_sql import CLEAN_FILM_RECORDS

_INITIAL_CATALOG = f"""
FROM ({CLEAN_CATALOG}) WHERE id IS NOT NULL QUALIFY pos = max(pos) OVER (PARTITION BY id)
"""
_LATEST_VALUES = ", ".join(
    f"IF(b.file_id IS NULL OR '{name}' IN (FROM pruned), a.{name}, b.{name}) AS {name}"
    for name in FIELDS
)
_UPDATED_SCRAPE = f"""
WITH pruned AS MATERIALIZED (SELECT column_name FROM ({DRIFTED_CLEANING_STEPS}) WHERE skipped)
SELECT 0 AS pos, imdb_id, {_LATEST_VALUES}
FROM ({CLEAN_FILM_RECORDS}) AS a FULL JOIN ({CLEAN_DRIFTED_SCRAPE}) AS b USING (imdb_id)
"""
_UPDATED_CATALOG = f"SELECT 0 AS pos, * FROM ({UPSERT_CATALOG_DELIVERY})"
_CHANGE_CONDITION = " OR ".join(
    (
        f"coalesce(abs(a.{name} - b.{name}) > 0.5, a.{name} IS DISTINCT FROM b.{name})"
        if name in ("budget", "revenue")
        else f"a.{name} IS DISTINCT FROM b.{name}"
    )
    for name in FILM_COLUMNS
)

REFRESH_MOVIES_TABLE = f"""
WITH earlier AS MATERIALIZED (
    {build_merge_ctes(CLEAN_FILM_RECORDS, _INITIAL_CATALOG)}
    SELECT {PUBLISHED_COLUMNS} FROM reconciled
), later AS MATERIALIZED (
    {build_merge_ctes(_UPDATED_SCRAPE, _UPDATED_CATALOG)}
    SELECT {PUBLISHED_COLUMNS} FROM reconciled
)
SELECT b.*, CASE WHEN a.kaggle_id IS NULL THEN 'inserted' WHEN {_CHANGE_CONDITION} THEN 'updated'
    ELSE 'same' END AS change_kind
FROM later AS b LEFT JOIN earlier AS a ON a.kaggle_id = b.kaggle_id
UNION ALL SELECT *, 'deleted' FROM earlier ANTI JOIN later USING (kaggle_id)
"""
