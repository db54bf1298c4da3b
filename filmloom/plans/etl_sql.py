"""DuckDB reference queries for the jobs in `etl`."""

from filmloom.plans.catalog_sql import READ_CATALOG_FILES, build_clean_catalog_query
from filmloom.plans.films_sql import (
    PUBLISHED_COLUMNS,
    build_merge_ctes,
    with_rating_counts,
)
from filmloom.plans.loading_sql import REPLACE_MOVIES_SQL_TABLE
from filmloom.plans.rating_deliveries_sql import ACCEPTED_RATINGS
from filmloom.plans.scrape_drift_sql import DELIVERED_ELEMENTS
from filmloom.plans.scrape_sql import build_cleaning_ctes

_DELIVERY = build_merge_ctes(
    f"{build_cleaning_ctes(DELIVERED_ELEMENTS)} FROM clean",
    build_clean_catalog_query(f"(SELECT row_no AS pos, * FROM ({READ_CATALOG_FILES}))"),
)

DELIVERED_FILMS_WITH_RATINGS = with_rating_counts(
    f"{_DELIVERY} SELECT {PUBLISHED_COLUMNS} FROM reconciled", f"({ACCEPTED_RATINGS})"
)

CREATE_MOVIES_SQL_TABLE = f"""
SELECT unnest([1, 2]) AS attempt_no, unnest(['created', 'refused']) AS outcome,
    unnest([rows_stored, ({_DELIVERY} SELECT count(*) FROM reconciled)]) AS rows_offered, *
FROM (
    SELECT count(*) AS rows_stored, count(DISTINCT imdb_id) AS films_stored,
        max(row_index) AS last_row_index
    FROM ({REPLACE_MOVIES_SQL_TABLE})
)
"""
