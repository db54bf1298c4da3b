"""DuckDB reference queries for the jobs in `loading`."""

from filmloom.plans.films import FILM_COLUMNS
from filmloom.plans.films_sql import FIRST_LOAD_CTES, RECONCILE_FILMS
from filmloom.plans.rating_deliveries_sql import INDEX_RATING_ROWS

_COLUMNS_WITH_LISTS_AS_JSON = ", ".join(
    f"to_json({name})::VARCHAR AS {name}" if data_type.startswith("array") else name
    for name, data_type in FILM_COLUMNS.items()
)

CREATE_MOVIES_TABLE = RECONCILE_FILMS

RELOAD_FILM_DATABASE = f"""{FIRST_LOAD_CTES}, sizes(table_name, rows_written) AS (
    SELECT 'movies', count(*) FROM reconciled UNION ALL SELECT 'ratings', count(*) FROM film_ratings
)
SELECT *, rows_written * IF(table_name = 'ratings', run_no, 1) AS rows_stored
FROM (SELECT unnest([1, 2]) AS run_no, * FROM sizes)
"""

LOAD_RATINGS_IN_BATCHES = "FROM film_ratings"

REPLACE_MOVIES_SQL_TABLE = f"""{FIRST_LOAD_CTES}
SELECT row_index, {_COLUMNS_WITH_LISTS_AS_JSON} FROM reconciled JOIN (
    SELECT catalog_pos, row_number() OVER (ORDER BY record_pos, catalog_pos) - 1 AS row_index
    FROM pairs
) USING (catalog_pos)
"""

APPEND_RATINGS_SQL_TABLE = f"""
SELECT row_index, user_id, movie_id, rating, epoch_seconds FROM ({INDEX_RATING_ROWS})
"""
