"""DuckDB reference queries for the jobs in `rating_deliveries`."""

from filmloom.functions import expressions_sql as sql
from filmloom.functions.conversions import NULL_MARKERS

READ_RATING_FILES = rf"""
WITH files AS (
    SELECT file_id, [line FOR line IN regexp_split_to_array(
        regexp_replace(file_text, '^\x{{FEFF}}', ''), '\r?\n'
    ) IF line != ''][2:] AS lines FROM rating_files
), lines AS (
    SELECT file_id, generate_subscripts(lines, 1) AS row_no, unnest(lines) AS line FROM files
), split AS (
    SELECT file_id, row_no, [IF(cell IN {sql.string_list_literal(NULL_MARKERS)}, NULL, cell) FOR cell IN [
        regexp_replace(trim(part, ' '), '^"(.*)"$', '\1') FOR part IN string_split(line, ',')
    ]] AS cells FROM lines
), typed AS (
    SELECT file_id, row_no,
        {sql.whole_number("cells[1]")} AS u, {sql.whole_number("cells[2]")} AS m,
        {sql.decimal_number("cells[3]")} AS r, {sql.whole_number("cells[4]")} AS t,
        CASE WHEN len(cells) > 4 THEN 'too_many_fields'
            WHEN list_count([u, m, r, t]) < list_count(cells) THEN 'bad_value' END AS problem
    FROM split
)
SELECT file_id, row_no, IF(problem IS NULL, u, NULL) AS user_id,
    IF(problem IS NULL, m, NULL) AS movie_id, IF(problem IS NULL, r, NULL) AS rating,
    IF(problem IS NULL, t, NULL) AS epoch_seconds, problem
FROM typed
"""

ACCEPTED_RATINGS = (
    f"SELECT * EXCLUDE (problem) FROM ({READ_RATING_FILES}) WHERE problem IS NULL"
)

INDEX_RATING_ROWS = f"""
SELECT row_number() OVER (ORDER BY file_id, row_no) - 1 AS row_index,
    row_index // 1000000 AS chunk_no, *
FROM ({ACCEPTED_RATINGS})
"""

DELIVERY_AUDIT_WITHOUT_TIMES = f"""
SELECT file_id, count(row_no) - count(problem) AS rows_loaded, count(problem) AS rows_rejected,
    (sum(rows_loaded) OVER (ORDER BY file_id))::BIGINT AS rows_imported,
    rows_imported + (SELECT count(*) FROM film_ratings) AS table_rows
FROM rating_files LEFT JOIN ({READ_RATING_FILES}) USING (file_id) GROUP BY file_id
"""

MERGE_RATING_COUNTS = f"""
SELECT movie_id, rating, count(user_id) FILTER (file_id IS NULL) AS n_before,
    count(user_id) FILTER (file_id IS NOT NULL) AS n_added, count(user_id) AS n_ratings
FROM (FROM film_ratings UNION ALL BY NAME {ACCEPTED_RATINGS})
WHERE movie_id IS NOT NULL AND isfinite(rating) GROUP BY movie_id, rating
"""
