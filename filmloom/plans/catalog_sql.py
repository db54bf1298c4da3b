"""DuckDB reference queries for the jobs in `catalog`."""

from filmloom.functions import expressions_sql as sql
from filmloom.functions.conversions import NULL_MARKERS
from filmloom.sources.tables import CATALOG_COLUMNS

_CONVERSION_EXPRESSIONS = {
    name: convert(f"trim({name}, ' ')")
    for convert, names in (
        (sql.whole_number, ("budget", "id", "vote_count")),
        (sql.decimal_number, ("popularity", "revenue", "runtime", "vote_average")),
        (sql.iso_date, ("release_date",)),
    )
    for name in names
}
_TYPED_COLUMNS = ", ".join(
    f"{expr} AS {name}" for name, expr in _CONVERSION_EXPRESSIONS.items()
)
_COLUMNS_BY_HEADER = ", ".join(
    f"cells[list_position(header, '{name}')] AS {name}" for name in CATALOG_COLUMNS
)


def build_clean_catalog_query(raw_relation: str) -> str:
    """Build a query that validates and casts the catalog's string columns in `raw_relation`."""
    return f"""
SELECT * EXCLUDE (adult) REPLACE ({_TYPED_COLUMNS}, video IS NOT DISTINCT FROM 'True' AS video)
FROM {raw_relation}
WHERE adult = 'False' AND {_CONVERSION_EXPRESSIONS["budget"]} IS NOT NULL
    AND (id IS NULL OR {_CONVERSION_EXPRESSIONS["id"]} IS NOT NULL)
    AND (popularity IS NULL OR {_CONVERSION_EXPRESSIONS["popularity"]} IS NOT NULL)
    AND (release_date IS NULL OR {_CONVERSION_EXPRESSIONS["release_date"]} IS NOT NULL)
"""


CLEAN_CATALOG = build_clean_catalog_query("film_catalog")

CATALOG_FILMS = f"""
FROM ({CLEAN_CATALOG}) WHERE id IS NOT NULL QUALIFY pos = min(pos) OVER (PARTITION BY id)
"""

CORRUPT_CATALOG_ROWS = (
    "FROM film_catalog WHERE adult IS NULL OR adult NOT IN ('True', 'False')"
)

CATALOG_CONVERSION_ERRORS = "UNION ALL".join(f"""
SELECT pos, '{name}' AS column_name, {name} AS raw_value,
    column_name IN ('budget', 'id', 'popularity', 'release_date') AS fatal
FROM film_catalog
WHERE adult = 'False' AND {expr} IS NULL AND (raw_value IS NOT NULL OR column_name = 'budget')
""" for name, expr in _CONVERSION_EXPRESSIONS.items())

CATALOG_VALUE_COUNTS = """
WITH cells(column_name, value_text) AS (
    SELECT 'adult', adult FROM film_catalog WHERE adult IS NOT NULL
    UNION ALL SELECT 'video', video FROM film_catalog WHERE adult = 'False' AND video IS NOT NULL
    UNION ALL SELECT 'original_language', original_language FROM film_catalog WHERE adult = 'False'
)
SELECT column_name, row_number() OVER (
        PARTITION BY column_name ORDER BY count(*) DESC, value_text NULLS LAST
    ) AS frequency_rank, value_text, count(*) AS n_rows
FROM cells GROUP BY column_name, value_text
"""

CATALOG_FILE_ROWS = rf"""
WITH files AS (
    SELECT file_id, [line FOR line IN regexp_extract_all(
        regexp_replace(file_text, '^\x{{FEFF}}', ''), '((?:"[^"]*"|[^"\n])*?)(?:\r?\n|$)', 1
    ) IF line != ''] AS lines FROM catalog_files
), lines AS (
    SELECT file_id, generate_subscripts(lines, 1) - 1 AS row_no, unnest(lines) AS line FROM files
), split AS (
    SELECT file_id, row_no, [IF(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
    FROM lines
), arranged AS (
    SELECT file_id, body.row_no, head.fields AS header,
        [IF(cell IN {sql.string_list_literal(NULL_MARKERS)}, NULL, cell) FOR cell IN body.fields] AS cells
    FROM split AS body JOIN split AS head USING (file_id)
    WHERE head.row_no = 0 AND body.row_no > 0 AND len(body.fields) <= len(head.fields)
)"""

READ_CATALOG_FILES = f"""{CATALOG_FILE_ROWS}
SELECT file_id, row_no, {_COLUMNS_BY_HEADER} FROM arranged
"""

UPSERT_CATALOG_DELIVERY = f"""
WITH held AS (
    SELECT * EXCLUDE (pos) FROM ({CLEAN_CATALOG}) WHERE id IS NOT NULL
    QUALIFY pos = max(pos) OVER (PARTITION BY id)
), delivered AS (
    SELECT * EXCLUDE (file_id, row_no) FROM ({build_clean_catalog_query(f"({READ_CATALOG_FILES})")})
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, row_no DESC) = 1
)
SELECT *, IF(id IN (SELECT id FROM held), 'updated', 'inserted') AS origin FROM delivered
UNION ALL SELECT *, 'kept' FROM held ANTI JOIN delivered USING (id)
"""
