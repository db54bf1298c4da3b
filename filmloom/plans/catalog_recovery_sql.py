"""DuckDB reference query for the expected result of repairing split catalog rows."""

_SHIFTED_TARGET_COLUMNS = (
    "popularity poster_path production_companies production_countries release_date revenue runtime "
    "spoken_languages tagline title video vote_average vote_count"
).split()
_SHIFTED_SOURCE_COLUMNS = (
    "belongs_to_collection budget genres homepage id imdb_id original_language original_title "
    "overview popularity poster_path production_companies production_countries"
).split()
_REALIGNED_COLUMNS = ", ".join(
    f"tail.{source} AS {target}"
    for target, source in zip(_SHIFTED_TARGET_COLUMNS, _SHIFTED_SOURCE_COLUMNS)
)

REPAIR_SPLIT_CATALOG_ROWS = f"""
WITH ordered AS (
    SELECT *, lead(pos) OVER (ORDER BY pos) AS second_pos FROM film_catalog
), joined AS (
    SELECT head.* REPLACE (
        coalesce(head.overview, '') || chr(10) || tail.adult AS overview, {_REALIGNED_COLUMNS}
    )
    FROM ordered AS head JOIN film_catalog AS tail ON tail.pos = head.second_pos
    WHERE head.adult IN ('True', 'False') AND tail.adult NOT IN ('True', 'False')
        AND coalesce({", ".join(f"head.{name}" for name in _SHIFTED_TARGET_COLUMNS)}) IS NULL
        AND coalesce({", ".join(f"tail.{name}" for name in _SHIFTED_TARGET_COLUMNS[4:])}) IS NULL
)
FROM joined
UNION ALL SELECT *, NULL FROM film_catalog
WHERE pos NOT IN (SELECT unnest([pos, second_pos]) FROM joined)
"""
