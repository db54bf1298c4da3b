"""DuckDB reference queries for the jobs in `quality`."""

from filmloom.plans import free_text_sql
from filmloom.plans.films_sql import FIRST_LOAD_CTES
from filmloom.plans.ratings_sql import USABLE_RATINGS
from filmloom.plans.scrape_sql import FILTER_FILM_RECORDS
from filmloom.sources.tables import CATALOG_COLUMNS, RATING_COLUMNS

_RATINGS_WITHOUT_NAN = (
    "(SELECT * REPLACE (nullif(rating, 'NaN') AS rating) FROM film_ratings)"
)

NULL_PROFILE = "UNION ALL".join(
    f"""
SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) - count({name}) AS n_null,
    count({name}) AS n_filled
FROM {relation}
"""
    for table, relation, column_names in (
        ("film_catalog", "film_catalog", CATALOG_COLUMNS),
        ("film_ratings", _RATINGS_WITHOUT_NAN, RATING_COLUMNS),
    )
    for name in column_names
)

# Maps each check name to its input relation and failure condition.
_CHECKS = {
    "not_a_film": (f"({FILTER_FILM_RECORDS})", "verdict != 'film'"),
    "box_office": (f"({free_text_sql.PARSE_BOX_OFFICE})", "dollars IS NULL"),
    "budget": (f"({free_text_sql.PARSE_BUDGET})", "dollars IS NULL"),
    "release_date": (f"({free_text_sql.PARSE_RELEASE_DATES})", "release_date IS NULL"),
    "running_time": (f"({free_text_sql.PARSE_RUNNING_TIMES})", "minutes = 0"),
    "adult_flag": ("film_catalog", "adult IS NULL OR adult NOT IN ('True', 'False')"),
    "catalog_types": (
        "film_catalog WHERE adult = 'False'",
        "pos NOT IN (SELECT pos FROM listed)",
    ),
    "rating_nulls": (
        _RATINGS_WITHOUT_NAN,
        f"list_count([{', '.join(RATING_COLUMNS)}]) < 4",
    ),
    "title_mismatch": ("pairs", "(title_wiki = title_kaggle) IS NOT TRUE"),
    "blank_title": ("pairs", "coalesce(title_kaggle, '') = ''"),
    "date_conflict": ("pairs", "in_conflict"),
}

SOURCE_QUALITY_REPORT = FIRST_LOAD_CTES + "UNION ALL".join(f"""
SELECT '{name}' AS check_name, count(*) AS n_checked, count(*) FILTER ({condition}) AS n_failed
FROM {relation}
""" for name, (relation, condition) in _CHECKS.items())

STAGE_ROW_COUNTS = f"""{FIRST_LOAD_CTES}
SELECT 'records_raw' AS stage, count(*) AS n_rows FROM film_records
UNION ALL SELECT 'records_films', count(*) FROM ({FILTER_FILM_RECORDS}) WHERE verdict = 'film'
UNION ALL SELECT 'records_unique', count(*) FROM scraped
UNION ALL SELECT 'catalog_raw', count(*) FROM film_catalog
UNION ALL SELECT 'catalog_not_adult', count(*) FROM film_catalog WHERE adult = 'False'
UNION ALL SELECT 'catalog_clean', count(*) FROM listed
UNION ALL SELECT 'matched', count(*) FROM pairs
UNION ALL SELECT 'reconciled', count(*) FROM reconciled
UNION ALL SELECT 'ratings_raw', count(*) FROM film_ratings
UNION ALL SELECT 'ratings_usable', count(*) FROM {USABLE_RATINGS}
"""
