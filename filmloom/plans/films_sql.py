"""DuckDB reference queries for the jobs in `films`."""

from filmloom.plans.catalog_sql import CLEAN_CATALOG
from filmloom.plans.films import FILM_COLUMNS
from filmloom.plans.scrape_sql import CLEAN_FILM_RECORDS

PUBLISHED_COLUMNS = ", ".join(FILM_COLUMNS)


def build_merge_ctes(films_query: str, catalog_query: str) -> str:
    """Build a WITH clause with one CTE per step of merging the cleaned scrape and catalog."""
    return f"""
WITH scraped AS ({films_query}), listed AS ({catalog_query}), pairs AS (
    SELECT listed.* RENAME (
            pos AS catalog_pos, id AS kaggle_id, title AS title_kaggle, budget AS budget_kaggle,
            release_date AS release_date_kaggle, production_companies AS production_companies_kaggle
        ), scraped.* EXCLUDE (imdb_id) RENAME (
            pos AS record_pos, url AS wikipedia_url, title AS title_wiki, budget AS budget_wiki,
            release_date AS release_date_wiki, production_companies AS production_companies_wiki
        ), (scraped.release_date > DATE '1996-01-01' AND listed.release_date < DATE '1965-01-01')
            IS TRUE AS in_conflict
    FROM scraped JOIN listed ON scraped.imdb_id = listed.imdb_id
), reconciled AS (
    SELECT * REPLACE (
            IF(runtime = 0, running_time, runtime) AS runtime,
            IF(revenue = 0, box_office, revenue) AS revenue
        ), IF(budget_kaggle = 0, budget_wiki, budget_kaggle) AS budget, title_kaggle AS title,
        release_date_kaggle AS release_date, production_companies_kaggle AS production_companies
    FROM pairs WHERE NOT in_conflict
), distinct_films AS (
    FROM reconciled QUALIFY catalog_pos = min(catalog_pos) OVER (PARTITION BY imdb_id)
), measures AS (
    SELECT catalog_pos, unnest(['runtime', 'budget', 'revenue']) AS measure, imdb_id,
        unnest([runtime, budget_kaggle, revenue]) AS catalog_value,
        unnest([running_time, budget_wiki, box_office]) AS scraped_value, in_conflict
    FROM pairs
)"""


def with_rating_counts(films_query: str, ratings_relation: str) -> str:
    """Extend `films_query` with one count column per rating value in `ratings_relation`."""
    labelled_ratings = f"""(
        SELECT *, 'rating_' || (rating + 0) AS label FROM {ratings_relation}
        WHERE movie_id IS NOT NULL AND isfinite(rating)
    )"""
    return rf"""
SELECT {PUBLISHED_COLUMNS}, coalesce(COLUMNS('^rating_.*'), 0) AS "\0"
FROM ({films_query}) LEFT JOIN (
    PIVOT {labelled_ratings} ON label IN (SELECT label FROM {labelled_ratings} GROUP BY label ORDER BY min(rating))
    USING count(user_id) GROUP BY movie_id
) ON kaggle_id = movie_id
"""


FIRST_LOAD_CTES = build_merge_ctes(CLEAN_FILM_RECORDS, CLEAN_CATALOG)

MATCH_FILM_SOURCES = f"""{FIRST_LOAD_CTES}
SELECT catalog_pos, record_pos, imdb_id, kaggle_id, title_wiki, title_kaggle, running_time, runtime,
    budget_wiki, budget_kaggle, box_office, revenue, release_date_wiki, release_date_kaggle,
    language, original_language, production_companies_wiki, production_companies_kaggle
FROM pairs
"""

_NULL_KEY_SOURCES = (
    f"SELECT * REPLACE ('none' AS imdb_id) FROM ({source}) AS clean WHERE clean.imdb_id IS NULL"
    for source in (CLEAN_FILM_RECORDS, CLEAN_CATALOG)
)

NULL_KEY_MATCHES = f"""{build_merge_ctes(*_NULL_KEY_SOURCES)}
SELECT catalog_pos, record_pos, kaggle_id, title_wiki, title_kaggle, release_date_wiki,
    release_date_kaggle, in_conflict AS date_conflict,
    IF(runtime = 0, running_time, runtime) AS runtime,
    IF(budget_kaggle = 0, budget_wiki, budget_kaggle) AS budget,
    IF(revenue = 0, box_office, revenue) AS revenue
FROM pairs
"""

RECONCILE_FILMS = f"{FIRST_LOAD_CTES} SELECT {PUBLISHED_COLUMNS} FROM reconciled"

FILMS_WITH_RATINGS = with_rating_counts(RECONCILE_FILMS, "film_ratings")

FALLBACK_PROVENANCE = f"""{FIRST_LOAD_CTES}
SELECT * EXCLUDE (in_conflict), IF(catalog_value = 0, scraped_value, catalog_value) AS final_value,
    CASE WHEN final_value IS NULL THEN 'none' WHEN catalog_value = 0 THEN 'scrape'
        ELSE 'catalog' END AS origin
FROM measures WHERE NOT in_conflict
"""
