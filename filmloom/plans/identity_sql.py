"""DuckDB reference queries for the jobs in `identity`."""

from filmloom.plans.catalog_sql import CLEAN_CATALOG
from filmloom.plans.films_sql import FIRST_LOAD_CTES
from filmloom.plans.scrape_sql import DEDUP_FILM_RECORDS, FIRST_SCRAPE_CTES

_TITLE_AND_YEAR = r"""
    split_part(title, '(', 1).nfc_normalize().lower().regexp_replace('[^\pL0-9]', '', 'g')
        AS title_key, year(release_date) AS released
"""

FILM_KEY_COVERAGE = f"""
SELECT imdb_id, coalesce(max(n_records), 0) AS n_records, count(listed.pos) AS n_catalog_rows,
    count(DISTINCT id) AS n_catalog_ids,
    CASE WHEN n_catalog_rows = 0 THEN 'scrape_only' WHEN count(scraped.pos) = 0 THEN 'catalog_only'
        WHEN n_catalog_rows = 1 THEN 'matched' ELSE 'multiplied' END AS coverage
FROM ({DEDUP_FILM_RECORDS}) AS scraped FULL JOIN ({CLEAN_CATALOG}) AS listed USING (imdb_id)
WHERE imdb_id IS NOT NULL GROUP BY imdb_id
"""

RATING_ID_COVERAGE = f"""{FIRST_LOAD_CTES}, covered AS (
    SELECT movie_id, 1 AS one, CASE WHEN movie_id IS NULL THEN 'no_id'
        WHEN movie_id IN (SELECT kaggle_id FROM reconciled) THEN 'reconciled'
        WHEN movie_id IN (SELECT id FROM listed) THEN 'catalog_only' ELSE 'unknown' END AS coverage
    FROM film_ratings
)
SELECT coverage, count(one) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
    n_ratings / (SELECT nullif(count(*), 0) FROM film_ratings) AS share
FROM (VALUES ('no_id'), ('reconciled'), ('catalog_only'), ('unknown')) AS wanted(coverage)
LEFT JOIN covered USING (coverage) GROUP BY coverage
"""

LINK_FILMS_BY_TITLE = f"""{FIRST_LOAD_CTES}, a AS (
    SELECT pos, {_TITLE_AND_YEAR} FROM scraped ANTI JOIN pairs ON pos = record_pos
), b AS (
    SELECT pos, {_TITLE_AND_YEAR} FROM listed ANTI JOIN pairs ON pos = catalog_pos
)
SELECT a.pos AS record_pos, b.pos AS catalog_pos, title_key,
    abs(a.released - b.released)::INTEGER AS year_gap,
    count(*) OVER (PARTITION BY a.pos) + count(*) OVER (PARTITION BY b.pos) = 2 AS unambiguous
FROM a JOIN b USING (title_key) WHERE title_key != '' AND year_gap <= 1
"""

FILM_IDENTITY_GROUPS = f"""
WITH RECURSIVE identifiers(member, identifier) AS (
    SELECT {{'origin': 'scrape', 'pos': pos}}, unnest([imdb_id, 'url ' || nullif(url, '')])
    FROM ({FIRST_SCRAPE_CTES} FROM films)
    UNION ALL SELECT {{'origin': 'catalog', 'pos': pos}},
        unnest([IF(regexp_full_match(imdb_id, 'tt[0-9]{{7}}'), imdb_id, NULL), 'id ' || id])
    FROM ({CLEAN_CATALOG})
), links(here, there) AS MATERIALIZED (
    SELECT a.member, b.member FROM identifiers AS a JOIN identifiers AS b USING (identifier)
), reachable(member, here) AS (
    SELECT DISTINCT member, member FROM identifiers
    UNION SELECT member, there FROM reachable JOIN links USING (here)
)
SELECT member.origin, member.pos, min(here).origin AS group_origin, min(here).pos AS group_pos,
    count(*) AS group_size
FROM reachable GROUP BY member
"""
