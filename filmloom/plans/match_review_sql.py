"""DuckDB reference queries for the jobs in `match_review`."""

from filmloom.plans.films import FILM_COLUMNS
from filmloom.plans.films_sql import FIRST_LOAD_CTES
from filmloom.plans.scrape_sql import FIRST_SCRAPE_CTES

TITLE_MISMATCHES = f"""{FIRST_LOAD_CTES}
SELECT catalog_pos, imdb_id, title_wiki, title_kaggle
FROM pairs WHERE (title_wiki = title_kaggle) IS NOT TRUE
"""

INCOMPLETE_MATCHES = f"""{FIRST_LOAD_CTES}
SELECT catalog_pos, problem, imdb_id, title_wiki, title_kaggle, release_date_kaggle FROM (
    SELECT 'blank_title' AS problem, * FROM pairs WHERE coalesce(title_kaggle, '') = ''
    UNION ALL SELECT 'no_scraped_date', * FROM pairs WHERE release_date_wiki IS NULL
)
"""

RELEASE_DATE_CONFLICTS = f"""{FIRST_LOAD_CTES}
SELECT catalog_pos, record_pos, imdb_id, title_wiki, title_kaggle, release_date_wiki,
    release_date_kaggle, (release_date_wiki - release_date_kaggle)::INTEGER AS days_apart
FROM pairs WHERE in_conflict
"""

COMPARE_RELEASE_YEARS = f"""{FIRST_LOAD_CTES}
SELECT year(release_date_wiki)::INTEGER AS year_wiki,
    year(release_date_kaggle)::INTEGER AS year_kaggle,
    count(*) AS n_films, count(*) FILTER (release_date_wiki = release_date_kaggle) AS n_same_day
FROM pairs WHERE year_wiki IS NOT NULL AND year_kaggle IS NOT NULL GROUP BY ALL
"""

COMPARE_NUMERIC_SOURCES = f"""{FIRST_LOAD_CTES}, points(comparison, x, y) AS (
    SELECT measure, coalesce(scraped_value, 0), coalesce(catalog_value, 0) FROM measures
    UNION ALL SELECT 'revenue_under_billion', box_office, coalesce(revenue, 0)
    FROM pairs WHERE box_office < 1e9
), spans AS (
    SELECT *, min(x) OVER plot AS x_min, max(x) OVER plot - x_min AS width,
        min(y) OVER plot AS y_min, max(y) OVER plot - y_min AS height
    FROM points WINDOW plot AS (PARTITION BY comparison)
)
SELECT *, count(*) AS n_films FROM (
    SELECT comparison,
        IF(width = 0, 0, least(floor(10 * (x - x_min) / width), 9))::INTEGER AS x_bin,
        IF(height = 0, 0, least(floor(10 * (y - y_min) / height), 9))::INTEGER AS y_bin,
        x_min + x_bin * width / 10 AS x_low, y_min + y_bin * height / 10 AS y_low
    FROM spans
) GROUP BY ALL
"""

SOURCE_AGREEMENT = f"""{FIRST_LOAD_CTES}, known AS (
    SELECT measure, catalog_pos, nullif(scraped_value, 0) AS x, nullif(catalog_value, 0) AS y
    FROM measures
)
SELECT measure, count(x - y) AS n_both, count(x) - n_both AS n_scraped_only,
    count(y) - n_both AS n_catalog_only, count(catalog_pos) - count(coalesce(x, y)) AS n_neither,
    median(abs(x - y)) AS median_gap, nullif(corr(x, y), 'NaN') AS correlation
FROM (VALUES ('runtime'), ('budget'), ('revenue')) AS wanted(measure)
LEFT JOIN known USING (measure) GROUP BY measure
"""

LANGUAGE_VALUE_COUNTS = f"""{FIRST_LOAD_CTES}
SELECT coalesce(value::VARCHAR, 'null') AS language_json, count(*) AS n_films
FROM reconciled LEFT JOIN ({FIRST_SCRAPE_CTES} FROM entries WHERE field = 'Language') ON pos = record_pos
GROUP BY ALL
"""

ORIGINAL_LANGUAGE_COUNTS = f"""{FIRST_LOAD_CTES}
SELECT original_language, count(*) AS n_films FROM reconciled GROUP BY ALL
"""

CONSTANT_COLUMNS = FIRST_LOAD_CTES + "UNION ALL".join(f"""
SELECT '{name}' AS column_name, count(*) = 1 AS is_constant,
    count(*) = 1 AND count({name}) = 0 AS all_null
FROM (SELECT DISTINCT {name} FROM reconciled)
""" for name in (*FILM_COLUMNS, "video"))
