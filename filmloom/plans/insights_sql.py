"""DuckDB reference queries for the jobs in `insights`."""

from filmloom.plans.catalog_sql import CATALOG_FILMS
from filmloom.plans.films_sql import FIRST_LOAD_CTES
from filmloom.plans.ratings_sql import USABLE_RATINGS
from filmloom.plans.scrape_sql import CLEAN_FILM_RECORDS

_RATING_TOTALS = f"""(
    SELECT movie_id, count(*) AS n, sum(rating) AS total FROM {USABLE_RATINGS} GROUP BY movie_id
)"""

FILM_CREDITS = f"""
SELECT imdb_id, credit_role, person, min(place)::INTEGER AS billing FROM (
    SELECT imdb_id, credit_role, trim(unnest(people), ' ') AS person,
        generate_subscripts(people, 1) AS place
    FROM ({CLEAN_FILM_RECORDS}) UNPIVOT (people FOR credit_role IN (
        director, producers, writers, starring, cinematography, editors, composers
    ))
) WHERE imdb_id IS NOT NULL AND person != '' AND person NOT LIKE '(%' GROUP BY ALL
"""

DIRECTOR_TRACK_RECORD = f"""{FIRST_LOAD_CTES}
SELECT person, count(*) AS n_films, sum(budget) AS total_budget, sum(revenue) AS total_revenue,
    coalesce(sum(n), 0)::BIGINT AS n_ratings, sum(total) / sum(n) AS mean_rating
FROM distinct_films JOIN ({FILM_CREDITS}) USING (imdb_id)
LEFT JOIN {_RATING_TOTALS} ON kaggle_id = movie_id
WHERE credit_role = 'director' GROUP BY person
"""

YEARLY_BUDGET_RETURNS = f"""{FIRST_LOAD_CTES}
SELECT year(release_date)::INTEGER AS release_year, count(*) AS n_films,
    count(*) FILTER (priced) AS n_priced, sum(budget) FILTER (priced) AS total_budget,
    sum(revenue) FILTER (priced) AS total_revenue,
    median(revenue / budget) FILTER (priced) AS median_return
FROM (SELECT *, budget > 0 AND revenue > 0 AS priced FROM distinct_films)
WHERE release_date IS NOT NULL GROUP BY release_year
"""

FILM_RATING_SUMMARY = f"""
SELECT movie_id, title, vote_average, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters,
    avg(rating) AS mean_rating, stddev_samp(rating) AS std_rating, median(rating) AS median_rating
FROM {USABLE_RATINGS} LEFT JOIN ({CATALOG_FILMS}) ON movie_id = id GROUP BY ALL
"""

TOP_FILMS_PER_GENRE = f"""
SELECT genre, (row_number() OVER (
        PARTITION BY genre ORDER BY total / n DESC, n DESC, movie_id
    ))::INTEGER AS place, movie_id, title, n AS n_ratings, total / n AS mean_rating
FROM (
    SELECT id, title,
        unnest(list_distinct(regexp_extract_all(genres, $$'name': '([^']+)'$$, 1))) AS genre
    FROM ({CATALOG_FILMS})
) JOIN {_RATING_TOTALS} ON id = movie_id
WHERE n >= 50 QUALIFY place <= 10
"""
