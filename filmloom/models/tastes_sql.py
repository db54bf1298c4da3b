"""DuckDB reference query for the only job in `tastes` that has an exact expected result."""

from filmloom.plans.ratings_sql import USABLE_RATINGS

_ITERATION_CTES = ", ".join(f"""films_{step} AS (
    SELECT movie_id, sum(centred - bias) / (count(*) + 10) AS bias
    FROM ratings JOIN users_{step - 1} USING (user_id) GROUP BY movie_id
), users_{step} AS (
    SELECT user_id, sum(centred - bias) / (count(*) + 10) AS bias
    FROM ratings JOIN films_{step} USING (movie_id) GROUP BY user_id
)""" for step in range(1, 6))

DEBIASED_FILM_SCORES = f"""
WITH ratings AS (
    SELECT *, avg(rating) OVER () AS overall, rating - overall AS centred FROM {USABLE_RATINGS}
), users_0 AS (
    SELECT DISTINCT user_id, 0 AS bias FROM ratings
), {_ITERATION_CTES}
SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating, max(overall + bias) AS score
FROM ratings JOIN films_5 USING (movie_id) GROUP BY movie_id
"""
