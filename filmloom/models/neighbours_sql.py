"""DuckDB reference query for the job in `neighbours`."""

from filmloom.plans.ratings_sql import LATEST_RATINGS

SIMILAR_FILMS = f"""
WITH fans AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY movie_id) AS n_fans
    FROM ({LATEST_RATINGS}) WHERE rating >= 4
), pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_shared,
        count(*) / (a.n_fans + b.n_fans - count(*)) AS similarity
    FROM fans AS a JOIN fans AS b ON a.user_id = b.user_id AND a.movie_id != b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.n_fans, b.n_fans HAVING count(*) >= 5
)
SELECT movie_id, (row_number() OVER (
        PARTITION BY movie_id ORDER BY similarity DESC, n_shared DESC, similar_id
    ))::INTEGER AS place, similar_id, n_shared, similarity
FROM pairs QUALIFY place <= 10
"""
