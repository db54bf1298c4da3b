"""DuckDB reference queries for the final results of the streaming jobs in `ratings`."""

from filmloom.plans.rating_deliveries_sql import ACCEPTED_RATINGS
from filmloom.plans.ratings_sql import IS_USABLE, RATING_TIMESTAMPS

STREAM_RATING_FILES = ACCEPTED_RATINGS

STREAM_DAILY_RATINGS = f"""
SELECT rated_at::DATE AS rating_day, count(*) AS n_rows, count(*) FILTER ({IS_USABLE}) AS n_usable,
    avg(rating) FILTER ({IS_USABLE}) AS mean_rating
FROM ({RATING_TIMESTAMPS}) WHERE rated_at IS NOT NULL GROUP BY rating_day
"""
