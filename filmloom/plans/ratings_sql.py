"""DuckDB reference queries for the jobs in `ratings`."""

IS_USABLE = "user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)"
USABLE_RATINGS = f"(FROM film_ratings WHERE {IS_USABLE})"

PIVOT_RATING_COUNTS = """
WITH rated AS (
    FROM film_ratings WHERE movie_id IS NOT NULL AND isfinite(rating)
), cells AS (
    SELECT movie_id, unnest((SELECT list(DISTINCT rating) FROM rated)) AS rating
    FROM (SELECT DISTINCT movie_id FROM rated)
)
SELECT movie_id, 'rating_' || (rating + 0) AS column_name,
    (dense_rank() OVER (ORDER BY rating))::INTEGER AS column_no, count(user_id) AS n_ratings
FROM cells LEFT JOIN rated USING (movie_id, rating) GROUP BY movie_id, rating
"""

DESCRIBE_RATINGS = """
SELECT count(*) AS n_ratings, avg(rating) AS mean, stddev_samp(rating) AS std,
    min(rating) AS min_rating, quantile_cont(rating, 0.25) AS p25,
    quantile_cont(rating, 0.5) AS p50, quantile_cont(rating, 0.75) AS p75, max(rating) AS max_rating
FROM film_ratings WHERE isfinite(rating)
"""

RATING_HISTOGRAM = """
WITH extents AS (
    SELECT rating, IF(min(rating) OVER () = max(rating) OVER (), 0.5, 0) AS margin,
        min(rating) OVER () - margin AS lo, max(rating) OVER () + margin AS hi
    FROM film_ratings WHERE isfinite(rating)
), bins AS (
    SELECT unnest(range(10))::INTEGER AS bin_no, * FROM (SELECT DISTINCT lo, hi FROM extents)
), placed AS (
    SELECT rating, least(floor(10 * (rating - lo) / (hi - lo)), 9)::INTEGER AS bin_no FROM extents
)
SELECT bin_no, lo + bin_no * (hi - lo) / 10 AS bin_low,
    lo + (bin_no + 1) * (hi - lo) / 10 AS bin_high, count(rating) AS n_ratings
FROM bins LEFT JOIN placed USING (bin_no) GROUP BY ALL
"""

RATING_TIMESTAMPS = """
SELECT *, CASE WHEN epoch_seconds >= epoch(DATE '0001-01-01')
    AND epoch_seconds < epoch(DATE '10000-01-01')
    THEN make_timestamp(epoch_seconds * 1000000) END AS rated_at
FROM film_ratings
"""

LATEST_RATINGS = f"""
SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS n_rows FROM {USABLE_RATINGS}
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY epoch_seconds DESC NULLS LAST, rating DESC
) = 1
"""
