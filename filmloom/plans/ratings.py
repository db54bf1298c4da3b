"""Jobs on the ratings log: distributions, counts per film and each user's latest ratings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, struct

from filmloom.functions.conversions import epoch_to_timestamp, is_finite
from filmloom.jobs import job
from filmloom.operators.distributions import describe, histogram, value_frequencies
from filmloom.operators.ordering import sample_rows
from filmloom.operators.sketches import approx_distinct, frequent_values
from filmloom.operators.widening import Pivot, pivot_counts
from filmloom.sinks.tables import AppendTable, SnapshotTable
from filmloom.sinks.wide_tables import read_cells, write_wide_table
from filmloom.sources.tables import RATING_COLUMNS, RATINGS_SCHEMA, read_table
from filmloom.workspace import new_folder

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# Identifies the initial load of the raw log into a ratings table.
FIRST_LOAD_ID = "first-load"


def rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ratings from the initial load."""
    return read_table(spark, data_dir, "film_ratings")


def ratings_table(spark: SparkSession, target: str) -> AppendTable:
    """Return the published ratings table under `target`."""
    return AppendTable(spark, f"{target}/ratings", RATINGS_SCHEMA)


def has_film_and_rating() -> Column:
    """Return a predicate for rows with a movie ID and a finite rating."""
    return isnotnull("movie_id") & is_finite(col("rating"))


def is_usable() -> Column:
    """Return a predicate for rows with a user ID, a movie ID and a finite rating."""
    return isnotnull("user_id") & has_film_and_rating()


def read_usable_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the usable rows of the log, including duplicates and out-of-range ratings."""
    return rating_log(spark, data_dir).where(is_usable())


def wide_rating_counts(ratings: DataFrame) -> DataFrame:
    """Pivot to one row per `movie_id` and one column per rating, counting non-null user IDs."""
    return pivot_counts(
        ratings.where(has_film_and_rating()), "movie_id", "rating", "user_id"
    )


@job
def pivot_rating_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store the table `wide_rating_counts`: a row per film and a column per rating value found.

    Its columns depend on the data, so it is returned as one row per cell.
    """
    table = SnapshotTable(
        spark, f"{target or new_folder(spark, 'ratings')}/wide_rating_counts"
    )
    ratings = rating_log(spark, data_dir).where(has_film_and_rating())
    write_wide_table(table, Pivot(ratings, "movie_id", "rating", "user_id"))
    return read_cells(table, "bigint").toDF(
        "movie_id", "column_name", "column_no", "n_ratings"
    )


def _rating_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    finite_ratings = rating_log(spark, data_dir).where(is_finite(col("rating")))
    return value_frequencies(
        finite_ratings.withColumn("log", lit(0)), ["log"], col("rating")
    )


@job
def describe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of summary statistics for all finite ratings, with exact quartiles."""
    summary = describe(_rating_frequencies(spark, data_dir), ["log"], QUARTILES)
    summary = summary.withColumnsRenamed({"min": "min_rating", "max": "max_rating"})
    # The global aggregation guarantees one output row even when the log is empty.
    return summary.agg(
        coalesce(F.max("n_values"), lit(0)).alias("n_ratings"),
        *(
            F.max(c).alias(c)
            for c in ("mean", "std", "min_rating", *QUARTILES, "max_rating")
        ),
    )


@job
def rating_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Count the finite ratings in equal-width bins to expose out-of-range values."""
    return histogram(_rating_frequencies(spark, data_dir), bins).withColumnRenamed(
        "n", "n_ratings"
    )


@job
def rating_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the UTC timestamp `rated_at`, null where the Unix time is missing or out of range."""
    rated_at = epoch_to_timestamp(col("epoch_seconds"))
    return rating_log(spark, data_dir).withColumn("rated_at", rated_at)


@job
def sample_ratings(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a reproducible uniform sample of the log. Duplicate rows are sampled independently."""
    ratings = rating_log(spark, data_dir).select(
        "*", "_metadata.file_name", "_metadata.row_index"
    )
    return sample_rows(ratings, size, seed, ratings.columns).select(*RATING_COLUMNS)


def keep_latest(ratings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest `rating`, its `epoch_seconds` and the row count `n_rows` per key."""
    return (
        ratings.groupBy(*keys)
        .agg(
            F.max(struct("epoch_seconds", "rating")).alias("last"),
            count("*").alias("n_rows"),
        )
        .select(*keys, "last.rating", "last.epoch_seconds", "n_rows")
    )


@job
def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log to the latest rating per user and film, with the source row count.

    Null timestamps are treated as oldest. Ties are broken by keeping the higher rating.
    """
    return keep_latest(read_usable_ratings(spark, data_dir), ["user_id", "movie_id"])


@job
def approx_raters_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct user count and the exact rating count for each film."""
    per_film = read_usable_ratings(spark, data_dir).groupBy("movie_id")
    return per_film.agg(
        count("*").alias("n_ratings"),
        approx_distinct(col("user_id")).alias("approx_raters"),
    )


@job
def approx_most_rated_films(
    spark: SparkSession, data_dir: str, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find the most frequently rated films, which are the hot keys in joins on the log.

    Every film above `share` of the rows is reported, and none below `share - tolerance`.
    """
    max_error = tolerance / 2
    films = frequent_values(
        rating_log(spark, data_dir), "movie_id", share - max_error, max_error
    )
    return films.toDF("movie_id", "approx_ratings", "total_ratings")
