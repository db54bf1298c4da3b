"""Analytics jobs built on the cleaned and reconciled tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    transform,
    trim,
    when,
    year,
)

from filmloom.jobs import job
from filmloom.operators.distributions import (
    describe,
    exact_quantiles,
    value_frequencies,
)
from filmloom.operators.joins import lookup
from filmloom.operators.shaping import explode_rows
from filmloom.plans.catalog import read_catalog_films
from filmloom.plans.films import distinct_films, find_hot_catalog_keys, reconciled_films
from filmloom.plans.ratings import read_usable_ratings
from filmloom.plans.scrape import clean_films, read_scraped_records

CREDIT_ROLES = (
    "director",
    "producers",
    "writers",
    "starring",
    "cinematography",
    "editors",
    "composers",
)
# Captures a name in one of the catalog's list literals, such as [{'id': 200, 'name': 'Drama'}].
LISTED_NAME_PATTERN = "'name': '([^']+)'"


def explode_people(df: DataFrame, names_column: str) -> DataFrame:
    """Explode `names_column` into one row per distinct `person`, with their first `billing`.

    Blank elements and parenthetical notes are skipped. Each array is deduplicated by sorting,
    which avoids a shuffle and stays fast for very long cast lists.
    """
    other_columns = [column for column in df.columns if column != names_column]
    indexed_credits = transform(
        names_column,
        lambda name, i: struct(trim(name).alias("person"), (i + 1).alias("billing")),
    )
    distinct_credits = F.filter(
        "sorted",
        lambda credit, i: ~credit["person"].eqNullSafe(get("sorted", i - 1)["person"]),
    )
    people = df.withColumn("sorted", sort_array(indexed_credits)).select(
        *other_columns, inline(distinct_credits)
    )
    return people.where("person != '' AND NOT startswith(person, '(')")


def _rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings_by_film = read_usable_ratings(spark, data_dir).groupBy("movie_id")
    return ratings_by_film.agg(
        count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )


@job
def film_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the credit columns of the cleaned films into one row per film, role and person."""
    films = clean_films(read_scraped_records(spark, data_dir), CREDIT_ROLES).where(
        "imdb_id IS NOT NULL"
    )
    roles = explode_rows(
        {"credit_role": role, "names": col(role)} for role in CREDIT_ROLES
    )
    return explode_people(films.select("imdb_id", roles), "names")


@job
def director_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate films, budget, revenue and ratings by director. Co-directors get full credit."""
    reconciled = reconciled_films(spark, data_dir, ["director"])
    films = distinct_films(reconciled, "kaggle_id", "budget", "revenue", "director")
    totals = _rating_totals(spark, data_dir).withColumnRenamed("movie_id", "kaggle_id")
    salting = find_hot_catalog_keys(spark, data_dir, "kaggle_id")
    return (
        explode_people(
            lookup(films, totals, ["kaggle_id"], salting=salting), "director"
        )
        .groupBy("person")
        .agg(
            count("*").alias("n_films"),
            F.sum("budget").alias("total_budget"),
            F.sum("revenue").alias("total_revenue"),
            coalesce(F.sum("n_ratings"), lit(0)).alias("n_ratings"),
            (F.sum("rating_sum") / F.sum("n_ratings")).alias("mean_rating"),
        )
    )


@job
def yearly_budget_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total budget, total revenue and median return by release year.

    Financial metrics include only films whose budget and revenue are both positive.
    """
    reconciled = reconciled_films(spark, data_dir, [])
    films = distinct_films(reconciled, "release_date", "budget", "revenue")
    has_financials = (col("budget") > 0) & (col("revenue") > 0)
    budget, revenue = (
        when(has_financials, col(name)) for name in ("budget", "revenue")
    )
    return_frequencies = value_frequencies(
        films.where("release_date IS NOT NULL").withColumn(
            "release_year", year("release_date")
        ),
        ["release_year"],
        revenue / budget,
        F.sum(budget).alias("budget"),
        F.sum(revenue).alias("revenue"),
    )
    return exact_quantiles(
        return_frequencies,
        ["release_year"],
        {"median_return": 0.5},
        F.sum("n").alias("n_films"),
        F.sum(when(isnotnull("value"), col("n")).otherwise(0)).alias("n_priced"),
        F.sum("budget").alias("total_budget"),
        F.sum("revenue").alias("total_revenue"),
    )


@job
def film_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rating statistics per film and join the catalog's title and vote average."""
    ratings = read_usable_ratings(spark, data_dir)
    frequencies = value_frequencies(ratings, ["movie_id"], col("rating"))
    rater_counts = ratings.groupBy("movie_id").agg(
        count_distinct("user_id").alias("n_raters")
    )
    catalog_films = read_catalog_films(spark, data_dir, "title", "vote_average")
    return (
        describe(frequencies, ["movie_id"], {"median_rating": 0.5})
        .join(rater_counts, "movie_id")
        .join(catalog_films.withColumnRenamed("id", "movie_id"), "movie_id", "left")
        .selectExpr(
            "movie_id",
            "title",
            "vote_average",
            "n_values AS n_ratings",
            "n_raters",
            "mean AS mean_rating",
            "std AS std_rating",
            "median_rating",
        )
    )


@job
def top_films_per_genre(
    spark: SparkSession, data_dir: str, places: int = 10, min_ratings: int = 50
) -> DataFrame:
    """Rank the best-rated films of each genre, among those with at least `min_ratings` ratings."""
    films = read_catalog_films(spark, data_dir, "title", "genres").withColumnRenamed(
        "id", "movie_id"
    )
    eligible_totals = _rating_totals(spark, data_dir).where(
        col("n_ratings") >= min_ratings
    )
    genres = array_distinct(regexp_extract_all("genres", lit(LISTED_NAME_PATTERN), 1))
    genre_films = films.join(eligible_totals, "movie_id").select(
        explode(genres).alias("genre"),
        "movie_id",
        "title",
        "n_ratings",
        (col("rating_sum") / col("n_ratings")).alias("mean_rating"),
    )
    # Spark pushes the rank limit down to each task before the shuffle, so the window partition
    # for a large genre receives only each task's top films.
    genre_window = Window.partitionBy("genre").orderBy(
        desc("mean_rating"), desc("n_ratings"), "movie_id"
    )
    rank = row_number().over(genre_window).alias("place")
    return genre_films.select("genre", rank, *genre_films.columns[1:]).where(
        col("place") <= places
    )
