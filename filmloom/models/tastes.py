"""Matrix factorization of the ratings log, fitted by alternating least squares (ALS).

    rating ≈ mean + user bias + film bias + user factors · film factors

Spark ML's ALS has no bias terms, needs 32-bit ids and gathers all ratings of a film in one block.
Here the ratings are partitioned by user once and never reshuffled. Users are solved within their
partitions, and films from partial sums, so the fit tolerates any skew in films or users. Film
parameters are broadcast or, if too large, shuffled once to each partition that needs them. Shuffle
volume grows with films times partitions, so the partitions are few, large and sorted by film.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    ifnull,
    least,
    lit,
    struct,
    xxhash64,
)

from filmloom.jobs import job
from filmloom.models.evaluation import store_predictions, read_stored_error
from filmloom.operators.joins import (
    HOT_KEY_ROWS,
    SALTS_PER_TASK,
    PlacedRows,
    Salting,
    find_hot_keys,
    lookup,
    placed_for_lookups,
    plan_salting,
)
from filmloom.operators.regression import fit_ridge_per_key
from filmloom.operators.shaping import stack
from filmloom.plans.ratings import keep_latest, read_usable_ratings
from filmloom.sinks.tables import SnapshotTable
from filmloom.workspace import checkpoint, new_folder

PREDICTIONS_SCHEMA = "user_id bigint, movie_id bigint, rating double, predicted double"
LOWEST_RATING, HIGHEST_RATING = 0.5, 5.0
KEYS = ("user_id", "movie_id")
# Film parameters are broadcast up to this many values, which is a hash table of about 100 MB.
MAX_BROADCAST_PARAMETERS = 2_000_000


@dataclass(frozen=True)
class MatrixFactorizationModel:
    """A fitted ALS model with a bias and latent factors for each user and film.

    `users` and `films` have an id, a bias (`offset`) and the factor columns named in `tastes`.
    `film_means` has each film's `n_ratings` and its unadjusted `mean_rating`.
    """

    mean: float
    film_means: DataFrame
    users: DataFrame
    films: DataFrame
    tastes: tuple[str, ...]
    saltings: dict[str, Salting]

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `predicted` to (`user_id`, `movie_id`) rows. Unseen ids get zero bias and factors."""
        joined = pairs
        for side, key, side_df in (
            ("user", "user_id", self.users),
            ("film", "movie_id", self.films),
        ):
            parameters = side_df.select(
                key, struct("offset", *self.tastes).alias(f"_{side}")
            )
            joined = lookup(joined, parameters, [key], salting=self.saltings[key])
        terms = [col("_user.offset"), col("_film.offset")]
        terms += [
            col(f"_user.{factor}") * col(f"_film.{factor}") for factor in self.tastes
        ]
        estimate = sum((coalesce(term, lit(0.0)) for term in terms), lit(self.mean))
        clipped = least(greatest(estimate, lit(LOWEST_RATING)), lit(HIGHEST_RATING))
        return joined.select(*pairs.columns, clipped.alias("predicted"))


def _initial_factor_value(taste: str) -> Column:
    """Return a pseudorandom value from -0.5 to 0.5 that is deterministic across retries."""
    return (xxhash64("movie_id", lit(taste)) / 2.0**64).alias(taste)


def _plan_user_salting(
    ratings: DataFrame, n_rows: int, spread_by: Sequence[str]
) -> Salting:
    """Plan salting for users with enough ratings to skew a core's load.

    Salting any user adds another pass to every iteration.
    """
    n_salts = SALTS_PER_TASK * ratings.sparkSession.sparkContext.defaultParallelism
    return find_hot_keys(
        ratings, "user_id", spread_by, max(HOT_KEY_ROWS, n_rows // n_salts)
    )


def _partition_latest_ratings(ratings: DataFrame) -> AbstractContextManager[PlacedRows]:
    """Partition `ratings` by user, keeping the latest per user and film in the same shuffle."""
    n_rows = ratings.count()
    salting = _plan_user_salting(ratings, n_rows, KEYS)
    if salting.parts:
        # All rows for a user and film land in one partition, so deduplicate hot users first.
        is_hot = col("user_id").isin(list(salting.parts))
        ratings = stack(
            ratings.where(~is_hot),
            keep_latest(ratings.where(is_hot), KEYS).drop("n_rows"),
        )

    def deduplicate(df: DataFrame, keys: list[str]) -> DataFrame:
        return keep_latest(df, keys).select(*keys, "rating")

    return placed_for_lookups(
        ratings, n_rows, salting, ratings.columns, "movie_id", deduplicate
    )


def fit_als(
    ratings: DataFrame, n_tastes: int, sweeps: int, damping: float
) -> MatrixFactorizationModel:
    """Partition `ratings` by user and fit a model with `fit_partitioned_als`.

    Hot keys are salted by a hash of all columns, so an extra column can distinguish duplicates.
    """
    n_rows = ratings.count()
    salting = _plan_user_salting(ratings, n_rows, ratings.columns)
    with placed_for_lookups(
        ratings, n_rows, salting, [*KEYS, "rating"], "movie_id"
    ) as by_user:
        return fit_partitioned_als(by_user, n_tastes, sweeps, damping)


def fit_partitioned_als(
    by_user: PlacedRows, n_tastes: int, sweeps: int, damping: float
) -> MatrixFactorizationModel:
    """Fit initial film biases, then alternate user and film updates for `sweeps` iterations.

    `n_tastes` is the number of latent factors. `damping` is the regularization strength: it acts
    like that many extra average ratings for every user and film.
    """
    if sweeps < 1:
        raise ValueError("fitting needs at least one sweep")
    n_ratings = col("n_ratings")
    mean_rating = col("mean_rating")
    film_means = checkpoint(
        by_user.rows.groupBy("movie_id").agg(
            count("*").alias("n_ratings"), avg("rating").alias("mean_rating")
        )
    )
    n_films, n_rows, rating_sum = film_means.agg(
        count("*"), ifnull(F.sum(n_ratings), lit(0)), F.sum(n_ratings * mean_rating)
    ).first()
    mean = rating_sum / n_rows if n_rows else (LOWEST_RATING + HIGHEST_RATING) / 2
    saltings = {
        "movie_id": plan_salting(
            film_means.drop("mean_rating"), by_user.salting.spread_by
        ),
        "user_id": by_user.salting,
    }

    factor_cols = tuple(f"taste_{i}" for i in range(n_tastes))
    features = {"offset": lit(1.0)} | {factor: col(factor) for factor in factor_cols}
    residual = col("rating") - mean - col("offset")
    initial_bias = (mean_rating - mean) * n_ratings / (n_ratings + damping)
    films = film_means.select("movie_id", initial_bias.alias("offset"))
    can_broadcast = n_films * len(features) <= MAX_BROADCAST_PARAMETERS

    def refit(joined: DataFrame, keys: list[str]) -> DataFrame:
        return fit_ridge_per_key(joined, keys, features, residual, damping)

    routes = None if can_broadcast else by_user.routes("movie_id")
    for iteration in range(1, sweeps + 1):
        if can_broadcast:
            with_films = by_user.rows.join(broadcast(films), "movie_id")
        else:
            with_films = by_user.lookup_along(routes, films)
        if iteration == 1:
            # Initial factors are derived from the film id, so they need no broadcast or shuffle.
            with_films = with_films.select(
                "*", *map(_initial_factor_value, factor_cols)
            )
        users = by_user.per_key(with_films, refit)
        if iteration == sweeps:
            users = [checkpoint(stack(*(df.drop("_part") for df in users)))]
        films = checkpoint(refit(by_user.lookup(*users), ["movie_id"]))
    return MatrixFactorizationModel(
        mean, film_means, users[0], films, factor_cols, saltings
    )


@job
def debiased_film_scores(
    spark: SparkSession, data_dir: str, sweeps: int = 4, damping: float = 10.0
) -> DataFrame:
    """Score films after correcting for user bias and low rating counts.

    A score is the global mean plus the film's bias, which is fitted `sweeps` + 1 times.
    """
    ratings = read_usable_ratings(spark, data_dir).select(
        *KEYS, "rating", "_metadata.row_index"
    )
    model = fit_als(ratings, 0, sweeps, damping)
    scores = model.films.select("movie_id", (col("offset") + model.mean).alias("score"))
    return model.film_means.join(scores, "movie_id")


def _predictions_table(spark: SparkSession, target: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{target}/rating_predictions", PREDICTIONS_SCHEMA)


def _model_label(n_tastes: int, sweeps: int) -> str:
    return f"tastes-{n_tastes}.sweeps-{sweeps}"


@job
def predict_ratings(
    spark: SparkSession,
    data_dir: str,
    n_tastes: int = 4,
    sweeps: int = 3,
    target: str | None = None,
) -> DataFrame:
    """Train an ALS model, predict the held-out ratings, and store the error.

    A rating is held out if its user id and film id end in the same digit. The error is stored in
    the `error` side table of `rating_predictions`.
    """
    is_held_out = F.abs(col("user_id") % 10) == F.abs(col("movie_id") % 10)
    table = _predictions_table(spark, target or new_folder(spark, "models"))
    label = _model_label(n_tastes, sweeps)
    with _partition_latest_ratings(read_usable_ratings(spark, data_dir)) as latest:
        model = fit_partitioned_als(
            latest.where(~is_held_out), n_tastes, sweeps, damping=5.0
        )
        scored = model.predict(latest.rows.where(is_held_out).select(*KEYS, "rating"))
        store_predictions(
            table, label, scored, col("rating"), col("predicted"), model.mean
        )
    return table.read()


@job
def rating_model_error(
    spark: SparkSession,
    data_dir: str,
    n_tastes: int = 4,
    sweeps: int = 3,
    target: str | None = None,
) -> DataFrame:
    """Report the held-out error of `predict_ratings` alongside the mean-rating baseline.

    The model is trained only if `target` does not hold its predictions yet.
    """
    target = target or new_folder(spark, "models")
    if (
        _model_label(n_tastes, sweeps)
        not in _predictions_table(spark, target).labels()[-1:]
    ):
        predict_ratings(spark, data_dir, n_tastes, sweeps, target)
    return read_stored_error(_predictions_table(spark, target))
