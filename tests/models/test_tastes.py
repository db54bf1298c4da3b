"""Tests for the rating model, evaluated on held-out ratings."""

import pytest

from filmloom.models import tastes
from filmloom.models.tastes import (
    debiased_film_scores,
    predict_ratings,
    rating_model_error,
)
from filmloom.models.tastes_sql import DEBIASED_FILM_SCORES
from filmloom.operators.joins import HOT_KEY_ROWS
from filmloom.plans.ratings_sql import LATEST_RATINGS
from tests.awkward import write_awkward_tables
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.physical import count_operators, recorded_steps, get_shuffle_write_bytes

HELD_OUT_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating FROM ({LATEST_RATINGS})
WHERE right(user_id::VARCHAR, 1) = right(movie_id::VARCHAR, 1)
"""


@pytest.mark.parametrize("broadcast_limit", [0, 1_000], ids=["many_films", "few_films"])
def test_scores_are_exact_with_heavily_duplicated_rating(
    spark, land, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(
        "filmloom.models.tastes.MAX_BROADCAST_PARAMETERS", broadcast_limit
    )
    distinct_ratings = [(n % 50, n % 17, 0.5 + n % 7 / 2, n) for n in range(900)]
    data_dir = land(ratings=distinct_ratings + [(7, 5, 4.5, 0)] * HOT_KEY_ROWS)
    assert_matches_sql(
        debiased_film_scores(spark, data_dir), DEBIASED_FILM_SCORES, data_dir
    )


def test_latent_factors_outperform_biases_and_biases_outperform_mean(spark, data_dir):
    factor_metrics = rating_model_error(spark, data_dir).first()
    bias_only_metrics = rating_model_error(spark, data_dir, n_tastes=0).first()
    assert factor_metrics.n_held_out > 1_000
    assert (
        factor_metrics.model_error
        < bias_only_metrics.model_error
        < 0.95 * factor_metrics.error_of_mean
    )


def test_als_iteration_without_broadcast_shuffles_less_than_full_repartition(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(tastes, "MAX_BROADCAST_PARAMETERS", 0)
    monkeypatch.setattr("filmloom.operators.joins.MIN_ROWS_PER_CACHED_PART", 30_000)
    ratings_df = tastes.read_usable_ratings(spark, data_dir).select(
        "user_id", "movie_id", "rating"
    )

    def measure_shuffle_bytes(action):
        bytes_before = get_shuffle_write_bytes(spark)
        action()
        return get_shuffle_write_bytes(spark) - bytes_before

    repartition_bytes = measure_shuffle_bytes(
        lambda: ratings_df.repartition(4, "user_id").write.save(None, "noop", "append")
    )
    one_iter_bytes, two_iter_bytes = (
        measure_shuffle_bytes(lambda: tastes.fit_als(ratings_df, 4, n_iter, 5.0))
        for n_iter in (1, 2)
    )
    assert 0 < two_iter_bytes - one_iter_bytes < repartition_bytes
    metrics = rating_model_error(spark, data_dir).first()
    assert metrics.model_error < 0.95 * metrics.error_of_mean


def test_als_shuffle_size_does_not_scale_with_partition_count(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(tastes, "MAX_BROADCAST_PARAMETERS", 0)
    monkeypatch.setattr("filmloom.operators.joins.MIN_ROWS_PER_CACHED_PART", 100)
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 4)
    ratings_df = spark.range(40_000).selectExpr(
        "id % 499 AS user_id",
        "id % 1009 AS movie_id",
        "1D + pmod(hash(id), 5) AS rating",
    )

    def measure_shuffle_bytes(n_partitions):
        configure({"spark.sql.shuffle.partitions": str(n_partitions)})
        bytes_before = get_shuffle_write_bytes(spark)
        tastes.fit_als(ratings_df, 4, 1, 5.0)
        return get_shuffle_write_bytes(spark) - bytes_before

    assert measure_shuffle_bytes(32) < 1.3 * measure_shuffle_bytes(4)


def test_als_uses_sort_aggregate_and_no_shuffled_hash_join_on_movie_id(
    spark, monkeypatch
):
    monkeypatch.setattr(tastes, "MAX_BROADCAST_PARAMETERS", 0)
    monkeypatch.setattr(
        "filmloom.operators.joins.MIN_ROWS_PER_CACHED_PART", HOT_KEY_ROWS
    )
    ratings_df = spark.range(3 * HOT_KEY_ROWS).selectExpr(
        "id % 2 * (id % 499) AS user_id",
        "id % 1009 AS movie_id",
        "1D + id % 5 AS rating",
    )
    with recorded_steps(spark) as operators:
        assert list(
            tastes.fit_als(ratings_df, 1, 2, 5.0).saltings["user_id"].parts
        ) == [0]
    assert count_operators(operators, "ShuffledHashJoin", "movie_id") == 0
    assert (
        count_operators(operators, "SortAggregate(key=[movie_id", "partial_sum((x1")
        == 2
    )


def test_ratings_are_shuffled_once_and_not_rewritten(spark, land):
    data_dir = land(ratings=[(n % 7, n % 13, 0.5 + n % 9 / 2, n) for n in range(200)])
    with recorded_steps(spark) as operators:
        assert rating_model_error(spark, data_dir, 1, 1).first().n_held_out == 10
    assert (
        count_operators(operators, "Exchange hashpartitioning", "user_id", "movie_id")
        == 0
    )
    assert (
        count_operators(operators, "InsertInto")
        == count_operators(operators, "InsertInto", "predictions")
        > 0
    )


def test_predictions_use_only_latest_ratings_under_skew(spark, land, monkeypatch):
    monkeypatch.setattr("filmloom.operators.joins.MIN_ROWS_PER_CACHED_PART", 100)
    latest = [
        (user, film, 1.0 + user * film % 4, 0) for user in range(6) for film in range(6)
    ]
    superseded = [
        (user, film, 5.0, timestamp)
        for user, film, _, _ in latest
        for timestamp in (-1, None)
    ]
    superseded += [(user, film, 0.5, 0) for user, film, _, _ in latest]
    superseded += [(1, 2, 5.0, -1 - n) for n in range(HOT_KEY_ROWS)]

    def collect_predictions(ratings):
        return sorted(predict_ratings(spark, land(ratings=ratings), 1, 1).collect())

    expected = [
        pytest.approx(tuple(row), abs=1e-9) for row in collect_predictions(latest)
    ]
    assert [tuple(row) for row in collect_predictions(superseded + latest)] == expected


def test_model_error_uses_stored_predictions(spark, land, tmp_path):
    predict_ratings(spark, land(ratings=[(1, 11, 5.0, 0)]), 1, 1, str(tmp_path))
    assert rating_model_error(spark, "no data", 1, 1, str(tmp_path)).collect() == [
        (1, 2.25, 2.25)
    ]


def test_every_held_out_pair_has_prediction_within_rating_range(spark, tmp_path):
    data_dir = write_awkward_tables(tmp_path)
    predictions_df = predict_ratings(spark, data_dir)
    assert_matches_sql(predictions_df.drop("predicted"), HELD_OUT_RATINGS_SQL, data_dir)
    assert all(0.5 <= row.predicted <= 5 for row in predictions_df.collect())


def test_held_out_ratings_do_not_leak_into_training(spark, land):
    def collect_predictions(held_out_value):
        ratings = [
            (user, film, held_out_value if user == film else 1.0 + user * film % 4, 0)
            for user in range(6)
            for film in range(6)
        ]
        return (
            predict_ratings(spark, land(ratings=ratings), 1, 1).drop("rating").collect()
        )

    assert_same_rows(collect_predictions(0.5), collect_predictions(5.0))


def test_predicts_scale_midpoint_without_training_data(spark, land):
    predictions_df = predict_ratings(spark, land(ratings=[(1, 11, 5.0, 0)]), 1, 1)
    assert predictions_df.collect() == [(1, 11, 5.0, 2.75)]
