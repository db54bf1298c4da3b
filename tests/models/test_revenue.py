"""Tests for the revenue model, evaluated on held-out films."""

import math

import pytest

from filmloom.models.revenue import estimate_missing_revenue, revenue_model_error
from filmloom.plans.catalog_sql import CATALOG_FILMS
from tests.awkward import write_awkward_tables
from tests.builders import make_catalog_row
from tests.comparison import assert_matches_sql

NON_TRAINING_FILMS_SQL = f"""
SELECT id, IF(revenue > 0, 'held_out', 'unknown') AS subset, IF(revenue > 0, revenue, NULL) revenue
FROM ({CATALOG_FILMS}) WHERE id % 5 = 0 OR (revenue > 0) IS NOT TRUE
"""


def test_model_outperforms_mean_baseline(spark, data_dir):
    metrics = revenue_model_error(spark, data_dir).first()
    assert metrics.n_held_out >= 50
    assert metrics.model_error < 0.85 * metrics.error_of_mean


def test_every_non_training_film_has_finite_estimate(spark, tmp_path):
    data_dir = write_awkward_tables(tmp_path)
    estimates = estimate_missing_revenue(spark, data_dir)
    assert_matches_sql(
        estimates.drop("estimated_revenue"), NON_TRAINING_FILMS_SQL, data_dir
    )
    assert all(0 < row.estimated_revenue < math.inf for row in estimates.collect())


def test_learns_linear_relationship_from_training_set_only(spark, land):
    catalog = [
        make_catalog_row(
            n, budget=str(n * 1_000), revenue=str(n * 3_000 if n % 5 else 1)
        )
        for n in range(11, 100)
    ]
    for film in estimate_missing_revenue(spark, land(catalog=catalog)).collect():
        assert film.estimated_revenue == pytest.approx(film.id * 3_000, rel=0.1)


@pytest.mark.parametrize(("revenues", "expected"), [([], 1), (["10", "1000"], 100)])
def test_predicts_geometric_mean_for_identical_features(
    spark, land, revenues, expected
):
    catalog = [
        make_catalog_row(n, revenue=revenue)
        for n, revenue in enumerate([*revenues, "0"], 1)
    ]
    (film,) = estimate_missing_revenue(spark, land(catalog=catalog)).collect()
    assert film.estimated_revenue == pytest.approx(expected)


def test_fits_small_training_set_and_persists_error_metrics(spark, land, tmp_path):
    catalog = [
        make_catalog_row(n, budget=str(10**n), revenue=str(10**n))
        for n in (1, 2, 3, 5, 6)
    ]
    (film,) = estimate_missing_revenue(
        spark, land(catalog=catalog), str(tmp_path)
    ).collect()
    assert film.estimated_revenue == pytest.approx(10**5, rel=0.1)
    metrics = revenue_model_error(spark, "no data", str(tmp_path)).first()
    assert metrics.n_held_out == 1 and metrics.model_error < 0.1 < metrics.error_of_mean
