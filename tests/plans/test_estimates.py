"""Tests that approximation and sampling jobs stay within their documented error bounds."""

import os
from collections import Counter

import numpy as np
import pytest

from filmloom.plans import catalog, quality, ratings, scrape_profile
from filmloom.plans.catalog_sql import CLEAN_CATALOG
from filmloom.plans.ratings_sql import USABLE_RATINGS
from filmloom.plans.scrape_sql import FIRST_SCRAPE_CTES
from tests.awkward import write_awkward_tables
from tests.builders import write_tables
from tests.comparison import connect_duckdb


@pytest.fixture(scope="module", params=["large", "awkward", "empty"])
def tables(request, tmp_path_factory):
    if request.param == "large":
        return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    write = write_awkward_tables if request.param == "awkward" else write_tables
    return write(tmp_path_factory.mktemp(request.param))


def run_reference_query(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_distinct_counts_are_close(estimated_counts, exact_counts):
    exact_counts = {key: counts for key, *counts in exact_counts}
    assert sorted(row[0] for row in estimated_counts) == sorted(exact_counts)
    n_within_tolerance = 0
    for key, n_values, estimate in estimated_counts:
        n_exact, n_distinct = exact_counts[key]
        assert n_values == n_exact
        assert estimate >= 1 and abs(estimate - n_distinct) <= max(3, 0.2 * n_distinct)
        n_within_tolerance += abs(estimate - n_distinct) <= max(1, 0.05 * n_distinct)
    assert n_within_tolerance >= 0.95 * len(exact_counts)


def test_approx_raters_per_film_is_within_tolerance(spark, tables):
    sql = f"SELECT movie_id, count(*), count(DISTINCT user_id) FROM {USABLE_RATINGS} GROUP BY ALL"
    estimated_counts = ratings.approx_raters_per_film(spark, tables).collect()
    assert_distinct_counts_are_close(estimated_counts, run_reference_query(tables, sql))


def test_approx_key_cardinality_is_within_tolerance(spark, tables):
    sql = f"""{FIRST_SCRAPE_CTES}
        SELECT field, count(*), count(DISTINCT text) FROM entries WHERE kind != 'null' GROUP BY ALL
    """
    estimated_counts = scrape_profile.approx_key_cardinality(spark, tables).collect()
    assert_distinct_counts_are_close(estimated_counts, run_reference_query(tables, sql))


def test_approx_most_rated_films_is_within_tolerance(spark, tables):
    sql = "SELECT movie_id, count(*) FROM film_ratings WHERE movie_id IS NOT NULL GROUP BY ALL"
    exact_counts = dict(run_reference_query(tables, sql))
    total = sum(exact_counts.values())
    heavy_hitters = ratings.approx_most_rated_films(spark, tables).collect()
    assert {row.movie_id for row in heavy_hitters} >= {
        f for f, n in exact_counts.items() if n > 0.005 * total
    }
    for movie_id, estimate, total_ratings in heavy_hitters:
        assert total_ratings == total
        assert exact_counts[movie_id] >= 0.004 * total
        assert abs(estimate - exact_counts[movie_id]) <= 0.001 * total


def test_approx_numeric_quartiles_is_within_tolerance(spark, tables):
    quartiles = quality.approx_numeric_quartiles(spark, tables).collect()
    assert len({row[:2] for row in quartiles}) == len(quartiles) == 18
    for column, percentile, n_values, estimate in quartiles:
        source = (
            "film_ratings"
            if column in ("rating", "epoch_seconds")
            else f"({CLEAN_CATALOG})"
        )
        non_missing_filter = (
            f"{column} != 0" if column in ("budget", "revenue", "runtime") else "true"
        )
        with connect_duckdb(tables) as connection:
            sql = f"SELECT {column}::DOUBLE AS v FROM {source} WHERE isfinite(v) AND {non_missing_filter}"
            values = connection.execute(sql).fetchnumpy()["v"]
        assert n_values == len(values)
        if n_values == 0:
            assert estimate is None
            continue
        assert estimate in values
        assert np.sum(values < estimate) <= n_values * (percentile + 1) / 100 + 1
        assert np.sum(values <= estimate) >= n_values * (percentile - 1) / 100 - 1


@pytest.mark.parametrize(
    ("job", "read"),
    [
        (ratings.sample_ratings, ratings.rating_log),
        (catalog.sample_catalog, catalog.raw_catalog),
    ],
)
def test_sample_is_deterministic_subset_of_source(spark, tables, job, read):
    source_df = read(spark, tables)
    sample_df = job(spark, tables)
    assert sample_df.count() == min(5, source_df.count())
    assert sample_df.exceptAll(source_df).isEmpty()
    assert sample_df.exceptAll(job(spark, tables)).isEmpty()


def test_duplicate_ratings_are_sampled_independently(spark, land):
    data_dir = land(ratings=[(1, 1, 1.0, 1)] * 750 + [(None, None, None, None)] * 250)
    sample_counts = Counter(
        row.user_id for row in ratings.sample_ratings(spark, data_dir, 400).collect()
    )
    assert sample_counts.total() == 400
    assert 75 < sample_counts[None] < 125
