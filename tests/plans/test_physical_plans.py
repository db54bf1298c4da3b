"""Tests for physical plan properties that determine job scalability."""

import pytest

from filmloom.operators.joins import HOT_KEY_ROWS
from filmloom.plans import (
    catalog,
    films,
    free_text,
    insights,
    match_review,
    ratings,
    scrape,
    scrape_drift,
)
from tests.builders import key, make_catalog_row, page
from tests.physical import (
    count_operators,
    get_executed_operators,
    measure_largest_task_share,
    recorded_steps,
)


@pytest.fixture(autouse=True)
def plan_as_for_large_tables(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


@pytest.mark.parametrize(
    "job",
    [
        scrape.clean_film_records,
        films.reconcile_films,
        match_review.release_date_conflicts,
        match_review.language_value_counts,
        insights.film_credits,
        insights.director_track_record,
    ],
)
def test_records_are_scanned_and_parsed_once(spark, data_dir, job):
    operators = get_executed_operators(job(spark, data_dir))
    assert count_operators(operators, "FileScan", "film_records") == 1
    assert sum(operator.count("from_json(") for operator in operators) == 1
    assert (
        count_operators(operators, "Python")
        == count_operators(operators, "NestedLoop")
        == 0
    )


@pytest.mark.parametrize(
    "job",
    [
        scrape.filter_film_records,
        scrape.merge_synonym_keys,
        scrape.overwritten_synonym_values,
        free_text.parse_budget,
        catalog.clean_catalog,
        ratings.rating_timestamps,
    ],
)
def test_row_level_jobs_do_not_shuffle(spark, land, job):
    data_dir = land(
        records=[page(1)], catalog=[make_catalog_row(1)], ratings=[(1, 1, 4.0, 0)]
    )
    assert (
        count_operators(get_executed_operators(job(spark, data_dir)), "Exchange") == 0
    )


def test_catalog_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    operators = get_executed_operators(match_review.title_mismatches(spark, data_dir))
    (scan,) = (
        operator
        for operator in operators
        if "FileScan" in operator and "film_catalog" in operator
    )
    assert "EqualTo(adult,False)" in scan
    assert "overview" not in scan


def test_top_films_per_genre_applies_group_limit_before_shuffle(spark, data_dir):
    operators = get_executed_operators(insights.top_films_per_genre(spark, data_dir))
    assert count_operators(operators, "WindowGroupLimit", "Partial") == 1


def test_join_on_hot_catalog_key_avoids_task_skew(spark, land, monkeypatch):
    monkeypatch.setattr(films, "ONE_TASK_BYTES", 0)
    skewed_rows = [make_catalog_row(n, imdb_id=key(1)) for n in range(HOT_KEY_ROWS + 1)]
    matched_df = films.match_film_sources(
        spark, land(records=[page(1)], catalog=skewed_rows)
    )
    assert matched_df.count() == len(skewed_rows)
    assert measure_largest_task_share(matched_df) < 0.3


@pytest.mark.parametrize(
    "job",
    [
        scrape_drift.scraped_film_changes,
        films.reconcile_films,
        match_review.constant_columns,
        films.films_with_ratings,
    ],
)
def test_film_joins_use_sort_merge_instead_of_broadcast(spark, land, configure, job):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    data_dir = land(
        records=[page(1)],
        catalog=[make_catalog_row(1)],
        ratings=[(1, 1, 4.0, 0)],
        record_files=[[page(1)]],
    )
    with recorded_steps(spark) as operators:
        assert job(spark, data_dir).collect()
    assert count_operators(operators, "BroadcastHashJoin", "imdb_id") == 0
    assert count_operators(operators, "SortMergeJoin", "imdb_id") > 0
