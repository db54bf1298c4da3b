"""Tests for cleaning rules, merge rules and persisted job output, using hand-computed cases."""

import json

import pytest

from filmloom.plans import catalog, films, scrape, scrape_drift, scrape_profile
from filmloom.plans.ratings import pivot_rating_counts
from filmloom.sinks import wide_tables
from filmloom.sinks.tables import SnapshotTable
from tests.builders import key, make_catalog_row, page
from tests.comparison import assert_same_rows


def test_synonym_keys_resolve_in_priority_order(spark, land):
    fields = {
        **{"Writer(s)": "own", "Story by": "story", "Written by": "written"},
        **{"Released": "1991", "Release Date": "1992", "Original release": "1993"},
        **{"Music by": "music", "Theme music composer": ["theme"]},
        **{"Produced by": "produced", "Producer": None},
        **{"Running time": "1 min", "Length": "2 min", "Directed by": "directed"},
    }
    film = scrape.clean_film_records(spark, land(records=[page(1, fields)])).first()
    assert (film.writers, film.composers, film.producers) == (
        ["written"],
        ["theme"],
        None,
    )
    assert (film.release_date.year, film.running_time, film.director) == (
        1991,
        2,
        ["directed"],
    )


def test_alternate_titles_are_included_when_enabled(spark, land):
    data_dir = land(records=[page(1, {"Hangul": ["b", "c"], "French": "a"}), page(2)])
    cleaned_df = scrape.clean_film_records(spark, data_dir, with_alt_titles=True)
    assert_same_rows(
        cleaned_df.select("imdb_id", "alt_titles").collect(),
        [(key(1), [("French", ["a"]), ("Hangul", ["b", "c"])]), (key(2), None)],
    )


def test_field_is_pruned_at_ninety_percent_null_after_deduplication(
    spark, land, tmp_path
):
    records = [page(0, {"Country": "a", "Language": "a"}), page(1, {"Country": ""})]
    records += [page(n) for n in range(2, 10)] + [page(2, {"Language": "a repeat"})] * 5
    data_dir = land(records=records)

    first_film = scrape.clean_film_records(spark, data_dir).where("pos = 0").first()
    assert (first_film.country, first_film.language) == (["a"], None)

    scrape.prune_sparse_fields(spark, data_dir, str(tmp_path))
    stored_df = SnapshotTable(spark, f"{tmp_path}/pruned_records").read()
    assert stored_df.count() == 10
    pruned_record = json.loads(stored_df.where("pos = 0").first().json_text)
    assert pruned_record == page(0, {"Country": "a", "imdb_id": key(0)})


def test_date_conflict_filter_uses_exclusive_bounds_and_keeps_null_dates(spark, land):
    dates = [("March 2006", "1953-08-01"), (None, "1953-08-01"), ("1996", "1953-08-01")]
    dates += [("March 2006", "1965-01-01"), ("March 2006", None)]
    data_dir = land(
        records=[
            page(n, {"Release date": scraped_date})
            for n, (scraped_date, _) in enumerate(dates)
        ],
        catalog=[
            make_catalog_row(n, release_date=catalog_date)
            for n, (_, catalog_date) in enumerate(dates)
        ],
    )
    reconciled_films = films.reconcile_films(spark, data_dir).collect()
    assert sorted(film.kaggle_id for film in reconciled_films) == [1, 2, 3, 4]


def test_duplicate_join_keys_fan_out_and_null_keys_do_not_match_by_default(spark, land):
    data_dir = land(
        records=[page(1), page(2, {"imdb_link": "no key"})],
        catalog=[
            make_catalog_row(1),
            make_catalog_row(1),
            make_catalog_row(2, imdb_id=None),
        ],
    )
    merged_df = films.reconcile_films(spark, data_dir)
    assert [film.imdb_id for film in merged_df.collect()] == [key(1)] * 2
    null_safe_df = films.reconcile_films(spark, data_dir, match_null_keys=True)
    assert sorted(film.kaggle_id for film in null_safe_df.collect()) == [1, 1, 2]


def test_invalid_catalog_rows_are_quarantined_or_raise_in_strict_mode(
    spark, land, tmp_path
):
    # Intentionally corrupted to mimic the second half of a row split by a line break.
    shifted_row = make_catalog_row(3, adult="some prose", budget="/poster.jpg")
    data_dir = land(
        catalog=[
            make_catalog_row(1),
            make_catalog_row(2, budget=None, popularity="high"),
            shifted_row,
        ]
    )

    cleaned_df = catalog.clean_catalog(spark, data_dir, str(tmp_path))
    assert [row.id for row in cleaned_df.collect()] == [1]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/film_catalog")
    assert quarantined_df.select("id", "bad_columns").collect() == [
        ("2", ["budget", "popularity"])
    ]

    with pytest.raises(
        catalog.InvalidCatalogError, match="row 1 has a bad budget and popularity"
    ):
        catalog.clean_catalog(spark, data_dir, strict=True)
    shifted_data_dir = land(catalog=[make_catalog_row(1), shifted_row])
    assert catalog.clean_catalog(spark, shifted_data_dir, strict=True).count() == 1


def test_skipped_cleaning_steps_are_logged(spark, land, caplog):
    data_dir = land(
        record_files=[[page(1, {"Cost": "$1 million", "Box office": "$2 million"})]]
    )
    film = scrape_drift.clean_drifted_scrape(spark, data_dir).first()
    assert (film.budget, film.box_office) == (None, 2e6)
    assert "skipping budget" in caplog.text
    assert "skipping box_office" not in caplog.text


def test_wide_table_stores_one_column_per_key(spark, land, tmp_path):
    wide_record = {f"key {i}": str(i) for i in range(2_100)}
    edge_case_record = {"a": "1", "A": "2", "_corrupt_record": "x", "pos": "y", "": "z"}
    cells_df = scrape_profile.widen_film_records(
        spark, land(records=[wide_record, edge_case_record, None]), str(tmp_path)
    )
    expected = [
        (pos, *cell)
        for pos, record in enumerate((wide_record, edge_case_record))
        for cell in record.items()
    ]
    assert_same_rows(cells_df.collect(), expected)

    table = SnapshotTable(spark, f"{tmp_path}/wide_records")
    columns = sorted(table.attached("columns").collect())
    assert sorted(column.field for column in columns) == sorted(
        wide_record | edge_case_record
    )
    for group in range(3):
        stored_df = wide_tables.read_column_group(table, group)
        assert stored_df.columns[1:] == [
            c.column_name for c in columns if c.column_group == group
        ]
        assert stored_df.count() == 3


def test_rating_pivot_includes_all_values_beyond_pivot_limit(
    spark, land, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.pivotMaxValues": "1"})
    monkeypatch.setattr(wide_tables, "GROUP_COLUMNS", 2)
    ratings = [(1, 5, 4.0, 0), (2, 5, 4.0, 0), (None, 6, 3.25, 0), (1, 6, 10.0, 0)]
    data_dir = land(ratings=ratings, records=[page(5)], catalog=[make_catalog_row(5)])
    cells_df = pivot_rating_counts(spark, data_dir, str(tmp_path)).where("movie_id = 6")
    expected = [
        (6, "rating_3.25", 1, 0),
        (6, "rating_4.0", 2, 0),
        (6, "rating_10.0", 3, 1),
    ]
    assert_same_rows(cells_df.collect(), expected)

    pivoted_df = wide_tables.read_column_group(
        SnapshotTable(spark, f"{tmp_path}/wide_rating_counts"), 0
    )
    assert pivoted_df.columns == ["movie_id", "rating_3.25", "rating_4.0"]
    assert_same_rows(pivoted_df.collect(), [(5, 0, 2), (6, 0, 0)])
    assert films.films_with_ratings(spark, data_dir).first()[-3:] == (0, 2, 0)
