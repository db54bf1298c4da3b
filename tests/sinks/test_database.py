"""Tests for the JDBC sink, using an embedded database."""

import pytest
from pyspark.sql import DataFrameWriter

from filmloom.operators.shaping import create_small_dataframe
from filmloom.sinks import database as settings
from filmloom.sinks.database import Database
from filmloom.sinks.tables import TableExistsError
from tests.comparison import assert_same_rows
from tests.crashes import SimulatedCrash


@pytest.fixture(scope="module")
def database(spark):
    return Database.embedded(spark)


def ids(database, table):
    return sorted(row.id for row in database.read(table, "id").collect())


def test_round_trip_preserves_values_and_serializes_arrays_as_json(spark, database):
    long_text = "é🎬\r\n" * 40_000
    rows = [(1, long_text, ['a"b', "é/"]), (2, "", []), (3, None, None)]
    database.create(
        "films",
        create_small_dataframe(
            spark, rows, "id bigint, text string, list array<string>"
        ),
    )
    assert_same_rows(
        database.read("films", "id").collect(),
        [(1, long_text, '["a\\"b","é/"]'), (2, "", "[]"), (3, None, None)],
    )


def test_create_fails_on_existing_table_and_replace_overwrites(spark, database):
    database.create("modes", spark.range(2))
    with pytest.raises(TableExistsError):
        database.create("modes", spark.range(5))
    assert ids(database, "modes") == [0, 1]
    database.replace("modes", spark.range(7, 8))
    assert ids(database, "modes") == [7]


def test_append_writes_in_ranges_and_resumes_after_crash(spark, database, monkeypatch):
    original_replace = Database.replace
    staged_counts = []

    def crash_at_third_range(self, table, df):
        if table != "ranged":
            staged_counts.append(df.count())
            if len(staged_counts) == 3:
                raise SimulatedCrash
        return original_replace(self, table, df)

    monkeypatch.setattr(Database, "replace", crash_at_third_range)
    with pytest.raises(SimulatedCrash):
        database.append("ranged", spark.range(14), "load", "id", range_rows=4)
    assert ids(database, "ranged") == list(range(8))
    assert database.append("ranged", spark.range(14), "load", "id", range_rows=5) == 6
    assert ids(database, "ranged") == list(range(14))
    assert staged_counts == [4, 4, 4, 2, 4]


def test_replace_rewrites_when_task_retry_duplicates_rows(spark, database, monkeypatch):
    original_save = DataFrameWriter.save

    def save_twice(writer, **options):
        monkeypatch.undo()
        original_save(writer, **options)
        original_save(writer, mode="append")

    monkeypatch.setattr(DataFrameWriter, "save", save_twice)
    assert database.replace("retried", spark.range(3)) == 3
    assert ids(database, "retried") == [0, 1, 2]


def test_reads_url_and_credentials_from_settings(spark, configure, monkeypatch):
    # The JDBC URL and credentials are dummy values.
    configure(
        {
            settings.URL_SETTING: "jdbc:example://host/films",
            settings.USER_SETTING: "loader",
        }
    )
    configure({settings.CONNECTIONS_SETTING: "3"})
    monkeypatch.setenv(settings.PASSWORD_ENV_VAR, "made-up")
    configured_db = Database.from_settings(spark)
    assert configured_db == Database(
        spark, "jdbc:example://host/films", "loader", "made-up", 3
    )
    assert "made-up" not in repr(configured_db)


def test_cluster_requires_database_url(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=settings.URL_SETTING):
        Database.from_settings(spark)
