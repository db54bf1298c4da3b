"""Tests for Parquet table commits and batched loads."""

from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from filmloom.operators.shaping import create_small_dataframe
from filmloom.sinks.batches import load_in_batches
from filmloom.sinks.tables import (
    AppendTable,
    KeyedTable,
    SnapshotTable,
    TableExistsError,
)
from filmloom.sources.tables import RATINGS_SCHEMA
from tests.builders import write_rows
from tests.comparison import assert_same_rows
from tests.crashes import SimulatedCrash, crash_at_commit

RATINGS = [(n % 4 or None, 1, 4.0, n % 3) for n in range(25)]


def ids(df):
    return sorted(row.id for row in df.collect())


def test_rows_and_attached_tables_commit_atomically(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    with pytest.raises(SimulatedCrash), table.append("first") as commit:
        commit.write(spark.range(3))
        commit.attach("audit", spark.range(1))
        raise SimulatedCrash
    assert ids(table.read()) == ids(table.attached("audit", "id bigint")) == []

    with table.append("first") as commit:
        commit.write(spark.range(3))
        commit.attach("audit", spark.range(7, 8))
    assert ids(table.read()) == ids(spark.read.parquet(table.path)) == [0, 1, 2]
    assert ids(table.attached("audit")) == [7]


def test_append_rejects_duplicate_commit_name_and_path_traversal(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    with table.append("only") as commit:
        commit.write(spark.range(1))
    with pytest.raises(FileExistsError), table.append("only") as commit:
        commit.write(spark.range(5))
    with pytest.raises(ValueError, match="may only hold"), table.append("../outside"):
        pass
    assert ids(table.read()) == [0]


def test_replace_keeps_history_and_create_fails_on_existing_table(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with table.create() as commit:
        commit.write(spark.range(2))
    with table.replace("next-day") as commit:
        commit.write(table.read().selectExpr("id + 10 AS id"))
    with pytest.raises(TableExistsError):
        table.create()
    assert table.labels() == ["created", "next-day"]
    assert (ids(table.read()), ids(table.read("created"))) == ([10, 11], [0, 1])
    assert ids(spark.read.parquet(table.path)) == [10, 11]

    with crash_at_commit(1, after=True), table.replace("half-done") as commit:
        commit.write(spark.range(5))
    assert ids(table.read()) == [10, 11]


def test_upserts_replace_by_key_across_compactions(spark, tmp_path):
    schema = "key string, n int"
    table = KeyedTable(spark, str(tmp_path), schema, keys=["key"], compact_every=2)
    expected = {}
    for revision, key in enumerate(["a", None, "a", "b", None]):
        assert table.upsert(
            create_small_dataframe(spark, [(key, revision)], schema), revision
        )
        assert not table.upsert(
            create_small_dataframe(spark, [(key, -1)], schema), revision
        )
        expected[key] = revision
        assert_same_rows(table.read().collect(), expected.items())


@pytest.fixture
def source(spark, tmp_path):
    source_dir = tmp_path / "source with spaces"
    for file_index, rows in enumerate((RATINGS[:12], [], RATINGS[12:22], RATINGS[22:])):
        write_rows(source_dir / f"{file_index}.parquet", "film_ratings", rows)
    return spark.read.parquet(str(source_dir))


@pytest.fixture
def ratings(spark, tmp_path):
    return AppendTable(spark, str(tmp_path / "ratings"), RATINGS_SCHEMA)


@pytest.mark.parametrize(("stop_after", "rows_by_then"), [(1, 5), (4, 17), (9, 25)])
def test_load_resumes_after_stop(source, ratings, stop_after, rows_by_then):
    assert load_in_batches(source, ratings, "load", 5, 3, stop_after) == rows_by_then
    assert ratings.read().count() == rows_by_then
    assert load_in_batches(source, ratings, "load", 5, batches_at_once=2) == 25

    assert_same_rows(ratings.read().collect(), RATINGS)
    batch_ranges = enumerate(pairwise([0, 5, 10, 12, 17, 22, 25]), 1)
    assert_same_rows(
        ratings.attached("progress").drop("load_id", "elapsed_seconds").collect(),
        [
            (batch_number, start, stop - start, stop)
            for batch_number, (start, stop) in batch_ranges
        ],
    )
    files = Path(ratings.path).glob("commit=*/*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) == 5


def test_load_resumes_after_crash(source, ratings):
    with crash_at_commit(2):
        load_in_batches(source, ratings, "load", 10, batches_at_once=1)
    assert ratings.read().count() == 10
    load_in_batches(source, ratings, "load", 10)
    assert_same_rows(ratings.read().collect(), RATINGS)


def test_parallel_batches_are_committed_and_timed_individually(source, ratings):
    with crash_at_commit(6):
        load_in_batches(source, ratings, "load", 2)
    committed_files = set(ratings.read().inputFiles())
    assert len(ratings.commits()) == 5

    load_in_batches(source, ratings, "load", 2)
    assert_same_rows(ratings.read().collect(), RATINGS)
    assert committed_files < set(ratings.read().inputFiles())
    for commit_dir in Path(ratings.path).glob("commit=*"):
        assert (
            sum(
                pq.read_metadata(file).num_rows for file in commit_dir.glob("*.parquet")
            )
            <= 2
        )
    elapsed_times = [
        row.elapsed_seconds for row in ratings.attached("progress").collect()
    ]
    assert len(set(elapsed_times)) == len(ratings.commits()) == 13
    # Each of the two calls staged all of its batches in a single Spark write.
    assert len(list(Path(ratings.path).glob("_pending/*/_SUCCESS"))) == 2


def test_resume_rejects_different_batch_size(source, ratings):
    load_in_batches(source, ratings, "load", 5, stop_after=1)
    with pytest.raises(ValueError, match="cannot resume"):
        load_in_batches(source, ratings, "load", 6)
