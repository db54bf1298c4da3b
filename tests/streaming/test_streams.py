"""Tests for streaming with late-arriving data, duplicate files and crash recovery."""

import json
from datetime import date
from pathlib import Path

import pytest

from filmloom.cli import main
from filmloom.plans.ratings import ratings_table
from filmloom.sources.tables import table_path
from filmloom.sources.uploads import stream_stored_uploads
from filmloom.streaming import ratings as rating_streams
from filmloom.streaming.ratings import (
    batch_report,
    load_rating_stream,
    stream_daily_ratings,
)
from filmloom.streaming.records import stream_first_film_records
from tests.builders import RATINGS_HEADER, key, page, write_rows
from tests.comparison import assert_same_rows
from tests.crashes import crash_at_commit
from tests.physical import count_operators, recorded_steps, get_shuffle_write_bytes

SECONDS_PER_DAY = 86_400
before_and_after_commit = pytest.mark.parametrize(
    "after", [False, True], ids=["before", "after"]
)


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def write_inbox_file(inbox, table, name, rows):
    write_rows(f"{table_path(inbox, table)}/{name}.parquet", table, rows)


@before_and_after_commit
def test_late_ratings_update_daily_aggregates(spark, inbox, target, after):
    on_time_ratings = [
        (1, 1, 4.0, 0),
        (1, 1, 1.0, 9_000 * SECONDS_PER_DAY),
        (1, 1, 1.0, 10**15),
    ]
    write_inbox_file(inbox, "film_ratings", "a", on_time_ratings)
    assert stream_daily_ratings(spark, inbox, target).count() == 2

    write_inbox_file(
        inbox,
        "film_ratings",
        "b",
        [(2, 1, 2.0, SECONDS_PER_DAY - 1), (None, 1, 5.0, 5)],
    )
    write_inbox_file(
        inbox, "film_ratings", "c", [(2, 1, float("nan"), -1), (2, 1, 3.0, None)]
    )
    with crash_at_commit(1, after):
        stream_daily_ratings(spark, inbox, target, files_per_batch=1)
    write_inbox_file(inbox, "film_ratings", "d", [(3, 1, 0.0, 7)])
    assert_same_rows(
        stream_daily_ratings(spark, inbox, target, files_per_batch=1).collect(),
        [
            (date(1969, 12, 31), 1, 0, None),
            (date(1970, 1, 1), 4, 3, 2.0),
            (date(1994, 8, 23), 1, 1, 1.0),
        ],
    )


@before_and_after_commit
def test_late_record_with_lower_position_replaces_stored_record(
    spark, inbox, target, after
):
    original, edited, keyless = (
        json.dumps(page(1, fields))
        for fields in ({}, {"title": "Edited"}, {"imdb_link": None})
    )
    write_inbox_file(
        inbox, "film_records", "a", [(50, edited), (60, keyless), (1, "{"), (2, None)]
    )
    stream_first_film_records(spark, inbox, target)

    write_inbox_file(inbox, "film_records", "b", [(10, original), (70, keyless)])
    with crash_at_commit(1, after):
        stream_first_film_records(spark, inbox, target)
    write_inbox_file(inbox, "film_records", "c", [(90, edited)])
    assert_same_rows(
        stream_first_film_records(spark, inbox, target).collect(),
        [(10, key(1), original, 3), (60, None, keyless, 2)],
    )
    assert "RocksDB" in Path(target, "first_film_records/_stream/offsets/0").read_text()


@before_and_after_commit
def test_each_file_id_is_loaded_exactly_once(spark, inbox, target, after):
    def make_upload(file_id):
        return file_id, "same name", f"{RATINGS_HEADER}{file_id},1,4.0,0\nbad\n"

    def run_stream():
        load_rating_stream(
            table, stream_stored_uploads(spark, inbox, "rating_files", 1)
        )

    table = ratings_table(spark, target)
    write_inbox_file(
        inbox, "rating_files", "a", [make_upload(1), make_upload(1), make_upload(2)]
    )
    with crash_at_commit(1, after):
        run_stream()
    write_inbox_file(
        inbox, "rating_files", "b", [make_upload(2), make_upload(3), (4, "empty", None)]
    )
    run_stream()
    run_stream()

    assert sorted(row.user_id for row in table.read().collect()) == [1, 2, 3]
    assert table.attached("quarantine").count() == 3
    assert_same_rows(
        batch_report(table).drop("elapsed_seconds").collect(),
        [
            *((f"batch-{name}", 1, 1, 1) for name in ("0.0", "0.1", "1.0")),
            ("batch-1.1", 1, 0, 0),
        ],
    )


def test_stored_files_stream_with_minimal_shuffle_across_restart(
    spark, land, target, monkeypatch
):
    lines = [f"{user},{user**3},4.0,{user**4}\n" for user in range(18_000)]
    data_dir = land(
        rating_files=[RATINGS_HEADER + "".join(lines[n::6]) for n in range(6)]
    )
    table = ratings_table(spark, target)
    commit_counts = []

    def load_and_count_commits(*args, **kwargs):
        load_rating_stream(*args, **kwargs)
        commit_counts.append(len(table.commits()))

    monkeypatch.setattr(rating_streams, "load_rating_stream", load_and_count_commits)
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    with recorded_steps(spark) as operators:
        assert rating_streams.stream_rating_files(
            spark, data_dir, target
        ).count() == len(lines)
    assert (
        get_shuffle_write_bytes(spark) - shuffle_bytes_before
        < sum(map(len, lines)) / 50
    )
    assert count_operators(operators, "FileScan", "rows_loaded") == 0

    assert rating_streams.stream_rating_files(spark, data_dir, target).count() == len(
        lines
    )
    assert commit_counts == [1, 3, 3, 3]


def test_cli_catch_up_loads_csv_files_incrementally(spark, tmp_path, target):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    for user in (1, 2):
        (input_dir / f"{user}.csv").write_text(f"{RATINGS_HEADER}{user},1,4.0,0\n")
        main(["catch-up", str(input_dir), "--target", target])
    assert sorted(
        row.user_id for row in ratings_table(spark, target).read().collect()
    ) == [1, 2]
