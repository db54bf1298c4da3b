"""Tests for reading landing tables."""

import pytest

from filmloom.sources import tables
from filmloom.streaming.runner import catch_up
from tests.builders import write_rows
from tests.physical import (
    count_operators,
    get_executed_operators,
    measure_largest_task_share,
)

RECORDS = [(pos, f'{{"n": {pos}}}') for pos in range(400)]


@pytest.mark.parametrize("file_per_core", [False, True])
def test_text_is_repartitioned_only_with_fewer_files_than_cores(
    spark, tmp_path, monkeypatch, file_per_core
):
    monkeypatch.setattr(tables, "TEXT_BYTES_PER_TASK", 1)
    n_cores = spark.sparkContext.defaultParallelism
    n_files = n_cores if file_per_core else 1
    for file_index in range(n_files):
        path = (
            f"{tables.table_path(str(tmp_path), 'film_records')}/{file_index}.parquet"
        )
        write_rows(path, "film_records", RECORDS[file_index::n_files])

    records_df = tables.read_for_parsing(spark, str(tmp_path), "film_records")
    assert sorted(records_df.collect()) == RECORDS
    assert count_operators(get_executed_operators(records_df), "Exchange") == (
        n_files < n_cores
    )
    assert measure_largest_task_share(records_df) <= 3 / n_cores


def test_streaming_single_file_ignores_sibling_files(spark, land, tmp_path):
    data_dir = land(records=[{}, {}], catalog=[{}] * 5)
    row_counts = []
    stream_df = tables.stream_table(spark, data_dir, "film_records")
    catch_up(
        stream_df,
        str(tmp_path),
        lambda batch_df, _: row_counts.append(batch_df.count()),
    )
    assert row_counts == [2]
