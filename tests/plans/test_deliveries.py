"""Tests that incremental loads are applied exactly once and invalid rows are quarantined."""

import pytest

from filmloom.plans import catalog, scrape_drift
from filmloom.sinks.database import URL_SETTING
from filmloom.sinks.tables import SnapshotTable
from tests.builders import RATINGS_HEADER, make_catalog_row
from tests.comparison import assert_same_rows
from tests.crashes import crash_at_commit
from tests.physical import count_operators, recorded_steps

RATING_LOG = [(1, 5, 4.0, 0), (2, 5, 4.0, 0)]
RATINGS_CSV = RATINGS_HEADER + "3,5,4.0,9\nbad,5,4.0,9\n4,6,1.0,9\n"
CATALOG_CSV = (
    "adult,id,budget\nFalse,1,7\nFalse,3,8\nFalse,2,lots\nTrue,2,9\nFalse,4,1,extra\n"
)


@pytest.mark.parametrize("after", [False, True])
def test_catalog_upsert_is_idempotent_on_resume_or_rerun(spark, land, tmp_path, after):
    existing_rows = [
        make_catalog_row(1),
        make_catalog_row(2, budget="5"),
        make_catalog_row(2, budget="6"),
    ]

    def run_upsert(*files):
        data_dir = land(catalog=existing_rows, catalog_files=files)
        merged_df = catalog.upsert_catalog_delivery(spark, data_dir, str(tmp_path))
        return merged_df.select("id", "budget", "title", "origin").collect()

    with crash_at_commit(3, after):
        run_upsert(CATALOG_CSV)
    expected = [
        (1, 7, None, "updated"),
        (2, 6, "Film 2", "kept"),
        (3, 8, None, "inserted"),
    ]
    assert_same_rows(run_upsert(CATALOG_CSV), expected)
    assert_same_rows(run_upsert(CATALOG_CSV), expected)

    table = SnapshotTable(spark, f"{tmp_path}/catalog")
    assert [row.bad_columns for row in table.attached("invalid_rows").collect()] == [
        ["budget"]
    ]
    assert [row.row_no for row in table.attached("overlong_rows").collect()] == [5]

    assert_same_rows(
        run_upsert("adult,id,budget\nFalse,3,30\nFalse,4,40\n"),
        [
            (1, 7, None, "kept"),
            expected[1],
            (3, 30, None, "updated"),
            (4, 40, None, "inserted"),
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        scrape_drift.read_record_files,
        catalog.read_catalog_files,
    ],
)
def test_uploads_are_scanned_once_including_quarantine(spark, data_dir, job):
    with recorded_steps(spark) as operators:
        job(spark, data_dir).write.format("noop").save(mode="append")
    assert count_operators(operators, "FileScan", "file_text") == 1
