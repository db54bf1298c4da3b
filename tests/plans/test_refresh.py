"""Tests for refreshing the movies table from a partial delivery, with hand-computed results."""

import pytest

from filmloom.plans.refresh import refresh_movies_table
from filmloom.sinks.tables import SnapshotTable
from tests.builders import catalog_csv, make_catalog_row, page
from tests.comparison import assert_same_rows
from tests.crashes import crash_at_commit

KNOWN_FIELDS = {"Budget": "$1 million", "Country": "Zul"}


@pytest.mark.parametrize("commits_done", [4, 8])
def test_refresh_resumes_after_crash_and_is_idempotent(
    spark, land, tmp_path, commits_done
):
    data_dir = land(
        records=[page(n, KNOWN_FIELDS) for n in (1, 2, 3, 4, 5)],
        catalog=[make_catalog_row(n) for n in (1, 2, 3, 4, 6)],
        # The last file is intentionally truncated.
        record_files=[[page(1, {"Country": "Zul"}), page(2), page(6)], "[{"],
        catalog_files=[
            catalog_csv(
                [
                    make_catalog_row(3, budget="7"),
                    make_catalog_row(4, imdb_id="x"),
                    make_catalog_row(5),
                ]
            )
        ],
    )
    with crash_at_commit(commits_done, after=True):
        refresh_movies_table(spark, data_dir, str(tmp_path))
    for _ in range(2):
        changes_df = refresh_movies_table(spark, data_dir, str(tmp_path))
        assert_same_rows(
            changes_df.select(
                "kaggle_id", "budget", "country", "change_kind"
            ).collect(),
            [
                (1, 1e6, ["Zul"], "same"),
                (2, 1e6, None, "updated"),
                (3, 7.0, ["Zul"], "updated"),
                (4, 1e6, ["Zul"], "deleted"),
                (5, 1e6, ["Zul"], "inserted"),
                (6, None, None, "inserted"),
            ],
        )
    assert spark.read.parquet(f"{tmp_path}/movies").count() == 5
    quarantined_df = SnapshotTable(spark, f"{tmp_path}/scraped_films").attached(
        "quarantine"
    )
    assert [row.rejected_text for row in quarantined_df.collect()] == ["[{"]
