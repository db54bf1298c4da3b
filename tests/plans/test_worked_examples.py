"""Tests for reports on a small synthetic film dataset, with hand-computed expected values."""

import pytest

from filmloom.models.neighbours import similar_films
from filmloom.plans import identity, insights, match_review, quality, scrape_drift
from filmloom.plans.inspection import audit_delivery_files
from tests.builders import RATINGS_HEADER, key, make_catalog_row, page, write_tables
from tests.comparison import assert_same_rows

RECORDS = [
    page(
        1,
        {"Running time": "100 min", "Budget": "$1 million", "Box office": "$4 million"},
    ),
    page(
        2, {"Running time": "120 min", "Box office": "$2 billion", "Language": ["Zul"]}
    ),
    page(
        3,
        {
            "Running time": "long",
            "Budget": "$3 million",
            "Director": ["Ada Vale", "Bo"],
        },
    ),
    page(4, {"Release date": "March 2006", "Budget": "unknown", "Language": "Zul"}),
    page(5, {"No. of episodes": 3}),
]
CATALOG = [
    make_catalog_row(
        1, runtime="90", budget="2000000", revenue="0", release_date="1990-01-01"
    ),
    make_catalog_row(
        2, runtime="124", budget="100", revenue="500", release_date="1990-06-01"
    ),
    make_catalog_row(
        3, runtime="80", revenue="0", release_date="1991-01-01", title="Another title"
    ),
    make_catalog_row(4, runtime="0", release_date="1950-01-01", title=""),
    make_catalog_row(6, adult="maybe"),
    make_catalog_row(7, budget="lots"),
]
RATINGS = [
    (1, 1, 5.0, 0),
    (2, 1, 4.0, 0),
    (None, 1, 1.0, 0),
    (1, 3, 1.5, 0),
    (1, 4, 3.0, 0),
]
RATINGS += [(1, 7, 3.0, 0), (1, 99, 3.0, 0), (1, None, 3.0, 0)]

EXPECTED = {
    match_review.source_agreement: [
        ("runtime", 2, 0, 1, 1, 7.0, 1.0),
        ("budget", 1, 1, 1, 1, 1e6, None),
        ("revenue", 1, 1, 0, 2, 2e9 - 500, None),
    ],
    match_review.compare_numeric_sources: [
        ("runtime", 8, 7, 96.0, 86.8, 1),
        ("runtime", 9, 9, 108.0, 111.6, 1),
        ("runtime", 0, 6, 0.0, 74.4, 1),
        ("runtime", 0, 0, 0.0, 0.0, 1),
        ("budget", 3, 9, 9e5, 1.8e6, 1),
        ("budget", 9, 0, 2.7e6, 0.0, 1),
        ("budget", 0, 0, 0.0, 0.0, 2),
        ("revenue", 9, 9, 1.8e9, 450.0, 1),
        ("revenue", 0, 0, 0.0, 0.0, 3),
        ("revenue_under_billion", 0, 0, 4e6, 0.0, 1),
    ],
    match_review.language_value_counts: [('["Zul"]', 1), ("null", 2)],
    insights.director_track_record: [
        ("Ada Vale", 3, 5_000_100.0, 4_000_500.0, 3, 3.5),
        ("Bo", 1, 3e6, None, 1, 1.5),
    ],
    insights.yearly_budget_returns: [
        (1990, 2, 2, 2_000_100.0, 4_000_500.0, 3.5),
        (1991, 1, 0, None, None, None),
    ],
    identity.rating_id_coverage: [
        ("reconciled", 4, 2, 0.5),
        ("catalog_only", 1, 1, 0.125),
        ("unknown", 2, 2, 0.25),
        ("no_id", 1, 0, 0.125),
    ],
    quality.source_quality_report: [
        ("not_a_film", 5, 1),
        ("box_office", 2, 0),
        ("budget", 3, 1),
        ("release_date", 1, 0),
        ("running_time", 3, 1),
        ("adult_flag", 6, 1),
        ("catalog_types", 5, 1),
        ("rating_nulls", 8, 2),
        ("title_mismatch", 4, 2),
        ("blank_title", 4, 1),
        ("date_conflict", 4, 1),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), RECORDS, CATALOG, RATINGS)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report_matches_expected_rows(spark, worked_dir, job):
    assert_same_rows(job(spark, worked_dir).collect(), EXPECTED[job])


def test_top_films_require_fifty_ratings_and_rank_by_mean_then_count_then_id(
    spark, land
):
    films = {1: (5.0, 49), 2: (4.0, 50), 3: (4.0, 51), 4: (4.0, 50), 5: (4.5, 50)}
    data_dir = land(
        catalog=[
            make_catalog_row(n, genres="[{'name': 'Drama'}, {'name': 'Drama'}]")
            for n in films
        ],
        ratings=[
            (user, n, mean, 0)
            for n, (mean, count) in films.items()
            for user in range(count)
        ],
    )
    assert_same_rows(
        insights.top_films_per_genre(spark, data_dir).collect(),
        [
            ("Drama", rank, n, f"Film {n}", *films[n][::-1])
            for rank, n in enumerate((5, 3, 2, 4), 1)
        ],
    )


def test_key_drift_uses_ten_percent_sparsity_threshold(spark, land):
    earlier = [
        {"gone": 1, "fading": 1, "rising": 1, "both": 1},
        {"fading": 1},
        *[{}] * 8,
    ]
    later = [
        {"gone": None, "new": 1, "fading": 1, "rising": 1, "both": 1},
        {"rising": 1},
    ]
    later += [{}] * 8
    assert_same_rows(
        scrape_drift.scrape_key_drift(
            spark, land(records=earlier, record_files=[later])
        ).collect(),
        [
            ("gone", 1, 0, 0.1, 0.0, "vanished"),
            ("new", 0, 1, 0.0, 0.1, "appeared"),
            ("fading", 2, 1, 0.2, 0.1, "became_sparse"),
            ("rising", 1, 2, 0.1, 0.2, "became_dense"),
            ("both", 1, 1, 0.1, 0.1, "steady"),
        ],
    )


def test_change_detection_compares_cleaned_values(spark, land):
    earlier = [
        page(1, {"Box office": "$1.1 million"}),
        page(2, {"Length": "1h"}),
        page(3),
    ]
    later = [
        page(1, {"Box office": "$1,100,000"}),
        page(2, {"title": "Renamed"}),
        page(4),
    ]
    changes_df = scrape_drift.scraped_film_changes(
        spark, land(records=earlier, record_files=[later])
    )
    assert_same_rows(
        changes_df.collect(),
        [
            (key(1), "same", []),
            (key(2), "changed", ["running_time", "title"]),
            (key(4), "new", []),
        ],
    )


def test_delivery_audit_reports_status_per_file(spark, land):
    # Some of these files are intentionally malformed.
    data_dir = land(
        record_files=["[{}, 7]", "[{}", None, "", "", "[{}, 7]", "[]"],
        catalog_files=["adult\nFalse\na,b", "[]"],
        rating_files=[RATINGS_HEADER + "bad"],
    )
    assert_same_rows(
        audit_delivery_files(spark, data_dir).drop("file_name").collect(),
        [
            ("record_files", 0, "usable", 1, 1, None),
            ("record_files", 1, "unreadable", 0, 0, None),
            ("record_files", 2, "lost", 0, 0, None),
            ("record_files", 3, "empty", 0, 0, None),
            ("record_files", 4, "empty", 0, 0, None),
            ("record_files", 5, "usable", 1, 1, 0),
            ("record_files", 6, "no_rows", 0, 0, None),
            ("catalog_files", 0, "usable", 1, 1, None),
            ("catalog_files", 1, "no_rows", 0, 0, None),
            ("rating_files", 0, "no_rows", 0, 1, None),
        ],
    )


def test_similar_films_require_five_shared_fans_by_latest_rating(spark, land):
    fans_by_film = {1: range(8), 2: range(5), 3: range(1, 10)}
    ratings = [
        (user, film, 4.0, 0) for film, users in fans_by_film.items() for user in users
    ]
    updated_rating = (7, 3, 2.0, 1)
    assert_same_rows(
        similar_films(spark, land(ratings=[*ratings, updated_rating])).collect(),
        [
            (1, 1, 2, 5, 5 / 8),
            (1, 2, 3, 6, 0.6),
            (2, 1, 1, 5, 5 / 8),
            (3, 1, 1, 6, 0.6),
        ],
    )
