"""Tests for suspect match scoring, using injected mismatches."""

import random

from filmloom.models.suspects import score_suspect_matches
from filmloom.plans.films_sql import MATCH_FILM_SOURCES
from filmloom.plans.match_review import release_date_conflicts
from tests.awkward import write_awkward_tables
from tests.builders import make_catalog_row, page
from tests.comparison import assert_matches_sql


def build_tables_with_mismatches(mismatched_ids):
    """Build slightly noisy sources for 300 films; `mismatched_ids` get unrelated catalog data."""
    rng = random.Random(6)

    def generate_film():
        title = "".join(rng.choices("abcdefghiklmnoprstu", k=12))
        year = rng.randrange(1930, 2020)
        return title, year, rng.randrange(70, 180), rng.randrange(1, 99)

    records, catalog = [], []
    for film_id in range(300):
        title, year, runtime, budget_millions = generate_film()
        fields = {
            "title": rng.choices(
                [title, f"{title.upper()} (film)", "Retitled"], [8, 1, 1]
            )[0],
            "Release date": str(year + rng.choice([0, 0, 0, 1])),
            "Running time": f"{runtime + rng.choice([0, 0, 1, 5])} minutes",
            "Budget": rng.choice([f"${budget_millions} million", None]),
            "Box office": f"${3 * budget_millions} million",
        }
        if film_id in mismatched_ids:
            title, year, runtime, budget_millions = generate_film()
        metadata = {
            "title": title,
            "release_date": f"{year}-06-01",
            "runtime": str(runtime),
        }
        financials = {
            "budget": f"{budget_millions}000000",
            "revenue": f"{3 * budget_millions}e6",
        }
        records.append(page(film_id, fields))
        catalog.append(make_catalog_row(film_id, **metadata, **financials))
    return {"records": records, "catalog": catalog}


def collect_suspect_positions(spark, data_dir):
    scored = score_suspect_matches(spark, data_dir).collect()
    return {row.catalog_pos for row in scored if row.suspect}


def test_flags_injected_mismatches_but_not_retitled_films(spark, land):
    mismatched_ids = set(range(0, 300, 20))
    assert (
        collect_suspect_positions(
            spark, land(**build_tables_with_mismatches(mismatched_ids))
        )
        == mismatched_ids
    )


def test_clean_or_empty_tables_have_no_suspect_matches(spark, land):
    assert (
        collect_suspect_positions(spark, land(**build_tables_with_mismatches(set())))
        == set()
    )
    assert collect_suspect_positions(spark, land()) == set()


def test_flags_pairs_with_release_date_conflicts(spark, data_dir):
    conflicts = {
        row.catalog_pos for row in release_date_conflicts(spark, data_dir).collect()
    }
    assert conflicts and conflicts <= collect_suspect_positions(spark, data_dir)


def test_every_matched_pair_has_valid_probability(spark, tmp_path):
    data_dir = write_awkward_tables(tmp_path)
    scored = score_suspect_matches(spark, data_dir).where("suspicion BETWEEN 0 AND 1")
    expected_sql = f"SELECT catalog_pos FROM ({MATCH_FILM_SOURCES})"
    assert_matches_sql(scored.select("catalog_pos"), expected_sql, data_dir)
