"""Tests for field synonym suggestions, using injected and held-out synonyms."""

import pytest

from filmloom.models.synonyms import (
    KNOWN_LABELS,
    read_films_from_both_scrapes,
    rank_synonyms,
    suggest_synonym_keys,
)
from tests.builders import page


def as_mapping(suggestions):
    return dict(suggestions.select("field", "suggested_field").collect())


def test_detects_synonyms_from_each_signal(spark, land):
    country = {"Country": "Norland"}
    first_scrape = [
        page(n, {"Budget": f"${n} million", "Mood": n, **country}) for n in range(20)
    ]
    first_scrape += [
        page(n, {"Made in": "Norland", "box-office": "?", "": None})
        for n in range(20, 30)
    ]
    later_scrape = [
        page(n, {"Outlay": f"${n} million", "Set in": "Norland", **country})
        for n in range(9)
    ]
    data_dir = land(records=[*first_scrape, *later_scrape, None], record_files=["["])
    suggestions = suggest_synonym_keys(spark, data_dir)
    assert as_mapping(suggestions) == {
        "Outlay": "Budget",
        "Made in": "Country",
        "box-office": "Box office",
    }


def test_detects_renamed_key_without_shared_values(spark, land):
    first_scrape = [page(n, {"Starring": f"Actor {n}"}) for n in range(20)]
    later_scrape = [page(n, {"Cast": f"Actor {n}"}) for n in range(20, 40)]
    suggestions = suggest_synonym_keys(
        spark, land(records=first_scrape, record_files=[later_scrape])
    )
    assert as_mapping(suggestions) == {"Cast": "Starring"}


def test_detects_schema_drift_in_later_scrape(spark, data_dir):
    suggestions = as_mapping(suggest_synonym_keys(spark, data_dir))
    assert suggestions["Cost"] == "Budget"
    assert suggestions["Photographed by"] == "Cinematography"
    assert not {"year", "Genre", "Narrated by"} & set(suggestions)


def test_recovers_held_out_synonyms(spark, data_dir):
    held_out = {
        "Country of origin": "Country",
        "Distributed by": "Distributor",
        "Productioncompanies ": "Production company(s)",
    }
    known_labels = {
        field: [label for label in labels if label not in held_out]
        for field, labels in KNOWN_LABELS.items()
    }
    suggestions = rank_synonyms(
        read_films_from_both_scrapes(spark, data_dir), known_labels, 0.0
    )
    assert held_out.items() <= as_mapping(suggestions).items()


def test_empty_input_produces_no_suggestions(spark, land):
    assert suggest_synonym_keys(spark, land()).isEmpty()


def test_rejects_more_fields_than_fit_in_bitmask(spark, land):
    known_labels = {f"field {i}": [f"field {i}"] for i in range(64)}
    with pytest.raises(ValueError, match="at most 63 fields"):
        rank_synonyms(read_films_from_both_scrapes(spark, land()), known_labels, 0.5)
