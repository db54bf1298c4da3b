"""Tests for scraped key mappings, hard-coded so that changing any entry fails a test."""

from filmloom.plans import rules, scrape
from tests.builders import page

# The keys that hold a title in another language or spelling.
ALTERNATE_TITLE_KEYS = (
    "Also known as, Arabic, Cantonese, Chinese, French, Hangul, Hebrew, Hepburn, Japanese, "
    "Literally, Mandarin, McCune–Reischauer, Original title, Polish, Revised Romanization, "
    "Romanized, Russian, Simplified, Traditional, Yiddish"
).split(", ")
# Source keys for each column, from highest to lowest priority.
FIELD_PRIORITIES = {
    "url": ["url"],
    "imdb_link": ["imdb_link"],
    "title": ["title"],
    "box_office": ["Box office"],
    "budget": ["Budget"],
    "release_date": ["Released", "Release Date", "Original release", "Release date"],
    "running_time": ["Length", "Running time"],
    "language": ["Language"],
    "production_companies": [
        "Productioncompany ",
        "Productioncompanies ",
        "Production company(s)",
    ],
    "country": ["Country of origin", "Country"],
    "distributor": ["Distributed by", "Distributor"],
    "producers": ["Producer", "Produced by", "Producer(s)"],
    "director": ["Directed by", "Director"],
    "starring": ["Starring"],
    "cinematography": ["Cinematography"],
    "editors": ["Edited by", "Editor(s)"],
    "writers": [
        *("Written by", "Story by", "Screenplay by"),
        *("Screen story by", "Adaptation by", "Writer(s)"),
    ],
    "composers": ["Theme music composer", "Music by", "Composer(s)"],
    "based_on": ["Based on"],
}


def test_rules_match_expected_mappings():
    assert list(rules.ALT_TITLE_KEYS) == ALTERNATE_TITLE_KEYS
    assert {
        column: scrape.source_keys_for_columns([column]) for column in rules.FIELDS
    } == FIELD_PRIORITIES
    assert set(rules.SYNONYMS) == {
        keys[-1] for keys in FIELD_PRIORITIES.values() if len(keys) > 1
    }


def test_merge_selects_highest_priority_key(spark, land):
    key_groups = [
        keys[start:] for keys in FIELD_PRIORITIES.values() for start in range(len(keys))
    ]
    records = [page(1, {key: key for key in keys}) for keys in key_groups]
    merged_rows = scrape.merge_synonym_keys(spark, land(records=records)).collect()
    selected_values = {(row.pos, row.field): row["items"] for row in merged_rows}
    assert [selected_values[pos, keys[-1]] for pos, keys in enumerate(key_groups)] == [
        keys[:1] for keys in key_groups
    ]


def test_nests_all_alternate_titles(spark, land):
    record = page(1, dict.fromkeys([*ALTERNATE_TITLE_KEYS, "German"], "a title"))
    nested_row = scrape.nest_alt_titles(spark, land(records=[record])).first()
    assert [title.field for title in nested_row.alt_titles] == ALTERNATE_TITLE_KEYS
