"""Field mappings and cleaning rules for scraped records. Extend them when the pages change."""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    regexp_substr,
    struct,
    transform,
    when,
)

from filmloom.functions.dates import first_date
from filmloom.functions.durations import extract_first_duration
from filmloom.functions.json_values import items_of, kind_of, text_of
from filmloom.functions.money import collapse_ranges, dollars, strip_citations
from filmloom.functions.reuse import built_once
from filmloom.operators.records import ValueGetter, first_present, present_entries

# Synonym keys for each field, in priority order. The canonical key has the lowest priority.
SYNONYMS = {
    "Composer(s)": ("Theme music composer", "Music by"),
    "Country": ("Country of origin",),
    "Director": ("Directed by",),
    "Distributor": ("Distributed by",),
    "Editor(s)": ("Edited by",),
    "Producer(s)": ("Producer", "Produced by"),
    "Production company(s)": ("Productioncompany ", "Productioncompanies "),
    "Release date": ("Released", "Release Date", "Original release"),
    "Running time": ("Length",),
    "Writer(s)": (
        "Written by",
        "Story by",
        "Screenplay by",
        "Screen story by",
        "Adaptation by",
    ),
}

# Keys that hold the film's title in another language or spelling.
ALT_TITLE_KEYS = (
    "Also known as",
    "Arabic",
    "Cantonese",
    "Chinese",
    "French",
    "Hangul",
    "Hebrew",
    "Hepburn",
    "Japanese",
    "Literally",
    "Mandarin",
    "McCune–Reischauer",
    "Original title",
    "Polish",
    "Revised Romanization",
    "Romanized",
    "Russian",
    "Simplified",
    "Traditional",
    "Yiddish",
)

# The IMDb link key, the pattern of the ID in that link, and the key that identifies a series.
LINK_KEY = "imdb_link"
IMDB_ID_PATTERN = "tt[0-9]{7}"
SERIES_KEY = "No. of episodes"


def source_keys_for_field(field: str) -> tuple[str, ...]:
    """Return all source keys for `field`, in priority order."""
    return (*SYNONYMS.get(field, ()), field)


CLASSIFICATION_KEYS = (*source_keys_for_field("Director"), LINK_KEY, SERIES_KEY)


def verdict(value_of: ValueGetter) -> Column:
    """Return 'film' or a rejection reason for a parsed record. Checks key presence, not values."""
    return (
        when(isnull("record"), "damaged")
        .when(
            first_present(value_of, source_keys_for_field("Director")).isNull(),
            "no_director",
        )
        .when(value_of(LINK_KEY).isNull(), "no_link")
        .when(value_of(SERIES_KEY).isNotNull(), "series")
        .otherwise("film")
    )


@built_once
def is_film(value_of: ValueGetter) -> Column:
    """Return whether the parsed record describes a film."""
    return verdict(value_of) == "film"


@built_once
def film_key(value_of: ValueGetter) -> Column:
    """Extract the IMDb ID, the catalog join key, from the record's link; null if there is none."""
    link = value_of(LINK_KEY)
    return when(
        kind_of(link) == "string",
        regexp_substr(link.cast("string"), lit(IMDB_ID_PATTERN)),
    )


def alt_titles(value_of: ValueGetter) -> Column:
    """Return alternate titles as an array of (`field`, `titles`) structs; null if there are none."""
    title_structs = transform(
        present_entries(value_of, ALT_TITLE_KEYS),
        lambda entry: struct(
            entry["key"].alias("field"), items_of(entry["value"]).alias("titles")
        ),
    )
    return when(first_present(value_of, ALT_TITLE_KEYS).isNotNull(), title_structs)


def is_dense(n_non_null: Column, n_records: Column) -> Column:
    """Return whether a field is non-null in more than 10% of records."""
    return n_non_null * 10 > n_records


def _box_office_text(value: Column) -> Column:
    return collapse_ranges(text_of(value))


def _budget_text(value: Column) -> Column:
    return strip_citations(collapse_ranges(text_of(value)))


def _date_text(value: Column) -> Column:
    """Extract text from strings and lists only, so a JSON number is not parsed as a year."""
    return when(kind_of(value).isin("string", "list"), text_of(value))


def _parse_minutes(text: Column) -> Column:
    return extract_first_duration(text).minutes


class Field(NamedTuple):
    """Spec for a cleaned film column: its source key, `read` function and optional `parse` step."""

    key: str
    read: Callable[[Column], Column]
    parse: Callable[[Column], Column] | None = None


FIELDS = {
    "url": Field("url", text_of),
    "imdb_link": Field(LINK_KEY, text_of),
    "title": Field("title", text_of),
    "box_office": Field("Box office", _box_office_text, dollars),
    "budget": Field("Budget", _budget_text, dollars),
    "release_date": Field("Release date", _date_text, first_date),
    "running_time": Field("Running time", text_of, _parse_minutes),
    "language": Field("Language", items_of),
    "production_companies": Field("Production company(s)", items_of),
    "country": Field("Country", items_of),
    "distributor": Field("Distributor", items_of),
    "producers": Field("Producer(s)", items_of),
    "director": Field("Director", items_of),
    "starring": Field("Starring", items_of),
    "cinematography": Field("Cinematography", items_of),
    "editors": Field("Editor(s)", items_of),
    "writers": Field("Writer(s)", items_of),
    "composers": Field("Composer(s)", items_of),
    "based_on": Field("Based on", items_of),
}


@built_once
def _apply_step(step: Callable[[Column], Column], column: str) -> Column:
    return step(col(column))


def with_field_types(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Convert the raw values in `columns` to the types defined by `FIELDS`.

    Parsers reference their input text several times, so it is extracted in a separate projection.
    """
    extracted_df = df.withColumns({c: _apply_step(FIELDS[c].read, c) for c in columns})
    return extracted_df.withColumns(
        {c: _apply_step(FIELDS[c].parse, c) for c in columns if FIELDS[c].parse}
    )
