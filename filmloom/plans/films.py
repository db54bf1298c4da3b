"""Build the film table by joining scraped films to the catalog and reconciling shared columns."""

import datetime
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, trim, when

from filmloom.functions.conversions import fallback_if_zero, whole_number
from filmloom.jobs import job
from filmloom.operators.dedup import first_per_key
from filmloom.operators.joins import Salting, lookup, sketch_hot_keys
from filmloom.operators.shaping import explode_rows
from filmloom.operators.widening import zero_if_null
from filmloom.plans.catalog import raw_catalog, read_typed_catalog
from filmloom.plans.ratings import rating_log, wide_rating_counts
from filmloom.plans.scrape import ALL_FIELDS, clean_films, read_scraped_records
from filmloom.sources.tables import stored_bytes

# Schema of the published film table: column names and types, in output order.
FILM_COLUMNS = {
    "imdb_id": "string",
    "kaggle_id": "bigint",
    "title": "string",
    "original_title": "string",
    "tagline": "string",
    "belongs_to_collection": "string",
    "wikipedia_url": "string",
    "imdb_link": "string",
    "runtime": "double",
    "budget": "double",
    "revenue": "double",
    "release_date": "date",
    "popularity": "double",
    "vote_average": "double",
    "vote_count": "bigint",
    "genres": "string",
    "original_language": "string",
    "overview": "string",
    "spoken_languages": "string",
    "country": "array<string>",
    "production_companies": "string",
    "production_countries": "string",
    "distributor": "array<string>",
    "producers": "array<string>",
    "director": "array<string>",
    "starring": "array<string>",
    "cinematography": "array<string>",
    "editors": "array<string>",
    "writers": "array<string>",
    "composers": "array<string>",
    "based_on": "array<string>",
}
FILM_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FILM_COLUMNS.items()
)

# Columns present in both sources. The join suffixes them with _wiki (scrape) or _kaggle (catalog).
SHARED_COLUMNS = ("title", "budget", "release_date", "production_companies")

# Scraped columns required by the film table; the excluded ones always come from the catalog.
PUBLISHED_FIELDS = tuple(
    name
    for name in ALL_FIELDS
    if name not in ("title", "language", "production_companies")
)
MEASURE_FIELDS = ("running_time", "budget", "box_office")

# A scraped date after RECENT_AFTER with a catalog date before OLD_BEFORE indicates a false match.
RECENT_AFTER = datetime.date(1996, 1, 1)
OLD_BEFORE = datetime.date(1965, 1, 1)

# Skip hot key detection for catalogs up to this size, which a single task can easily process.
ONE_TASK_BYTES = 4 << 20


class Measure(NamedTuple):
    """Names of the scraped and catalog columns that hold the same measure."""

    scraped: str
    catalog: str

    def resolved(self) -> Column:
        """Return the catalog value, or the scraped value if the catalog has 0 (unknown)."""
        return fallback_if_zero(col(self.catalog), col(self.scraped))


MEASURES = {
    "runtime": Measure("running_time", "runtime"),
    "budget": Measure("budget_wiki", "budget_kaggle"),
    "revenue": Measure("box_office", "revenue"),
}


def _with_suffix(rows: DataFrame, suffix: str, **renames: str) -> DataFrame:
    return rows.withColumnsRenamed(
        renames | {name: name + suffix for name in SHARED_COLUMNS}
    )


def find_hot_catalog_keys(
    spark: SparkSession, data_dir: str, key: str
) -> Salting | None:
    """Return the salting config, if needed, for a join on `key` ('imdb_id' or 'kaggle_id')."""
    if stored_bytes(spark, data_dir, "film_catalog") <= ONE_TASK_BYTES:
        return None
    keys = raw_catalog(spark, data_dir).withColumn(
        "kaggle_id", whole_number(trim("id"))
    )
    return sketch_hot_keys(keys, key, ["catalog_pos"])


def join_sources(
    films: DataFrame,
    catalog: DataFrame,
    salting: Salting | None,
    match_null_keys: bool = False,
) -> DataFrame:
    """Inner join the cleaned `catalog` to the cleaned scraped `films` on `imdb_id`.

    Returns one row per matched catalog row. With `match_null_keys`, the single scraped film with
    a null key is joined to every catalog row with a null key.
    """
    catalog_films = _with_suffix(catalog, "_kaggle", pos="catalog_pos", id="kaggle_id")
    scraped_films = _with_suffix(films, "_wiki", pos="record_pos")
    # Force a sort-merge join: Spark underestimates the parsed films' size and would broadcast them.
    return lookup(
        catalog_films,
        scraped_films.hint("merge"),
        ["imdb_id"],
        "inner",
        salting,
        match_null_keys,
    )


def match_with_catalog(
    films: DataFrame, data_dir: str, match_null_keys: bool = False
) -> DataFrame:
    """Join `films` to the catalog stored in `data_dir` using `join_sources`."""
    catalog = read_typed_catalog(films.sparkSession, data_dir)
    salting = find_hot_catalog_keys(films.sparkSession, data_dir, "imdb_id")
    return join_sources(films, catalog, salting, match_null_keys)


def has_date_conflict() -> Column:
    """Flag a recent scraped film joined to a much older catalog film. False if a date is null."""
    scraped_date = col("release_date_wiki")
    catalog_date = col("release_date_kaggle")
    return coalesce(
        (scraped_date > RECENT_AFTER) & (catalog_date < OLD_BEFORE), lit(False)
    )


def reconcile(pairs: DataFrame) -> DataFrame:
    """Drop pairs with a date conflict and resolve shared columns into the film table's columns."""
    resolved = pairs.where(~has_date_conflict()).withColumns(
        {name: measure.resolved() for name, measure in MEASURES.items()}
    )
    catalog_renames = {
        f"{name}_kaggle": name for name in SHARED_COLUMNS if name not in MEASURES
    }
    return resolved.withColumnsRenamed({"url": "wikipedia_url", **catalog_renames})


def matched_pairs(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str],
    match_null_keys: bool = False,
) -> DataFrame:
    """Join the initial load's scrape and catalog, including only the given scraped `fields`."""
    films = clean_films(read_scraped_records(spark, data_dir), fields)
    return match_with_catalog(films, data_dir, match_null_keys)


def reconciled_films(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = PUBLISHED_FIELDS
) -> DataFrame:
    """Reconcile the source tables, reading `fields` plus the fields that `reconcile` requires."""
    required_fields = tuple(dict.fromkeys([*fields, "release_date", *MEASURE_FIELDS]))
    return reconcile(matched_pairs(spark, data_dir, required_fields))


def distinct_films(films: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate reconciled `films` by `imdb_id`, keeping `columns` from the first catalog row."""
    projected = films.select("imdb_id", "catalog_pos", *columns)
    return first_per_key(projected, ["imdb_id"], ["catalog_pos"])


def with_rating_counts(
    films: DataFrame, ratings: DataFrame, salting: Salting | None = None
) -> DataFrame:
    """Return the film table with one count column per rating value; unrated films get zeros."""
    counts = wide_rating_counts(ratings).withColumnRenamed("movie_id", "kaggle_id")
    count_columns = counts.columns[1:]
    return lookup(films, counts, ["kaggle_id"], salting=salting).selectExpr(
        *FILM_COLUMNS, *map(zero_if_null, count_columns)
    )


@job
def match_film_sources(
    spark: SparkSession, data_dir: str, match_null_keys: bool = False
) -> DataFrame:
    """Join scraped films to catalog rows and return their overlapping columns side by side."""
    fields = (
        "title",
        "release_date",
        "language",
        "production_companies",
        *MEASURE_FIELDS,
    )
    return matched_pairs(spark, data_dir, fields, match_null_keys).select(
        *("catalog_pos", "record_pos", "imdb_id", "kaggle_id"),
        *("title_wiki", "title_kaggle"),
        *(column for measure in MEASURES.values() for column in measure),
        *("release_date_wiki", "release_date_kaggle"),
        *("language", "original_language"),
        *("production_companies_wiki", "production_companies_kaggle"),
    )


@job
def null_key_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the false matches that `match_null_keys` produces, with their resolved measures."""
    fields = ("title", "release_date", *MEASURE_FIELDS)
    null_key_pairs = matched_pairs(spark, data_dir, fields, match_null_keys=True).where(
        "imdb_id IS NULL"
    )
    return null_key_pairs.select(
        *("catalog_pos", "record_pos", "kaggle_id"),
        *("title_wiki", "title_kaggle", "release_date_wiki", "release_date_kaggle"),
        has_date_conflict().alias("date_conflict"),
        *(measure.resolved().alias(name) for name, measure in MEASURES.items()),
    )


@job
def reconcile_films(
    spark: SparkSession, data_dir: str, match_null_keys: bool = False
) -> DataFrame:
    """Build the 31-column film table from the scrape and the catalog.

    The catalog is the more consistent source, so it takes precedence for shared columns. The scrape
    supplies the credits, and any runtime, budget or revenue that is 0 in the catalog. Films with a
    null join key are excluded unless `match_null_keys` is set; review `null_key_matches` first.
    """
    pairs = matched_pairs(spark, data_dir, PUBLISHED_FIELDS, match_null_keys)
    return reconcile(pairs).select(*FILM_COLUMNS)


@job
def films_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the film table with each film's rating count per rating value."""
    films = reconciled_films(spark, data_dir)
    ratings = rating_log(spark, data_dir)
    return with_rating_counts(
        films, ratings, find_hot_catalog_keys(spark, data_dir, "kaggle_id")
    )


@job
def fallback_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which source supplied each film's runtime, budget and revenue."""
    pairs = matched_pairs(spark, data_dir, ("release_date", *MEASURE_FIELDS))
    unpivoted_measures = explode_rows(
        {
            "measure": name,
            "imdb_id": col("imdb_id"),
            "catalog_value": col(measure.catalog).cast("double"),
            "scraped_value": col(measure.scraped),
            "final_value": measure.resolved(),
        }
        for name, measure in MEASURES.items()
    )
    origin = (
        when(isnull("final_value"), "none")
        .when(col("catalog_value") == 0, "scrape")
        .otherwise("catalog")
    )
    valid_pairs = pairs.where(~has_date_conflict())
    return valid_pairs.select("catalog_pos", unpivoted_measures).withColumn(
        "origin", origin
    )
