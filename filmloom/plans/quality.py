"""Data quality checks across the three sources, to be run with every load."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullif,
    struct,
    when,
)

from filmloom.functions.conversions import is_finite
from filmloom.functions.json_values import has_non_null_value
from filmloom.functions.text import is_null_or_different, is_blank
from filmloom.jobs import job
from filmloom.operators.dedup import first_per_key
from filmloom.operators.profiling import (
    failure_counts,
    missing_value_conditions,
    null_counts,
)
from filmloom.operators.records import parse_selected_keys, picked
from filmloom.operators.shaping import explode_rows, alias_columns, stack
from filmloom.operators.sketches import approx_percentiles
from filmloom.plans.catalog import (
    has_corrupt_flag,
    is_invalid,
    is_non_adult,
    raw_catalog,
    read_typed_catalog,
)
from filmloom.plans.films import has_date_conflict, match_with_catalog
from filmloom.plans.ratings import is_usable, rating_log
from filmloom.plans.rules import (
    CLASSIFICATION_KEYS,
    film_key,
    is_film,
    with_field_types,
)
from filmloom.plans.scrape import (
    deduplicate_films,
    source_keys_for_columns,
    merged_value,
    read_scraped_records,
    convert_film_types,
)
from filmloom.sources.tables import read_table
from filmloom.workspace import checkpoint

# Maps each parsed column to the value it gets when parsing fails.
PARSE_FAILURE_VALUES = {
    "box_office": None,
    "budget": None,
    "release_date": None,
    "running_time": 0,
}
# Scraped columns compared by the matched-pair checks.
PAIR_FIELDS = ("title", "release_date")


@job
def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and populated values in each column of the raw catalog and the ratings log."""

    def profile_table(table_name: str) -> DataFrame:
        counts = null_counts(read_table(spark, data_dir, table_name).drop("pos"))
        return counts.select(lit(table_name).alias("table_name"), "*")

    return stack(profile_table("film_catalog"), profile_table("film_ratings"))


@job
def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the main numeric columns, excluding zeros that mean unknown."""
    nonzero_columns = {
        name: nullif(name, lit(0)) for name in ("budget", "revenue", "runtime")
    }
    catalog_columns = nonzero_columns | {"popularity": col("popularity")}
    rating_columns = {
        "rating": when(is_finite(col("rating")), col("rating")),
        "epoch_seconds": col("epoch_seconds"),
    }
    percentiles = (25, 50, 75)
    return stack(
        approx_percentiles(
            read_typed_catalog(spark, data_dir), catalog_columns, percentiles
        ),
        approx_percentiles(rating_log(spark, data_dir), rating_columns, percentiles),
    )


def _check_records(records: DataFrame) -> DataFrame:
    """Parse each record once and return its `failed` flags and the columns for pair checks."""
    parsed = parse_selected_keys(
        records,
        [
            *CLASSIFICATION_KEYS,
            *source_keys_for_columns([*PARSE_FAILURE_VALUES, *PAIR_FIELDS]),
        ],
    )
    raw_values = parsed.withColumns(
        {name: merged_value(name) for name in PARSE_FAILURE_VALUES}
    )
    checks = {"not_a_film": ~is_film(picked)} | {
        name: when(
            has_non_null_value(merged_value(name)), col(name).eqNullSafe(failure_value)
        )
        for name, failure_value in PARSE_FAILURE_VALUES.items()
    }
    return with_field_types(raw_values, PARSE_FAILURE_VALUES).select(
        struct(*alias_columns(checks)).alias("failed"),
        "pos",
        film_key(picked).alias("imdb_id"),
        *(merged_value(name).alias(name) for name in PAIR_FIELDS),
    )


@job
def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality checks on records, catalog, ratings and pairs, and count failures."""
    records = checkpoint(_check_records(read_scraped_records(spark, data_dir)))
    failure_flags = records.select("failed.*")
    films = first_per_key(records.where("NOT failed.not_a_film"), ["imdb_id"], ["pos"])
    ratings = rating_log(spark, data_dir)
    catalog_checks = {
        "adult_flag": has_corrupt_flag(),
        "catalog_types": when(is_non_adult(), is_invalid()),
    }
    pair_checks = {
        "title_mismatch": is_null_or_different(col("title_wiki"), col("title_kaggle")),
        "blank_title": is_blank(col("title_kaggle")),
        "date_conflict": has_date_conflict(),
    }
    return stack(
        failure_counts(
            failure_flags, {name: col(name) for name in failure_flags.columns}
        ),
        failure_counts(raw_catalog(spark, data_dir), catalog_checks),
        failure_counts(
            ratings,
            {"rating_nulls": reduce(or_, missing_value_conditions(ratings).values())},
        ),
        failure_counts(
            match_with_catalog(convert_film_types(films, PAIR_FIELDS), data_dir),
            pair_checks,
        ),
    )


def _stage_counts(df: DataFrame, **counts: Column) -> DataFrame:
    return df.agg(
        explode_rows({"stage": stage, "n_rows": n} for stage, n in counts.items())
    )


@job
def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each load stage, to show where rows are dropped."""
    films = checkpoint(
        deduplicate_films(read_scraped_records(spark, data_dir), ["release_date"])
    )
    pairs = match_with_catalog(convert_film_types(films, ["release_date"]), data_dir)
    ratings = rating_log(spark, data_dir)
    row_count = count("*")
    return stack(
        _stage_counts(
            read_table(spark, data_dir, "film_records"), records_raw=row_count
        ),
        _stage_counts(
            films,
            records_films=coalesce(F.sum("n_records"), lit(0)),
            records_unique=row_count,
        ),
        _stage_counts(
            raw_catalog(spark, data_dir),
            catalog_raw=row_count,
            catalog_not_adult=count_if(is_non_adult()),
            catalog_clean=count_if(is_non_adult() & ~is_invalid()),
        ),
        _stage_counts(
            pairs, matched=row_count, reconciled=count_if(~has_date_conflict())
        ),
        _stage_counts(
            ratings, ratings_raw=row_count, ratings_usable=count_if(is_usable())
        ),
    )
