"""Compare matched pairs from the two film sources to validate the merge rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    stddev_pop,
    try_divide,
    when,
    year,
)

from filmloom.functions.json_values import json_of
from filmloom.functions.text import is_null_or_different, is_blank
from filmloom.jobs import job
from filmloom.operators.distributions import exact_quantiles, scatter_grids
from filmloom.operators.profiling import profile_constant_columns
from filmloom.operators.shaping import explode_rows
from filmloom.plans.films import (
    FILM_COLUMNS,
    MEASURE_FIELDS,
    MEASURES,
    Measure,
    has_date_conflict,
    match_with_catalog,
    matched_pairs,
    reconciled_films,
)
from filmloom.plans.scrape import (
    deduplicate_films,
    read_scraped_records,
    convert_film_types,
)
from filmloom.workspace import checkpoint

ONE_BILLION = 10**9


@job
def title_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the matched pairs where the titles differ or either title is null."""
    return (
        matched_pairs(spark, data_dir, ["title"])
        .where(is_null_or_different(col("title_wiki"), col("title_kaggle")))
        .select("catalog_pos", "imdb_id", "title_wiki", "title_kaggle")
    )


@job
def incomplete_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs missing a catalog title or a scraped release date, one row per problem."""
    problems = array(
        when(is_blank(col("title_kaggle")), "blank_title"),
        when(isnull("release_date_wiki"), "no_scraped_date"),
    )
    return (
        matched_pairs(spark, data_dir, ["title", "release_date"])
        .select(
            "catalog_pos",
            explode(problems).alias("problem"),
            "imdb_id",
            "title_wiki",
            "title_kaggle",
            "release_date_kaggle",
        )
        .where("problem IS NOT NULL")
    )


@job
def release_date_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs reconciliation drops: recent scraped films matched to much older ones."""
    pairs = matched_pairs(spark, data_dir, ["title", "release_date"])
    return pairs.where(has_date_conflict()).select(
        "catalog_pos",
        "record_pos",
        "imdb_id",
        "title_wiki",
        "title_kaggle",
        "release_date_wiki",
        "release_date_kaggle",
        datediff("release_date_wiki", "release_date_kaggle").alias("days_apart"),
    )


@job
def compare_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs by scraped and catalog release year; large differences indicate bad matches."""
    scraped = col("release_date_wiki")
    catalog = col("release_date_kaggle")
    return (
        matched_pairs(spark, data_dir, ["release_date"])
        .where(scraped.isNotNull() & catalog.isNotNull())
        .groupBy(year(scraped).alias("year_wiki"), year(catalog).alias("year_kaggle"))
        .agg(
            count("*").alias("n_films"),
            count_if(scraped == catalog).alias("n_same_day"),
        )
    )


@job
def compare_numeric_sources(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compute 2D histograms of scraped versus catalog runtime, budget and revenue.

    Nulls are treated as 0, so values missing from either source appear along the axes. A second
    revenue histogram excludes box office outliers of one billion or more.
    """
    plots = {
        name: tuple(
            coalesce(col(column).cast("double"), lit(0.0)) for column in measure
        )
        for name, measure in MEASURES.items()
    }
    under_billion = when(col("box_office") < ONE_BILLION, col("box_office"))
    plots["revenue_under_billion"] = (under_billion, plots["revenue"][1])
    grids = scatter_grids(matched_pairs(spark, data_dir, MEASURE_FIELDS), plots, bins)
    return grids.withColumnsRenamed({"plot": "comparison", "n": "n_films"})


def _agreement(name: str, measure: Measure) -> dict:
    """Build coverage and correlation aggregates for a measure. Unknown values must be null."""
    has_scraped, has_catalog = map(isnotnull, measure)
    x, y = (when(has_scraped & has_catalog, col(column)) for column in measure)
    both_have_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return {
        "measure": name,
        "n_both": count_if(has_scraped & has_catalog),
        "n_scraped_only": count_if(has_scraped & ~has_catalog),
        "n_catalog_only": count_if(~has_scraped & has_catalog),
        "n_neither": count_if(~has_scraped & ~has_catalog),
        "correlation": when(both_have_variance, correlation),
    }


@job
def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness and consistency of runtime, budget and revenue across sources."""
    columns = [column for measure in MEASURES.values() for column in measure]
    pairs = checkpoint(
        matched_pairs(spark, data_dir, MEASURE_FIELDS).selectExpr(
            *(f"nullif(double({column}), 0) AS {column}" for column in columns)
        )
    )
    abs_diffs = pairs.select(
        explode_rows(
            {
                "measure": name,
                "value": F.abs(col(measure.scraped) - col(measure.catalog)),
            }
            for name, measure in MEASURES.items()
        )
    )
    frequencies = (
        abs_diffs.dropna().groupBy("measure", "value").agg(count("*").alias("n"))
    )
    medians = exact_quantiles(frequencies, ["measure"], {"median_gap": 0.5})
    summary = pairs.agg(explode_rows(_agreement(*item) for item in MEASURES.items()))
    # `medians` has one row per measure, so it is safe to broadcast.
    joined = summary.join(broadcast(medians), "measure", "left")
    return joined.select(*summary.columns[:-1], "median_gap", "correlation")


@job
def language_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reconciled films by scraped language, treating each list as a single value."""
    raw = deduplicate_films(
        read_scraped_records(spark, data_dir), ["language", "release_date"]
    )
    films = convert_film_types(
        raw.withColumn("language", json_of(col("language"))), ["release_date"]
    )
    return (
        match_with_catalog(films, data_dir)
        .where(~has_date_conflict())
        .groupBy(col("language").alias("language_json"))
        .agg(count("*").alias("n_films"))
    )


@job
def original_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reconciled films by catalog language code, to compare with the scraped language."""
    valid_pairs = matched_pairs(spark, data_dir, ["release_date"]).where(
        ~has_date_conflict()
    )
    return valid_pairs.groupBy("original_language").agg(count("*").alias("n_films"))


@job
def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each film column, and the catalog's video flag, is constant."""
    return profile_constant_columns(
        reconciled_films(spark, data_dir).select(*FILM_COLUMNS, "video")
    )
