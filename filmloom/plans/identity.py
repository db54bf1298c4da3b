"""Join key coverage across sources, and entity resolution for unmatched or duplicate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    year,
)

from filmloom.functions.json_values import text_of
from filmloom.functions.text import title_key
from filmloom.jobs import job
from filmloom.operators.components import connected_components
from filmloom.operators.joins import Salting, band_join, find_hot_keys, lookup
from filmloom.operators.records import picked
from filmloom.operators.shaping import explode_rows
from filmloom.plans.catalog import read_typed_catalog
from filmloom.plans.films import has_date_conflict, find_hot_catalog_keys, matched_pairs
from filmloom.plans.ratings import rating_log
from filmloom.plans.rules import IMDB_ID_PATTERN
from filmloom.plans.scrape import clean_films, select_film_records, read_scraped_records
from filmloom.workspace import checkpoint, stage

# Match levels for a rating's `movie_id`, from worst to best.
RATING_COVERAGE_CATEGORIES = ("no_id", "unknown", "catalog_only", "reconciled")


@job
def film_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the source join drops, matches once or fans out each `imdb_id`."""
    scraped_keys = select_film_records(
        read_scraped_records(spark, data_dir)
    ).selectExpr("imdb_id", "true AS scraped")
    catalog_keys = read_typed_catalog(spark, data_dir).selectExpr(
        "imdb_id", "false AS scraped", "id"
    )
    key_counts = (
        scraped_keys.unionByName(catalog_keys, allowMissingColumns=True)
        .where("imdb_id IS NOT NULL")
        .groupBy("imdb_id")
        .agg(
            count_if("scraped").alias("n_records"),
            count_if(~col("scraped")).alias("n_catalog_rows"),
            count_distinct("id").alias("n_catalog_ids"),
        )
    )
    coverage = (
        when(col("n_catalog_rows") == 0, "scrape_only")
        .when(col("n_records") == 0, "catalog_only")
        .when(col("n_catalog_rows") == 1, "matched")
        .otherwise("multiplied")
    )
    return key_counts.withColumn("coverage", coverage)


@job
def rating_id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings by match level to check that their movie IDs refer to reconciled films."""
    match_levels = {
        coverage: level for level, coverage in enumerate(RATING_COVERAGE_CATEGORIES)
    }
    reconciled = matched_pairs(spark, data_dir, ["release_date"]).where(
        ~has_date_conflict()
    )
    default_level = when(isnull("movie_id"), match_levels["no_id"]).otherwise(
        match_levels["unknown"]
    )
    id_occurrences = (
        rating_log(spark, data_dir)
        .select("movie_id", default_level.alias("reach"), lit(1).alias("n"))
        .union(
            read_typed_catalog(spark, data_dir).select(
                "id", lit(match_levels["catalog_only"]), lit(0)
            )
        )
        .union(reconciled.select("kaggle_id", lit(match_levels["reconciled"]), lit(0)))
        .where("movie_id IS NOT NULL OR n > 0")
    )
    movies = id_occurrences.groupBy("movie_id").agg(
        F.max("reach").alias("reach"), F.sum("n").alias("n")
    )

    def summarise_category(coverage: str) -> dict:
        in_category = col("reach") == match_levels[coverage]
        n_ratings = coalesce(F.sum(when(in_category, col("n"))), lit(0))
        return {
            "coverage": coverage,
            "n_ratings": n_ratings,
            "n_movies": count(when(in_category, col("movie_id"))),
            "share": try_divide(n_ratings, F.sum("n")),
        }

    return movies.where("n > 0").agg(
        explode_rows(map(summarise_category, RATING_COVERAGE_CATEGORIES))
    )


def _unmatched_titles(
    df: DataFrame,
    pos_column: str,
    other_source_keys: DataFrame,
    salting: Salting | None = None,
) -> DataFrame:
    """Build `band_join` input from rows with a title and release date but no `imdb_id` match."""
    complete_rows = df.where("release_date IS NOT NULL AND title IS NOT NULL")
    return (
        lookup(complete_rows, other_source_keys, ["imdb_id"], "left_anti", salting)
        .select(
            col(pos_column).alias("id"),
            title_key(col("title")).alias("key"),
            year("release_date").alias("level"),
        )
        .where("key != ''")
    )


@job
def link_films_by_title(
    spark: SparkSession, data_dir: str, max_year_gap: int = 1
) -> DataFrame:
    """Find candidate matches by title and release year for films with no `imdb_id` match.

    Every candidate pair is returned. It is `unambiguous` if neither row has another candidate.
    """
    films = checkpoint(
        clean_films(read_scraped_records(spark, data_dir), ["title", "release_date"])
    )
    catalog = read_typed_catalog(spark, data_dir).withColumnRenamed(
        "pos", "catalog_pos"
    )
    salting = find_hot_catalog_keys(spark, data_dir, "imdb_id")
    candidate_pairs = band_join(
        _unmatched_titles(films, "pos", catalog.select("imdb_id").distinct()),
        _unmatched_titles(catalog, "catalog_pos", films.select("imdb_id"), salting),
        max_year_gap,
    )
    return candidate_pairs.selectExpr(
        "left_id AS record_pos",
        "right_id AS catalog_pos",
        "key AS title_key",
        "abs(left_level - right_level) AS year_gap",
        "left_partners = 1 AND right_partners = 1 AS unambiguous",
    )


def _build_identity_members(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Union film records and catalog rows, with their `imdb_id` and source-specific `own_key`.

    `own_key` is built from the page URL or catalog ID. Rows without one get a unique surrogate key.
    """
    scraped_members = select_film_records(records, ["url"]).select(
        lit("scrape").alias("origin"),
        "pos",
        "imdb_id",
        text_of(picked("url")).alias("own"),
    )
    valid_imdb_id = when(
        col("imdb_id").rlike(rf"\A{IMDB_ID_PATTERN}\z"), col("imdb_id")
    )
    catalog_members = catalog.select(
        lit("catalog"), "pos", valid_imdb_id, col("id").cast("string")
    )
    return scraped_members.union(catalog_members).selectExpr(
        "origin",
        "pos",
        "imdb_id",
        "origin || IF(own != '', ' key ' || own, ' row ' || pos) AS own_key",
    )


def _salted_lookup(
    members: DataFrame, lookup_table: DataFrame, join_key: str
) -> DataFrame:
    return lookup(
        members,
        lookup_table,
        [join_key],
        salting=find_hot_keys(members, join_key, ["pos"]),
    )


def group_by_identity(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Group raw `records` and cleaned `catalog` rows by shared IDs; see `film_identity_groups`.

    Each `own_key` maps to its minimum `imdb_id`, the `anchor`. Only rows whose `imdb_id` differs
    from their anchor add an edge, so the graph contains only conflicting IDs, never pairs of rows.
    """
    members = checkpoint(_build_identity_members(records, catalog))
    canonical_ids = members.groupBy("own_key").agg(F.min("imdb_id").alias("anchor"))
    mapped_members = stage(_salted_lookup(members, canonical_ids, "own_key"), "members")
    components = connected_components(
        mapped_members.selectExpr("imdb_id AS a", "anchor AS b")
    )

    nodes = mapped_members.select(
        "origin", "pos", coalesce("anchor", "own_key").alias("node")
    )
    label = coalesce("component", "node").alias("label")
    labelled = checkpoint(
        _salted_lookup(nodes, components, "node").select("origin", "pos", label)
    )
    groups = labelled.groupBy("label").agg(
        F.min(struct("origin", "pos")).alias("first"), count("*").alias("group_size")
    )
    return _salted_lookup(labelled, groups, "label").selectExpr(
        "origin",
        "pos",
        "first.origin AS group_origin",
        "first.pos AS group_pos",
        "group_size",
    )


@job
def film_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group film records and catalog rows that are transitively linked by shared identifiers.

    IMDb IDs link rows across sources, page URLs within the scrape and catalog IDs within the
    catalog. Large groups reveal duplicates and conflicting IDs that the merged output hides.
    """
    return group_by_identity(
        read_scraped_records(spark, data_dir), read_typed_catalog(spark, data_dir)
    )
