"""Clean semi-structured JSON records from scraped pages into one typed row per film."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    parse_json,
    struct,
    to_json,
)

from filmloom.functions.json_values import has_non_null_value, items_of, text_of
from filmloom.functions.reuse import built_once
from filmloom.jobs import job
from filmloom.operators.dedup import first_per_key
from filmloom.operators.records import (
    entry,
    explode_entries,
    first_present,
    select_keys,
    count_key_usage,
    merge_synonyms,
    nest_keys,
    parse_records,
    parse_selected_keys,
    picked,
    present_entries,
    put_entries,
)
from filmloom.operators.shaping import (
    explode_rows,
    alias_columns,
    with_columns_evaluated_once,
)
from filmloom.plans.rules import (
    ALT_TITLE_KEYS,
    FIELDS,
    SYNONYMS,
    CLASSIFICATION_KEYS,
    alt_titles,
    film_key,
    is_dense,
    is_film,
    source_keys_for_field,
    verdict,
    with_field_types,
)
from filmloom.sinks.tables import SnapshotTable
from filmloom.sources.tables import read_for_parsing
from filmloom.workspace import cached, new_folder

ALL_FIELDS = tuple(FIELDS)


def read_scraped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed records of the first scrape as `pos` and `json_text`."""
    return read_for_parsing(spark, data_dir, "film_records")


def source_keys_for_columns(columns: Iterable[str]) -> list[str]:
    """Return all source keys for the given cleaned film columns."""
    return [key for name in columns for key in source_keys_for_field(FIELDS[name].key)]


@built_once
def merged_value(column: str) -> Column:
    """Coalesce the source keys of `column` into one raw value. The keys must already be extracted."""
    return first_present(picked, source_keys_for_columns([column]))


def select_film_records(records_df: DataFrame, keys: Iterable[str] = ()) -> DataFrame:
    """Filter to film records, extracting `keys` and adding `imdb_id`."""
    films_df = parse_selected_keys(records_df, [*CLASSIFICATION_KEYS, *keys]).where(
        is_film(picked)
    )
    return films_df.withColumn("imdb_id", film_key(picked))


def parse_films(records_df: DataFrame) -> DataFrame:
    """Parse all keys and filter to film records."""
    return parse_records(records_df).where(is_film(entry))


def deduplicate_films(
    records_df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str] = ("pos",),
    with_alt_titles: bool = False,
) -> DataFrame:
    """Keep the first record per `imdb_id`, with untyped `columns` and an `n_records` count."""
    keys = source_keys_for_columns(columns)
    column_exprs = {name: merged_value(name) for name in columns}
    if with_alt_titles:
        keys += ALT_TITLE_KEYS
        column_exprs["alt_titles"] = alt_titles(picked)
    films_df = select_film_records(records_df, keys).select(
        *order_by, "imdb_id", *alias_columns(column_exprs)
    )
    return first_per_key(films_df, ["imdb_id"], order_by, count_as="n_records")


@built_once
def _density_check(column: str) -> Column:
    return is_dense(count_if(has_non_null_value(col(column))), count("*")).alias(column)


def convert_film_types(films_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert `columns` from `deduplicate_films` to their target types, nulling out sparse ones.

    Density is computed in a subquery that reuses the deduplication shuffle, so records are
    parsed once and no intermediate result has to be persisted.
    """
    density_flags = films_df.agg(struct(*map(_density_check, columns))).scalar()
    typed_df = with_field_types(films_df, columns).withColumn("_dense", density_flags)
    return with_columns_evaluated_once(
        typed_df, **{c: expr(f"IF(_dense.{c}, {c}, NULL)") for c in columns}
    ).drop("_dense")


def clean_films(
    records_df: DataFrame,
    columns: Sequence[str] = ALL_FIELDS,
    order_by: Sequence[str] = ("pos",),
    with_alt_titles: bool = False,
) -> DataFrame:
    """Return one typed row per `imdb_id`. Selecting fewer `columns` cuts parse and shuffle cost."""
    films_df = deduplicate_films(records_df, columns, order_by, with_alt_titles)
    return convert_film_types(films_df.drop("n_records"), columns)


@job
def clean_film_records(
    spark: SparkSession, data_dir: str, with_alt_titles: bool = False
) -> DataFrame:
    """Clean the scraped records into a typed table with one row per `imdb_id`.

    Drops non-film pages, merges synonym keys, keeps the first record per `imdb_id`, and parses
    monetary amounts, dates and durations. A field that is missing or at least 90% null becomes an
    all-null column, so the schema never depends on the data. Alternate titles never get separate
    columns; `with_alt_titles` returns them in a single nested column, as in `nest_alt_titles`.
    """
    return clean_films(
        read_scraped_records(spark, data_dir), with_alt_titles=with_alt_titles
    )


@job
def filter_film_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each scraped record with 'film' or its rejection reason."""
    records_df = parse_selected_keys(
        read_scraped_records(spark, data_dir), CLASSIFICATION_KEYS
    )
    return records_df.select("pos", verdict(picked).alias("verdict"))


@job
def dedup_film_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first film record per `imdb_id` in source order, and count the records per ID."""
    films_df = deduplicate_films(read_scraped_records(spark, data_dir), ["url"])
    return films_df.withColumn("url", text_of(col("url")))


@job
def nest_alt_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each film record's alternate title keys into a single nested column."""
    films_df = parse_films(read_scraped_records(spark, data_dir))
    return films_df.withColumn("alt_titles", alt_titles(entry)).selectExpr(
        "pos",
        "alt_titles",
        "size(record) - ifnull(array_size(alt_titles), 0) AS n_other_keys",
    )


@job
def merge_synonym_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge synonym keys and return one row per film record and field."""
    films_df = merge_synonyms(
        parse_films(read_scraped_records(spark, data_dir)), SYNONYMS
    )
    entries_df = explode_entries(films_df, "pos")
    return entries_df.select("pos", "field", items_of(col("value")).alias("items"))


@job
def overwritten_synonym_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values discarded when synonym keys are merged, each with the retained value."""
    keys_by_field = {field: source_keys_for_field(field) for field in SYNONYMS}
    films_df = select_film_records(
        read_scraped_records(spark, data_dir), sum(keys_by_field.values(), ())
    )
    candidates = explode_rows(
        {"field": field, "rivals": present_entries(picked, keys)}
        for field, keys in keys_by_field.items()
    )
    conflicts_df = films_df.select("pos", candidates).where("size(rivals) > 1")
    overwritten_df = conflicts_df.selectExpr(
        "pos",
        "field",
        "rivals[0] AS winner",
        "explode(slice(rivals, 2, size(rivals))) AS loser",
    )
    return overwritten_df.select(
        "pos",
        col("loser.key").alias("lost_key"),
        "field",
        col("winner.key").alias("winning_key"),
        items_of(col("loser.value")).alias("lost_items"),
        items_of(col("winner.value")).alias("winning_items"),
    ).where("lost_items IS NOT NULL AND lost_items IS DISTINCT FROM winning_items")


def harmonised_films(records_df: DataFrame) -> DataFrame:
    """Return the first record per `imdb_id` as `pos` and a `record` map of all its fields.

    Alternate titles are nested under `alt_titles`, synonyms are merged and `imdb_id` is added.
    """
    films_df = parse_films(records_df).select(
        "pos", film_key(entry).alias("imdb_id"), "record"
    )
    imdb_id_variant = coalesce(col("imdb_id").cast("variant"), parse_json(lit("null")))
    return (
        first_per_key(films_df, ["imdb_id"], ["pos"])
        .transform(nest_keys, ALT_TITLE_KEYS, "alt_titles")
        .transform(merge_synonyms, SYNONYMS)
        .transform(put_entries, {"imdb_id": imdb_id_variant})
        .select("pos", "record")
    )


@job
def prune_sparse_fields(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count nulls per field in the deduplicated films and drop fields that are at least 90% null.

    Writes the pruned records as JSON to the `pruned_records` table and returns the counts.
    """
    table = SnapshotTable(
        spark, f"{target or new_folder(spark, 'scrape')}/pruned_records"
    )
    with cached(harmonised_films(read_scraped_records(spark, data_dir))) as films_df:
        usage_df, n_films = count_key_usage(films_df)
        n_records = lit(n_films).cast("bigint")
        report_df = usage_df.select(
            "field",
            n_records.alias("n_records"),
            (n_records - col("n_filled")).alias("n_null"),
            is_dense(col("n_filled"), n_records).alias("kept"),
        )
        # Safe to collect: each dense field is non-null in over 10% of records, so their count
        # is less than ten times the average number of fields per record.
        dense_fields = [row.field for row in report_df.where("kept").collect()]
        json_col = to_json("record").alias("json_text")
        with table.replace("pruned") as commit:
            commit.write(select_keys(films_df, dense_fields).select("pos", json_col))
    return report_df
