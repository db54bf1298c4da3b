"""Refresh the published film table from incremental deliveries of both sources.

A delivery may update a film in only one source, so both cleaned sources are stored with the table.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from filmloom.jobs import job
from filmloom.operators.joins import find_hot_keys
from filmloom.plans.catalog import (
    create_catalog_table,
    merge_into_catalog,
    read_typed_catalog,
)
from filmloom.plans.films import FILM_COLUMNS, PUBLISHED_FIELDS, join_sources, reconcile
from filmloom.plans.loading import (
    checked_film_columns,
    movies_table,
    publish_new_movies,
)
from filmloom.plans.scrape import (
    clean_films,
    deduplicate_films,
    read_scraped_records,
    convert_film_types,
)
from filmloom.plans.scrape_drift import (
    DELIVERY_ORDER,
    summarize_cleaning_steps,
    has_changed,
)
from filmloom.sinks.ledger import record_merged, unmerged
from filmloom.sinks.tables import SnapshotTable
from filmloom.sources.json_files import split_record_files
from filmloom.sources.tables import read_for_parsing
from filmloom.sources.uploads import accepted_rows, rejected_rows
from filmloom.workspace import checkpoint, new_folder, stage

MONEY_COLUMNS = ("budget", "revenue")


def _select_keyed_films(films: DataFrame) -> DataFrame:
    return films.where("imdb_id IS NOT NULL").select("imdb_id", *PUBLISHED_FIELDS)


def merge_into_scrape(table: SnapshotTable, uploads: DataFrame) -> None:
    """Upsert films from the uploaded JSON files that have not been merged yet.

    Columns that are too sparse in these files keep their existing values. Rejected rows are
    written to the new version's `quarantine` side table.
    """
    new_uploads = unmerged(table, uploads)
    if new_uploads.isEmpty():
        return
    elements = stage(split_record_files(new_uploads).drop("record"), "elements")
    films = checkpoint(
        deduplicate_films(accepted_rows(elements), PUBLISHED_FIELDS, DELIVERY_ORDER)
    )
    cleaning_steps = summarize_cleaning_steps(films, PUBLISHED_FIELDS).collect()
    updates = _select_keyed_films(convert_film_types(films, PUBLISHED_FIELDS))
    new = col("new")
    merged_columns = {
        name: when(new.isNotNull(), new[name]).otherwise(col(name))
        for name in (step.column_name for step in cleaning_steps if not step.skipped)
    }
    updates = updates.select("imdb_id", struct("*").alias("new"))
    joined = table.read().join(updates, "imdb_id", "full")
    with table.replace("merged") as commit:
        commit.write(joined.withColumns(merged_columns).drop("new"))
        commit.attach("quarantine", rejected_rows(elements, *DELIVERY_ORDER))
        record_merged(table, commit, new_uploads)


def _merge_sources(
    scrape_table: SnapshotTable, catalog_table: SnapshotTable
) -> DataFrame:
    catalog = catalog_table.read()
    pairs = join_sources(
        scrape_table.read(), catalog, find_hot_keys(catalog, "imdb_id", ["kaggle_id"])
    )
    return checked_film_columns(reconcile(pairs))


def film_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two table versions, returning each film's latest values and its `change_kind`."""
    old, new = col("old"), col("new")
    changed = (
        has_changed(old[name], new[name], name in MONEY_COLUMNS)
        for name in FILM_COLUMNS
    )
    change_kind = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(reduce(or_, changed), "updated")
        .otherwise("same")
    )
    return (
        before.select("kaggle_id", struct("*").alias("old"))
        .join(after.select("kaggle_id", struct("*").alias("new")), "kaggle_id", "full")
        .select(coalesce(new, old).alias("film"), change_kind.alias("change_kind"))
        .select("film.*", "change_kind")
    )


@job
def refresh_movies_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply an incremental delivery of both sources to `movies` and report each film's change.

    If missing, the `scraped_films`, `catalog` and `movies` tables are created from the initial
    load, with one film per catalog ID. The job is idempotent: a rerun changes nothing and reports
    the last refresh again.
    """
    target = target or new_folder(spark, "films")
    scrape = SnapshotTable(spark, f"{target}/scraped_films")
    catalog = SnapshotTable(spark, f"{target}/catalog")
    movies = movies_table(spark, target)
    if not scrape.commits():
        films = clean_films(read_scraped_records(spark, data_dir), PUBLISHED_FIELDS)
        with scrape.create() as commit:
            commit.write(_select_keyed_films(films))
    if not catalog.commits():
        create_catalog_table(catalog, read_typed_catalog(spark, data_dir))
    if not movies.commits():
        publish_new_movies(movies, _merge_sources(scrape, catalog))

    merge_into_scrape(scrape, read_for_parsing(spark, data_dir, "record_files"))
    merge_into_catalog(catalog, read_for_parsing(spark, data_dir, "catalog_files"))
    label = f"scrape-{len(scrape.commits())}.catalog-{len(catalog.commits())}"
    if movies.labels()[-1] != label:
        with movies.replace(label) as commit:
            commit.write(_merge_sources(scrape, catalog))
    return film_changes(movies.read(movies.labels()[-2]), movies.read())
