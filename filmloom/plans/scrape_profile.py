"""Data profiling jobs for the keys and values of scraped records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, xxhash64

from filmloom.functions.json_values import has_non_null_value, kind_of, text_of
from filmloom.jobs import job
from filmloom.operators.ordering import preview_rows
from filmloom.operators.records import (
    entry,
    explode_entries,
    explode_non_null_values,
    parse_records,
    picked,
)
from filmloom.operators.sketches import approx_distinct
from filmloom.operators.widening import RecordCells
from filmloom.plans.rules import is_film
from filmloom.plans.scrape import select_film_records, read_scraped_records
from filmloom.sinks.tables import SnapshotTable
from filmloom.sinks.wide_tables import read_cells, write_wide_table
from filmloom.sources.tables import read_table
from filmloom.workspace import new_folder


@job
def record_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all records and film records by key and JSON value type."""
    records_df = parse_records(read_scraped_records(spark, data_dir))
    return (
        explode_entries(records_df, is_film(entry).alias("is_film"))
        .groupBy("field", kind_of(col("value")).alias("kind"))
        .agg(count("*").alias("n_records"), count_if("is_film").alias("n_films"))
    )


@job
def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each key's cardinality to distinguish identifiers from categorical fields."""
    value = col("value")
    return (
        explode_entries(parse_records(read_scraped_records(spark, data_dir)))
        .where(has_non_null_value(value))
        .select("field", xxhash64(text_of(value)).alias("text_hash"))
        .groupBy("field")
        .agg(
            count("*").alias("n_values"),
            approx_distinct(col("text_hash")).alias("approx_distinct"),
        )
    )


@job
def films_with_field(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = ("Arabic", "Literally")
) -> DataFrame:
    """List the non-null values of `fields` with each film's page URL, to inspect rare fields."""
    films_df = select_film_records(
        read_scraped_records(spark, data_dir), ["url", *fields]
    )
    return explode_non_null_values(
        films_df, fields, "pos", picked("url").alias("url")
    ).select(
        "pos",
        "field",
        text_of(col("url")).alias("url"),
        text_of(col("value")).alias("value_text"),
    )


@job
def peek_film_records(
    spark: SparkSession, data_dir: str, size: int = 5, middle: int = 3600
) -> DataFrame:
    """Preview the head, the tail and a middle slice of the scraped records in source order."""
    return preview_rows(read_table(spark, data_dir, "film_records"), size, middle)


@job
def widen_film_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the records to the `wide_records` table, with one string column per distinct key.

    The schema depends on the data, so the result is in long format: one row per non-null cell.
    """
    table = SnapshotTable(
        spark, f"{target or new_folder(spark, 'scrape')}/wide_records"
    )
    write_wide_table(
        table, RecordCells(parse_records(read_scraped_records(spark, data_dir)), "pos")
    )
    cells_df = read_cells(table, "string").where("cell IS NOT NULL")
    return cells_df.select("pos", "field", col("cell").alias("cell_text"))
