"""Read and clean a later scrape delivered as files, and detect schema drift and data changes."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    isnotnull,
    lit,
    size,
    struct,
    when,
)

from filmloom.functions.json_values import has_non_null_value, items_of, kind_of
from filmloom.jobs import job
from filmloom.operators.records import count_key_usage, parse_records
from filmloom.operators.shaping import explode_rows
from filmloom.plans.rules import FIELDS, is_dense
from filmloom.plans.scrape import (
    ALL_FIELDS,
    clean_films,
    deduplicate_films,
    read_scraped_records,
    convert_film_types,
)
from filmloom.sinks.quarantine import quarantine
from filmloom.sources.json_files import split_record_files
from filmloom.sources.tables import read_for_parsing
from filmloom.sources.uploads import accepted_rows, rejected_rows
from filmloom.workspace import checkpoint, stage

log = logging.getLogger(__name__)

DELIVERY_ORDER = ("file_id", "item_no")
TRACKED_FIELDS = ("box_office", "director", "release_date", "running_time", "title")
DOLLAR_TOLERANCE = 0.5


def read_delivered_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the later scrape's files and split them into elements with `split_record_files`."""
    return split_record_files(read_for_parsing(spark, data_dir, "record_files"))


def read_delivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the later scrape's valid records, unparsed, as `file_id`, `item_no` and `json_text`."""
    return accepted_rows(read_delivered_elements(spark, data_dir)).drop("record")


@job
def read_record_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Read uploaded JSON arrays into one row per record and key, preserving order and spelling.

    Malformed files and non-object elements are quarantined.
    """
    passthrough_cols = (*DELIVERY_ORDER, "problem", "rejected_text")
    value = col("value")
    entries_df = stage(
        read_delivered_elements(spark, data_dir)
        .select(*passthrough_cols, explode_outer("record").alias("field", "value"))
        .select(
            *passthrough_cols,
            "field",
            kind_of(value).alias("kind"),
            items_of(value).alias("items"),
        ),
        "record-entries",
    )
    quarantine(rejected_rows(entries_df, *DELIVERY_ORDER), "record_files", target)
    return accepted_rows(entries_df).where("field IS NOT NULL")


def summarize_cleaning_steps(
    films_df: DataFrame, columns: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Count non-null values per column from `deduplicate_films`; flag sparse columns as skipped."""
    counts_df = films_df.agg(
        explode_rows(
            {
                "column_name": name,
                "field": FIELDS[name].key,
                "n_records": count("*"),
                "n_filled": count_if(has_non_null_value(col(name))),
            }
            for name in columns
        )
    )
    return counts_df.withColumn("skipped", ~is_dense(col("n_filled"), col("n_records")))


@job
def clean_drifted_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the later scrape with the same rules as the first, tolerating schema drift.

    A missing or sparse field produces an all-null column and a warning that names it, instead
    of failing the job. New keys are never automatically mapped to existing fields.
    """
    records_df = read_delivered_records(spark, data_dir)
    films_df = checkpoint(
        deduplicate_films(records_df, ALL_FIELDS, DELIVERY_ORDER).drop("n_records")
    )
    for step in summarize_cleaning_steps(films_df).where("skipped").collect():
        log.warning(
            "skipping %(column_name)s: %(field)r is filled in %(n_filled)d of %(n_records)d films",
            step.asDict(),
        )
    return convert_film_types(films_df, ALL_FIELDS)


@job
def drifted_cleaning_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each film column in the later scrape has enough non-null values to clean."""
    records_df = read_delivered_records(spark, data_dir)
    return summarize_cleaning_steps(
        deduplicate_films(records_df, ALL_FIELDS, DELIVERY_ORDER)
    )


@job
def scrape_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare key usage between the scrapes to flag fields that cross the pruning threshold."""
    old_usage_df, old_total = count_key_usage(
        parse_records(read_scraped_records(spark, data_dir))
    )
    new_usage_df, new_total = count_key_usage(
        accepted_rows(read_delivered_elements(spark, data_dir))
    )
    usage_df = (
        old_usage_df.withColumnRenamed("n_filled", "n_old")
        .join(new_usage_df.withColumnRenamed("n_filled", "n_new"), "field", "full")
        .fillna(0)
        .where("n_old + n_new > 0")
    )
    n_old, n_new = col("n_old"), col("n_new")
    was_dense = is_dense(n_old, lit(old_total))
    is_now_dense = is_dense(n_new, lit(new_total))
    drift = (
        when(n_old == 0, "appeared")
        .when(n_new == 0, "vanished")
        .when(was_dense & ~is_now_dense, "became_sparse")
        .when(is_now_dense & ~was_dense, "became_dense")
        .otherwise("steady")
    )
    return usage_df.withColumns(
        {
            "share_old": n_old / max(old_total, 1),
            "share_new": n_new / max(new_total, 1),
            "drift": drift,
        }
    )


def has_changed(old: Column, new: Column, is_money: bool) -> Column:
    """Return whether two values differ (null-safe). Monetary amounts within $0.50 count as equal."""
    differs = ~old.eqNullSafe(new)
    if is_money:
        return differs & coalesce(F.abs(old - new) > DOLLAR_TOLERANCE, lit(True))
    return differs


def _has_changed(column: str) -> Column:
    return has_changed(
        col(f"old.{column}"), col(column), is_money=column == "box_office"
    )


@job
def scraped_film_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify films in the later scrape as new, changed or unchanged, and list changed fields."""
    earlier_df = clean_films(read_scraped_records(spark, data_dir), TRACKED_FIELDS)
    later_df = clean_films(
        read_delivered_records(spark, data_dir), TRACKED_FIELDS, DELIVERY_ORDER
    )
    old_values_df = earlier_df.select("imdb_id", struct(*TRACKED_FIELDS).alias("old"))
    # Force a sort-merge join. As in `films.join_sources`, Spark would otherwise underestimate
    # the size of the parsed films and broadcast them.
    joined_df = later_df.where("imdb_id IS NOT NULL").join(
        old_values_df.hint("merge"), "imdb_id", "left"
    )
    is_matched = isnotnull("old")
    changed_fields = array(
        *(when(is_matched & _has_changed(name), name) for name in TRACKED_FIELDS)
    )
    change_kind = (
        when(~is_matched, "new")
        .when(size("changed_fields") > 0, "changed")
        .otherwise("same")
    )
    return joined_df.withColumn("changed_fields", array_compact(changed_fields)).select(
        "imdb_id", change_kind.alias("change_kind"), "changed_fields"
    )
