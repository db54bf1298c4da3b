"""Parse money, dates and durations from scraped text, and validate the parsing rules.

These jobs read every record, including non-films, so each rule is checked on all available text.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, min_by, size

from filmloom.functions import durations, money
from filmloom.functions.dates import first_date
from filmloom.functions.json_values import (
    has_non_null_value,
    items_of,
    kind_of,
    text_of,
)
from filmloom.functions.text import contains_pattern, shape_of
from filmloom.jobs import job
from filmloom.operators.records import (
    explode_non_null_values,
    parse_selected_keys,
    picked,
)
from filmloom.operators.shaping import explode_rows, alias_columns
from filmloom.plans.rules import FIELDS
from filmloom.plans.scrape import (
    source_keys_for_columns,
    merged_value,
    read_scraped_records,
)
from filmloom.workspace import checkpoint

MONEY_KEYS = ("Box office", "Budget")
FREE_TEXT_KEYS = (*MONEY_KEYS, "Release date", "Running time")

_MONEY_FORMATS = {
    "strict_scaled": money.STRICT_SCALED_PATTERN,
    "strict_grouped": money.STRICT_GROUPED_PATTERN,
    "scaled": money.SCALED_PATTERN,
    "grouped": money.GROUPED_PATTERN,
}
KNOWN_FORMATS = {
    "Box office": _MONEY_FORMATS,
    "Budget": _MONEY_FORMATS,
    "Running time": {
        "minutes_only": durations.MINUTES_ONLY_PATTERN,
        "minutes_first": durations.MINUTES_FIRST_PATTERN,
    },
}


def _read_column_texts(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Return `pos`, `raw_text` and `clean_text` for records with `column` under any source key."""
    records = parse_selected_keys(
        read_scraped_records(spark, data_dir), source_keys_for_columns([column])
    )
    value = merged_value(column)
    return records.where(has_non_null_value(value)).select(
        "pos",
        text_of(value).alias("raw_text"),
        FIELDS[column].read(value).alias("clean_text"),
    )


def _read_key_texts(
    spark: SparkSession, data_dir: str, keys: Sequence[str]
) -> DataFrame:
    """Return `pos`, `field`, `value` and `raw_text` for non-null values of the exact `keys`."""
    values = explode_non_null_values(
        parse_selected_keys(read_scraped_records(spark, data_dir), keys), keys, "pos"
    )
    return values.withColumn("raw_text", text_of(col("value")))


@job
def parse_box_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse box-office text into dollars, using the upper bound of a range."""
    texts = _read_column_texts(spark, data_dir, "box_office")
    return texts.select(
        "pos", "raw_text", money.dollars(col("clean_text")).alias("dollars")
    )


@job
def parse_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse budget text into dollars, after collapsing ranges and removing citation markers."""
    texts = _read_column_texts(spark, data_dir, "budget")
    return texts.withColumn("dollars", money.dollars(col("clean_text")))


@job
def parse_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first date from each release-date value."""
    texts = _read_column_texts(spark, data_dir, "release_date")
    return texts.select(
        "pos", "raw_text", first_date(col("clean_text")).alias("release_date")
    )


@job
def parse_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse running-time text into its duration components and total minutes."""
    texts = _read_column_texts(spark, data_dir, "running_time")
    duration = durations.extract_first_duration(col("raw_text"))
    return texts.select(
        "pos",
        "raw_text",
        *alias_columns(duration._asdict()),
        duration.minutes.alias("minutes")
    )


@job
def non_string_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the money, date and duration values that are not plain strings, flattened to text."""
    value = col("value")
    return (
        _read_key_texts(spark, data_dir, FREE_TEXT_KEYS)
        .select(
            "pos",
            "field",
            kind_of(value).alias("kind"),
            size(items_of(value)).alias("n_items"),
            col("raw_text").alias("flat_text"),
        )
        .where("kind != 'string'")
    )


@job
def format_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the money and duration values that match each known format."""
    records = parse_selected_keys(read_scraped_records(spark, data_dir), KNOWN_FORMATS)
    texts = records.select(*(text_of(picked(key)).alias(key) for key in KNOWN_FORMATS))
    return texts.agg(
        explode_rows(
            {
                "field": key,
                "format_name": name,
                "n_values": count(key),
                "n_matching": count_if(contains_pattern(col(key), pattern)),
            }
            for key, formats in KNOWN_FORMATS.items()
            for name, pattern in formats.items()
        )
    )


@job
def unmatched_money_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the box-office and budget values that match no money format after collapsing ranges."""
    return (
        _read_key_texts(spark, data_dir, MONEY_KEYS)
        .drop("value")
        .withColumn("collapsed_text", money.collapse_ranges(col("raw_text")))
        .where(~contains_pattern(col("collapsed_text"), money.AMOUNT_PATTERN))
    )


@job
def unmatched_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """List running times that fail the minutes-only pattern, flagging looser pattern matches."""
    text = col("raw_text")
    return (
        _read_column_texts(spark, data_dir, "running_time")
        .where(~contains_pattern(text, durations.MINUTES_ONLY_PATTERN))
        .select(
            "pos",
            text,
            contains_pattern(text, durations.MINUTES_FIRST_PATTERN).alias(
                "starts_with_minutes"
            ),
            contains_pattern(text, durations.MINUTES_ANYWHERE_PATTERN).alias(
                "mentions_minutes"
            ),
        )
    )


@job
def text_format_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile money, date and duration values by pattern to find formats with no parsing rule."""
    shape_counts = checkpoint(
        _read_key_texts(spark, data_dir, FREE_TEXT_KEYS)
        .groupBy("field", shape_of(col("raw_text")).alias("shape"))
        .agg(count("*").alias("n_values"), min_by("raw_text", "pos").alias("example"))
    )
    # Small enough to broadcast: one row per key in FREE_TEXT_KEYS.
    field_totals = broadcast(
        shape_counts.groupBy("field").agg(F.sum("n_values").alias("total"))
    )
    return shape_counts.join(field_totals, "field").selectExpr(
        "field", "shape", "n_values", "n_values / total AS share", "example"
    )
