"""Conversions from source strings to typed values.

Invalid input yields null regardless of the session's ANSI mode. These conversions are
stricter than Spark's casts, which would accept '1d' as a number and '1997' as a date.
"""

import sys

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, floor, when

# Strings that represent missing values in CSV exports.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
ISO_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Unix timestamps of the first second of year 1 and the last second of year 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799
SECONDS_PER_DAY = 86_400


def _cast_if_matching(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def is_finite(number: Column) -> Column:
    """Return whether `number` is finite, or null for null. Supports Parquet predicate pushdown."""
    return number.between(-sys.float_info.max, sys.float_info.max)


def whole_number(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return _cast_if_matching(text, INTEGER_PATTERN, "bigint")


def decimal_number(text: Column) -> Column:
    """Parse a finite double with an optional decimal point and exponent."""
    number = text.try_cast("double")
    return when(text.rlike(rf"\A{DECIMAL_PATTERN}\z") & is_finite(number), number)


def iso_date(text: Column) -> Column:
    """Parse a valid yyyy-mm-dd date in year 1 or later."""
    return _cast_if_matching(text, f"(?!0000){ISO_DATE_PATTERN}", "date")


def flag(text: Column) -> Column:
    """Return true for the exact string 'True' and false for anything else, including null."""
    return text.eqNullSafe("True")


def nullify_missing_markers(text: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~text.isin(*NULL_MARKERS), text)


def _null_if_epoch_out_of_range(seconds: Column, converted: Column) -> Column:
    return when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), converted)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ in UTC, or null outside years 1 to 9999."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return _null_if_epoch_out_of_range(
        seconds, epoch + seconds * expr("INTERVAL 1 SECOND")
    )


def epoch_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null outside years 1 to 9999."""
    days = floor(seconds / SECONDS_PER_DAY).try_cast("int")
    return _null_if_epoch_out_of_range(seconds, date_from_unix_date(days))


def fallback_if_zero(primary: Column, fallback: Column) -> Column:
    """Return `fallback` if `primary` is zero, otherwise `primary`. A null `primary` stays null."""
    return when(primary == 0, fallback).otherwise(primary).cast("double")
