"""Tests for type conversions and JSON value accessors."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit, parse_json, struct

from filmloom.functions import conversions
from filmloom.functions.json_values import items_of, json_of, kind_of, text_of
from tests.builders import evaluate_expression


@pytest.fixture(autouse=True, params=["true", "false"])
def in_either_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_parses_integers(spark):
    expected = {"7": 7, "+7": 7, "-007": -7, str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys(
        [str(2**63), "7.0", "1e3", " 7", "7\n", "٧", "", "-", None]
    )
    assert evaluate_expression(spark, conversions.whole_number, expected) == expected


def test_parses_decimal_numbers(spark):
    expected = {"7": 7.0, "-7.": -7.0, ".5": 0.5, "+1.5E-2": 0.015}
    expected |= dict.fromkeys(
        ["1e999", "NaN", "Infinity", "1d", "0x1p3", "1,5", ".", "", None]
    )
    assert evaluate_expression(spark, conversions.decimal_number, expected) == expected


def test_parses_iso_dates(spark):
    expected = {
        "2000-02-29": date(2000, 2, 29),
        "0001-01-01": date(1, 1, 1),
        None: None,
    }
    expected |= dict.fromkeys(
        ["1900-02-29", "0000-01-01", "1997", "1997-1-2", "1997-01-02T0"]
    )
    assert evaluate_expression(spark, conversions.iso_date, expected) == expected


def test_parses_boolean_flags(spark):
    expected = {"True": True, "False": False, "true": False, "yes": False, None: False}
    assert evaluate_expression(spark, conversions.flag, expected) == expected


def test_epoch_conversions_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    min_epoch = conversions.MIN_EPOCH_SECONDS
    max_epoch = conversions.MAX_EPOCH_SECONDS
    timestamps = {
        0: datetime(1970, 1, 1),
        -1: datetime(1969, 12, 31, 23, 59, 59),
        min_epoch: datetime.min,
        max_epoch: datetime.max.replace(microsecond=0),
    } | dict.fromkeys([min_epoch - 1, max_epoch + 1, 2**63 - 1, -(2**63), None])
    dates = {
        seconds: timestamp and timestamp.date()
        for seconds, timestamp in timestamps.items()
    }
    assert (
        evaluate_expression(spark, conversions.epoch_to_timestamp, timestamps, "bigint")
        == timestamps
    )
    assert (
        evaluate_expression(spark, conversions.epoch_to_date, dates, "bigint") == dates
    )


def test_fallback_replaces_only_zero(spark):
    def with_fallback(value):
        return lambda primary: conversions.fallback_if_zero(primary, lit(value))

    assert evaluate_expression(spark, with_fallback(7), [0, 5, None], "bigint") == {
        0: 7,
        5: 5,
        None: None,
    }
    assert evaluate_expression(spark, with_fallback(None), [0], "bigint") == {0: None}


def test_json_value_accessors(spark):
    def apply_accessors(text):
        value = parse_json(text)
        return struct(
            *(accessor(value) for accessor in (kind_of, items_of, text_of, json_of))
        )

    expected = {
        '" \\u00e9 "': ("string", [" é "], " é ", '" é "'),
        '"[1]"': ("string", ["[1]"], "[1]", '"[1]"'),
        '["a", null, [1, "b"]]': (
            "list",
            ["a", "null", '[1,"b"]'],
            'a null [1,"b"]',
            '["a",null,[1,"b"]]',
        ),
        "[]": ("list", [], "", "[]"),
        "1.5": ("number", ["1.5"], "1.5", "1.5"),
        "false": ("boolean", ["false"], "false", "false"),
        '{"k": 1}': ("object", ['{"k":1}'], '{"k":1}', '{"k":1}'),
        "null": ("null", None, None, "null"),
        None: (None, None, None, "null"),
    }
    assert evaluate_expression(spark, apply_accessors, expected) == expected
