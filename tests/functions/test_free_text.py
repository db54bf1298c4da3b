"""Tests for parsing dollar amounts, dates and durations from free text."""

import re
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from filmloom.functions.dates import first_date
from filmloom.functions.durations import extract_first_duration
from filmloom.functions.money import collapse_ranges, dollars, strip_citations
from filmloom.functions.text import shape_of, title_key
from tests.builders import evaluate_expression


def box_office(text):
    return dollars(collapse_ranges(text))


def minutes(text):
    return extract_first_duration(text).minutes


def test_parses_dollar_amounts(spark):
    expected = {
        "$21.5 million": 21_500_000,
        "$1.5 Billion": 1_500_000_000,
        "$ 7 Millon": 7_000_000,
        "$\xa03\xa0million": 3_000_000,
        "$1,234,567": 1_234_567,
        "$10–12 million": 12_000_000,
        "$10-$12 million": 12_000_000,
        "$3 million (US) $9 million": 3_000_000,
        "$3 million re-release": 3_000_000,
        "$3 million\n1990–91": 3_000_000,
        "$3 million\r1990–91": None,
        "$1–2\nup to $3–4 million": 4_000_000,
        "A$4 million": 4_000_000,
        "$1.234": 1.234,
        "$1,234,567 million": 1_234,
        "$5 million (1990–91)": None,
        "$4[2] million": None,
        "$1,234 million": None,
        "$1.234.567": None,
        "$٣ million": None,
        "$500": None,
        "£3 million": None,
        "": None,
        None: None,
    }
    assert evaluate_expression(spark, box_office, expected) == expected


def test_strips_citations_with_trailing_space(spark):
    expected = {
        "$4[2] million": "$4million",
        "$4 million[12][3]": "$4 million",
        "$4[a]": "$4[a]",
    }
    assert evaluate_expression(spark, strip_citations, expected) == expected


def test_extracts_amount_at_end_of_long_text(spark):
    text = "no figure here, " * 50_000 + "$2 million"
    assert evaluate_expression(spark, box_office, [text]) == {text: 2_000_000}


def test_repetitive_text_does_not_cause_catastrophic_backtracking(spark):
    # Deliberately pathological inputs, on which a backtracking regex would run for hours.
    dollar_signs = "$1 " * 500_000
    digits = "$" + "9" * 1_000_000
    assert evaluate_expression(spark, box_office, [dollar_signs, digits]) == {
        dollar_signs: None,
        digits: None,
    }
    assert evaluate_expression(spark, minutes, [digits]) == {digits: 0}


@given(st.lists(st.integers(1_000, 10**12), min_size=20))
def test_formatted_amounts_round_trip(spark, amounts):
    expected = {f"about US${amount:,} (estimate)": amount for amount in amounts}
    expected |= {f"$1–{amount / 1e6:.6f} million": amount for amount in amounts}
    assert evaluate_expression(spark, box_office, expected) == pytest.approx(
        expected, rel=1e-12
    )


def test_parses_dates(spark):
    expected = {
        "July 11, 1990": date(1990, 7, 11),
        "July\xa011,\xa01990 (US)": date(1990, 7, 11),
        "1990-07-11": date(1990, 7, 11),
        "1990/07\r11": date(1990, 7, 11),
        "2000 07 11": date(2000, 7, 11),
        "2000007011": date(2000, 7, 11),
        "July 1990": date(1990, 7, 1),
        "11 July 1990": date(1990, 7, 1),
        "1990": date(1990, 1, 1),
        "July 4, 1990": date(1990, 1, 1),
        "1990-07-04": date(1990, 1, 1),
        "july 11, 1990": date(1990, 1, 1),
        "1989 (festival) July 11, 1990": date(1989, 1, 1),
        "October 10, 1582": date(1582, 10, 10),
        "December 30, 2011": date(2011, 12, 30),
        "February 31, 1990": None,
        "1990-13-11": None,
        "1990-00-11": None,
        "0000": None,
        "May 0000": None,
        "TBA": None,
        None: None,
    }
    assert evaluate_expression(spark, first_date, expected) == expected


def test_date_parsing_ignores_session_time_zone_and_parser_policy(spark, configure):
    # Samoa skipped 2011-12-30, and the legacy parser does not support optional pattern sections.
    configure({"spark.sql.session.timeZone": "Pacific/Apia"})
    configure({"spark.sql.legacy.timeParserPolicy": "LEGACY"})
    expected = {"December 30, 2011": date(2011, 12, 30), "February 31, 1990": None}
    assert evaluate_expression(spark, first_date, expected) == expected


@given(
    st.lists(st.dates(date(1000, 1, 1)).filter(lambda dt: dt.day >= 10), min_size=20)
)
def test_formatted_dates_round_trip(spark, dates):
    expected = {
        f"First on {dt:{fmt}}": dt for dt in dates for fmt in ("%B %d, %Y", "%Y.%m.%d")
    }
    assert evaluate_expression(spark, first_date, expected) == expected


def test_parses_durations(spark):
    expected = {
        "102 minutes": 102,
        "1 hour 42 minutes": 102,
        "1h\xa042min": 102,
        "2 hours": 120,
        "98 min 104 min (extended)": 98,
        "90–95 minutes": 95,
        "1 hr, 42 min": 60,
        "1.5 hours": 300,
        "102 Minutes": 0,
        "unknown": 0,
        "": 0,
        None: None,
    }
    assert evaluate_expression(spark, minutes, expected) == expected


@given(st.lists(st.text("$.,– \xa0\n09aZé", max_size=12), min_size=30))
def test_text_shapes_match_python_reference(spark, texts):
    def expected_shape(text):
        return re.sub(r"\s+", " ", re.sub(r"[^\W\d]+", "a", re.sub(r"\d+", "9", text)))

    assert evaluate_expression(spark, shape_of, texts) == {
        text: expected_shape(text) for text in texts
    }


def test_title_key_normalizes_titles(spark):
    expected = {
        "The Night: Part 2 (1999 film)": "thenightpart2",
        "Cafe\u0301!": "café",
        "НОЧЬ": "ночь",
        "null": "null",
        "(untitled)": "",
        None: None,
    }
    assert evaluate_expression(spark, title_key, expected) == expected
