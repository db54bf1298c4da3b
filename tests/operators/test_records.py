"""Tests for parsing and reshaping semi-structured JSON records."""

import json
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import to_json, when

from filmloom.functions.json_values import json_of
from filmloom.operators import records
from filmloom.operators.shaping import create_small_dataframe
from filmloom.sources.tables import RECORDS_SCHEMA
from tests.awkward import MALFORMED_RECORDS
from tests.builders import as_text


def create_records_df(spark, *payloads):
    return create_small_dataframe(
        spark, enumerate(map(as_text, payloads)), RECORDS_SCHEMA
    ).repartition(1)


def collect_parsed_records(parsed_df):
    return [
        json.loads(row[0])
        for row in parsed_df.sort("pos").select(to_json("record")).collect()
    ]


def test_both_parsers_reject_malformed_records(spark):
    malformed_df = create_records_df(
        spark, *MALFORMED_RECORDS, '{"Director": NaN}', '{"Director": "x",}'
    )
    assert records.parse_records(malformed_df).where("record IS NOT NULL").isEmpty()
    assert (
        records.parse_selected_keys(malformed_df, ["Director"])
        .where("record IS NOT NULL")
        .isEmpty()
    )


def test_both_parsers_reject_json_envelope_injection(spark):
    # These payloads deliberately mimic the closing delimiters of the JSON envelope.
    injection_df = create_records_df(
        spark, '{"a": 1},null]} junk', '{"a": 1},{"a": 1}]}', '{},null],"x":[1'
    )
    assert records.parse_records(injection_df).where("record IS NOT NULL").isEmpty()
    assert (
        records.parse_selected_keys(injection_df, ["a"])
        .where("record IS NOT NULL")
        .isEmpty()
    )


def test_extreme_but_valid_records_are_not_treated_as_malformed(spark):
    df = create_records_df(
        spark, f'{{"a": {"[" * 1_100}{"]" * 1_100}}}', f'{{"a": {"7" * 1_200}}}'
    )
    assert records.parse_records(df).where("record IS NOT NULL").count() == 2
    assert (
        records.parse_selected_keys(df, ["b"]).where("record IS NOT NULL").count() == 2
    )
    with pytest.raises(PySparkException, match="a JSON key has more than"):
        records.parse_records(create_records_df(spark, {"k" * 60_000: 1})).select(
            "record"
        ).collect()


def test_malformed_record_detection_matches_json_module(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except json.JSONDecodeError:
            return False

    # Fuzz one synthetic record by truncating it at every offset and applying random mutations.
    valid_json = (
        '{"a": ["x\\"", null, {"b": 1.5}], "skipped": [true, "\\u00e9", {}], "c": -10}'
    )
    rng = random.Random(9)
    payloads = [valid_json[:end] for end in range(len(valid_json) + 1)]
    for _ in range(5_000):
        offset = rng.randrange(len(valid_json) + 1)
        noise = "".join(rng.choices('{}[]",:\\ \n0e', k=rng.randrange(3)))
        payloads.append(
            valid_json[:offset] + noise + valid_json[offset + rng.randrange(3) :]
        )

    df = create_records_df(spark, *payloads)
    for parsed_df in (
        records.parse_records(df),
        records.parse_selected_keys(df, ["a", "c"]),
    ):
        valid_rows = parsed_df.where("record IS NOT NULL").select("json_text").collect()
        assert {row.json_text for row in valid_rows} == set(
            filter(is_json_object, payloads)
        )


def test_very_long_value_is_not_truncated(spark):
    df = spark.range(1).selectExpr(
        """'{"a": "' || repeat(id, 21000000) || '"}' AS json_text"""
    )
    length = F.length(records.picked("a").cast("string"))
    assert records.parse_selected_keys(df, ["a"]).select(length).first() == (
        21_000_000,
    )


def test_both_parsers_preserve_exact_keys_explicit_nulls_and_last_duplicate(spark):
    df = create_records_df(
        spark, '\n {"Budget": 1, "budget": 2, "B\\u0075dget": 3, "budget ": null} \n'
    )
    keys = ["Budget", "budget", "budget ", "BUDGET"]
    for parsed_df, get_value in (
        (records.parse_selected_keys(df, keys), records.picked),
        (records.parse_records(df), records.entry),
    ):
        value_cols = [
            when(get_value(key).isNotNull(), json_of(get_value(key))) for key in keys
        ]
        assert parsed_df.select(*value_cols).first() == ("3", "2", "null", None)


def test_merge_synonyms_uses_first_present_key_even_if_null(spark):
    df = create_records_df(
        spark, {"t": 1, "b": 2, "a": None, "x": 0}, {"t": 1, "b": 2}, {"t": 1}, {}
    )
    merged_df = records.merge_synonyms(records.parse_records(df), {"t": ["a", "b"]})
    assert collect_parsed_records(merged_df) == [
        {"t": None, "x": 0},
        {"t": 2},
        {"t": 1},
        {},
    ]


def test_nest_keys_moves_matching_keys_and_omits_empty_parent(spark):
    df = create_records_df(spark, {"French": "a", "Hangul": ["b"], "x": 1}, {"x": 1})
    nested_df = records.nest_keys(
        records.parse_records(df), ["French", "Hangul"], "titles"
    )
    assert collect_parsed_records(nested_df) == [
        {"x": 1, "titles": {"French": "a", "Hangul": ["b"]}},
        {"x": 1},
    ]


def test_key_usage_counts_empty_records_but_not_malformed_ones(spark):
    df = create_records_df(spark, {"a": 1, "b": None}, {"a": ""}, {}, "{", None)
    usage_df, n_records = records.count_key_usage(records.parse_records(df))
    assert (dict(usage_df.collect()), n_records) == ({"a": 2, "b": 0}, 3)


def test_column_names_are_unique_lowercase_identifiers():
    keys = ["Budget", "budget", "Budget ", "Bud.get", "", "제목", "x" * 99, "x" * 100]
    names = [records.column_name(key) for key in keys]
    assert len(set(names)) == len(keys)
    assert all(name.isidentifier() and name == name.lower() for name in names)
