"""Tests for repairing split catalog rows and parsing list columns."""

import ast

from hypothesis import given
from hypothesis import strategies as st

from filmloom.plans.catalog import read_typed_catalog
from filmloom.plans.catalog_recovery import (
    LIST_COLUMNS,
    repair_split_catalog_rows,
    unnest_catalog_lists,
)
from filmloom.sources.tables import CATALOG_COLUMNS
from tests.builders import make_catalog_row
from tests.comparison import assert_same_rows

VALUES = (
    st.none()
    | st.integers(-(2**63), 2**63 - 1)
    | st.text("a'\"\\{}[]:, é7", max_size=6)
)
ENTRIES = st.dictionaries(
    st.sampled_from(["id", "code", "name", "Name", "'id'"]), VALUES
)


def parse_with_literal_eval(spark, data_dir):
    for film in read_typed_catalog(spark, data_dir).collect():
        for column in (name for name in LIST_COLUMNS if film[name]):
            try:
                value = ast.literal_eval(film[column])
            except (SyntaxError, ValueError):
                continue
            for ordinal, entry in enumerate(
                value if isinstance(value, list) else [value], 1
            ):
                value_type_pairs = zip(
                    map(entry.get, ("id", "code", "name")), (int, str, str)
                )
                fields = (
                    value if isinstance(value, expected_type) else None
                    for value, expected_type in value_type_pairs
                )
                yield film.pos, column, ordinal, film.id, *fields


def test_list_parsing_matches_literal_eval(spark, data_dir):
    entries = unnest_catalog_lists(spark, data_dir).collect()
    assert_same_rows(entries, parse_with_literal_eval(spark, data_dir))


@given(st.lists(ENTRIES | st.lists(ENTRIES, max_size=3), min_size=40))
def test_python_list_literals_round_trip(spark, land, values):
    data_dir = land(
        catalog=[
            make_catalog_row(n, genres=repr(value)) for n, value in enumerate(values)
        ]
    )
    entries = unnest_catalog_lists(spark, data_dir).collect()
    assert_same_rows(entries, parse_with_literal_eval(spark, data_dir))


def test_quarantines_malformed_lists_but_parses_long_lists(spark, land, tmp_path):
    # These values are intentionally malformed.
    malformed_values = [
        "",
        "[{'id': 1}",
        "[1]",
        "{'id': 1.5}",
        f"{{'x': {2**63}}}",
        "{'id': 1} {'id': 2}",
    ]
    long_literal = repr([{"name": "a\\'" * 20}] * 5_000)
    data_dir = land(
        catalog=[
            make_catalog_row(1, genres=value)
            for value in (*malformed_values, long_literal)
        ]
    )
    assert unnest_catalog_lists(spark, data_dir, str(tmp_path)).count() == 5_000
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/catalog_lists").sort(
        "pos"
    )
    assert [row.rejected_text for row in quarantined_df.collect()] == malformed_values


def test_merges_only_consecutive_row_fragments(spark, land):
    # These rows are intentionally split.
    complete_row = {name: name for name in CATALOG_COLUMNS} | {
        "adult": "False",
        "overview": "one\n two",
    }
    complete_row["homepage"] = None
    head = dict(list(complete_row.items())[:9]) | {"overview": "one"}
    tail = dict(zip(CATALOG_COLUMNS, [" two", *CATALOG_COLUMNS[10:]]))
    data_dir = land(
        catalog=[tail, head, head, tail, tail, head, complete_row, tail], step=10
    )
    expected = [
        (0, tail, None),
        (10, head, None),
        (20, complete_row, 30),
        (40, tail, None),
    ]
    expected += [(50, head, None), (60, complete_row, None), (70, tail, None)]
    assert_same_rows(
        repair_split_catalog_rows(spark, data_dir).collect(),
        [
            (pos, *map(row.get, CATALOG_COLUMNS), tail_pos)
            for pos, row, tail_pos in expected
        ],
    )
