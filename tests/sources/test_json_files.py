"""Tests for reading scraped records from JSON files."""

import json
from hypothesis import strategies as st
from filmloom.sources.uploads import read_uploads
from tests.comparison import assert_same_rows

TEXTS = st.text('aA "\\/\n\x01é🎬[]{},', max_size=5)
VALUES = (
    st.none() | st.booleans() | st.integers(-(2**63), 2**63) | TEXTS | st.lists(TEXTS)
)


def test_file_ids_are_assigned_in_name_order(spark, tmp_path):
    for name in "cab":
        (tmp_path / name).write_text(f"é {name}", encoding="utf-8")
    uploads_df = read_uploads(spark, str(tmp_path)).drop("file_name")
    assert_same_rows(uploads_df.collect(), [(1, "é a"), (2, "é b"), (3, "é c")])
