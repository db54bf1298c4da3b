"""Tests for binary search in array columns."""

from bisect import bisect_left

from pyspark.sql.functions import col

from filmloom.functions.arrays import count_below, sorted_contains
from filmloom.operators.shaping import create_small_dataframe


def test_binary_search_matches_bisect_at_every_position_in_small_arrays(spark):
    arrays = [None, *(list(range(0, 2 * size, 2)) for size in range(18))]
    cases = [(array, value) for array in arrays for value in range(-1, 36)]
    array, value = col("array"), col("value")
    df = create_small_dataframe(spark, cases, "array array<bigint>, value bigint")
    actual = df.select(
        count_below(array, value), sorted_contains(array, value)
    ).collect()
    assert actual == [(bisect_left(arr or [], x), x in (arr or [])) for arr, x in cases]
