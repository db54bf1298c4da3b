"""Tests for row ordering, indexing, deduplication and sampling."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc

from filmloom.operators import ordering
from filmloom.operators.dedup import first_per_key, last_per_key
from filmloom.operators.shaping import create_small_dataframe
from tests.comparison import assert_same_rows
from tests.physical import measure_largest_task_share


def test_running_totals_per_group(spark):
    rng = random.Random(5)
    rows = [(rng.choice("aaab"), position, rng.randrange(5)) for position in range(500)]
    expected = []
    for group in "ab":
        group_rows = [row for row in reversed(rows) if row[0] == group]
        totals = accumulate(weight for _, _, weight in group_rows)
        expected += [
            (*row, total) for row, total in zip(group_rows, totals, strict=True)
        ]

    df = create_small_dataframe(
        spark, rows, "g string, place int, weight bigint"
    ).repartition(5)
    totals_df = ordering.with_running_total(
        df, "total", col("weight"), [desc("place")], ["g"]
    )
    assert_same_rows(totals_df.collect(), expected)


def test_row_index_is_contiguous_across_sources_and_blocks(spark):
    positions = [-(2**40), -1, 0, 1, 65_535, 65_536, 65_537, 2**50]
    rows = [(source, position) for source in (-3, 5, 2**40) for position in positions]
    df = create_small_dataframe(spark, reversed(rows), "source bigint, place bigint")
    indexed_df = ordering.with_row_index(df, "index", "source", "place")
    assert_same_rows(
        indexed_df.collect(), [(index, *row) for index, row in enumerate(rows)]
    )


def test_indexing_single_large_source_avoids_task_skew(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(0, 20_000_000, 200).selectExpr("1 AS source", "id")
    indexed_df = ordering.with_row_index(df, "index", "source", "id").where(
        "index * 200 = id"
    )
    assert indexed_df.count() == 100_000
    assert measure_largest_task_share(indexed_df) < 0.25


def test_positions_between_slices_from_start_or_end(spark):
    df = spark.range(0, 100, 10).repartition(3)
    assert ordering.positions_between(df, "id", 8, 13) == [80, 90]
    assert ordering.positions_between(df, "id", 0, 2, from_end=True) == [90, 80]


def test_sampling_is_uniform_and_depends_only_on_seed(spark):
    def sample_ids(seed, n_partitions):
        df = spark.range(0, 10_000, numPartitions=n_partitions)
        return {
            row.id for row in ordering.sample_rows(df, 2_000, seed, ["id"]).collect()
        }

    sample = sample_ids(1, 2)
    assert sample == sample_ids(1, 7) != sample_ids(2, 2)
    assert len(sample) == 2_000
    assert all(
        150 < n < 250 for n in Counter(value // 1_000 for value in sample).values()
    )


def test_deduplication_treats_null_as_a_key(spark):
    rows = [
        ("a", 3, "late"),
        ("a", 1, None),
        (None, 4, "x"),
        (None, 2, "y"),
        ("b", 5, "z"),
    ]
    df = create_small_dataframe(
        spark, rows, "key string, pos int, text string"
    ).repartition(3)
    assert_same_rows(
        first_per_key(df, ["key"], ["pos"], count_as="n").collect(),
        [("a", 1, None, 2), (None, 2, "y", 2), ("b", 5, "z", 1)],
    )
    assert_same_rows(
        last_per_key(df, ["key"], ["pos"]).collect(),
        [("a", 3, "late"), (None, 4, "x"), ("b", 5, "z")],
    )


@pytest.mark.parametrize("wrap", [False, True])
@pytest.mark.parametrize("count", [0, 1, 3_000])
def test_with_previous_row_computes_lag_without_task_skew(
    spark, configure, count, wrap
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    positions = sorted(random.Random(1).sample(range(-(2**61), 2**61), count))
    df = create_small_dataframe(
        spark, [(position,) for position in positions], "pos bigint"
    ).repartition(3)
    lagged_df = ordering.with_previous_row(df, "before", "pos", ["pos"], wrap)
    lagged_df = lagged_df.selectExpr("pos", "before.pos AS before")
    first_lag = positions[-1:] if wrap else [None]
    assert sorted(lagged_df.collect()) == list(zip(positions, first_lag + positions))
    if count > 1:
        assert measure_largest_task_share(lagged_df.where("before < pos")) < 0.3
