"""Tests for exact and approximate statistics, using NumPy as a reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from filmloom.operators import distributions, sketches
from filmloom.operators.profiling import profile_constant_columns
from filmloom.operators.regression import fit_ridge_per_key
from filmloom.operators.shaping import create_small_dataframe
from filmloom.operators.widening import pivot_counts
from tests.comparison import assert_same_rows

QUANTILES = {"least": 0.0, "low": 0.25, "median": 0.5, "odd": 0.731, "most": 1.0}


def compute_frequencies(spark, groups):
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_small_dataframe(spark, rows, "g string, x double").repartition(3)
    return distributions.value_frequencies(df, ["g"], col("x"))


@pytest.mark.parametrize("values_per_task", [10, 10_000], ids=["ranked", "in_one_task"])
def test_exact_quantiles(spark, values_per_task):
    rng = np.random.default_rng(2)
    groups = {
        "spread": rng.normal(size=701).tolist(),
        "repeats": rng.integers(0, 4, size=500).astype(float).tolist(),
        "pair": [1.0, 2.0],
        "single": [-3.0],
    }
    expected = [
        (name, len(values), *np.quantile(values, list(QUANTILES.values())).tolist())
        for name, values in groups.items()
    ]
    quantiles_df = distributions.exact_quantiles(
        compute_frequencies(spark, groups | {"nulls": [None, None]}),
        ["g"],
        QUANTILES,
        F.sum("n").alias("n"),
        values_per_task=values_per_task,
    )
    assert_same_rows(
        quantiles_df.collect(), [*expected, ("nulls", 2, *[None] * len(QUANTILES))]
    )


def test_stddev_is_numerically_stable_with_large_mean(spark):
    frequencies_df = compute_frequencies(spark, {"g": [1e9 + 1, 1e9 + 2, 1e9 + 3]})
    assert (
        distributions.describe(frequencies_df, ["g"], {"median": 0.5}).first().std
        == 1.0
    )


def test_single_value_histogram_has_unit_range(spark):
    bins_df = distributions.histogram(compute_frequencies(spark, {"g": [3.0, 3.0]}), 2)
    assert_same_rows(bins_df.collect(), [(0, 2.5, 3.0, 0), (1, 3.0, 3.5, 2)])


def test_constant_columns_count_null_as_a_value(spark):
    rows = [("x", None, "x", ["a", "b"]), ("x", None, None, ["b", "a"])]
    df = create_small_dataframe(
        spark, rows, "same string, empty string, mixed string, lists array<string>"
    )
    assert_same_rows(
        profile_constant_columns(df).collect(),
        [
            ("same", True, False),
            ("empty", True, True),
            ("mixed", False, False),
            ("lists", False, False),
        ],
    )


def test_pivot_columns_are_plain_decimals_in_numeric_order(spark):
    rows = [(1, value, 1) for value in (10.0, 2.0, 1e-7, 1e21, -0.5, -0.0)]
    df = create_small_dataframe(spark, rows, "film int, r double, user int")
    pivoted_df = pivot_counts(df, "film", "r", "user")
    expected_columns = [
        "r_-0.5",
        "r_0.0",
        "r_0.0000001",
        "r_2.0",
        "r_10.0",
        f"r_{10**21}.0",
    ]
    assert pivoted_df.columns == ["film", *expected_columns]
    assert pivoted_df.first() == (1,) * 7


def test_pivot_includes_all_values_beyond_pivot_limit(spark, configure):
    configure({"spark.sql.pivotMaxValues": "3"})
    pivoted_df = pivot_counts(
        spark.range(4).selectExpr("id", "double(id) AS r"), "id", "r", "id"
    )
    assert pivoted_df.columns == ["id", "r_0.0", "r_1.0", "r_2.0", "r_3.0"]


def test_ridge_regression_per_key_matches_numpy(spark):
    rng = np.random.default_rng(4)
    rows, expected = [], []
    for key, size in enumerate((1, 2, 300)):
        x, y = rng.normal(size=(size, 4)), rng.normal(size=size)
        rows += [(key, *row) for row in np.column_stack([x, y]).tolist()]
        expected.append(
            (key, *np.linalg.solve(x.T @ x + 0.5 * np.eye(4), x.T @ y).tolist())
        )
    df = create_small_dataframe(
        spark, rows, "key int, a double, b double, c double, d double, y double"
    )
    coefficients_df = fit_ridge_per_key(
        df, ["key"], {name: col(name) for name in "abcd"}, col("y"), 0.5
    )
    assert_same_rows(coefficients_df.collect(), expected)


@pytest.mark.parametrize("value", ["IF(id < 3000, -1, id)", "IF(id % 100 = 0, -1, id)"])
def test_finds_heavy_hitter_in_high_cardinality_column(spark, value):
    df = spark.range(0, 300_000, numPartitions=5).selectExpr(f"{value} AS v")
    ((heavy_hitter, estimate, total),) = sketches.frequent_values(
        df, "v", 0.008, 0.001
    ).collect()
    assert (heavy_hitter, total) == (-1, 300_000)
    assert abs(estimate - 3_000) <= 300
