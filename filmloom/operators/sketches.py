"""Sketch-based approximate aggregates whose state size is fixed regardless of row count."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
)

from filmloom.operators.shaping import explode_rows

# 2^13 registers give a standard error of about 1.2%.
DISTINCT_COUNT_BITS = 13
# A quantile sketch of this size has a rank error of about 0.15%.
QUANTILE_SKETCH_SIZE = 2_048
# Table-wide sketches are merged in two stages, so no task has to read a sketch from every partition.
MERGE_GROUPS = 256


def approx_distinct(column: Column) -> Column:
    """Return a HyperLogLog distinct-count aggregate. Sketches stay small for small groups."""
    return hll_sketch_estimate(hll_sketch_agg(column, DISTINCT_COUNT_BITS))


def _partial_sketches(df: DataFrame, *aggregates: Column) -> DataFrame:
    grouped = df.withColumn("_group", spark_partition_id() % MERGE_GROUPS).groupBy(
        "_group"
    )
    return grouped.agg(*aggregates)


def frequent_values(
    df: DataFrame, column: str, min_support: float, max_error: float
) -> DataFrame:
    """Return the non-null values of `column` with an estimated frequency above `min_support`.

    The result has `value`, `estimate` and the exact `total`; `min_support` is a fraction of that
    total. Regardless of row order, an estimate is off by at most `max_error` times the total.
    """
    # A frequent-items sketch with c counters is never off by more than 3.5 / c of the total.
    n_counters = math.ceil(3.5 / max_error)
    max_candidates = math.ceil(1 / (min_support - max_error))
    partial_df = _partial_sketches(
        df.select(col(column).alias("value")).where("value IS NOT NULL"),
        expr(f"approx_top_k_accumulate(value, {n_counters}) AS sketch"),
        count("*").alias("n"),
    )
    # Combining zero sketches raises an error. Group by a constant so empty input yields no rows.
    merged_df = partial_df.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
        F.sum("n").alias("total"),
    )
    candidates_df = merged_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_candidates})) AS (value, estimate)",
        "total",
    )
    return candidates_df.where(col("estimate") > min_support * col("total"))


def approx_percentiles(
    df: DataFrame, columns: Mapping[str, Column], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate the percentiles of each column using KLL sketches.

    The result has `column_name`, `pct`, the exact `n_values`, and an `approx_value` that occurs
    in the data.
    """
    partial_df = _partial_sketches(
        df,
        *(
            kll_sketch_agg_double(column.cast("double"), QUANTILE_SKETCH_SIZE).alias(
                name
            )
            for name, column in columns.items()
        ),
    )
    merged_df = partial_df.agg(
        explode_rows(
            {"column_name": name, "sketch": expr(f"kll_merge_agg_double(`{name}`)")}
            for name in columns
        )
    )
    n_values = kll_sketch_get_n_double("sketch")
    row_specs = (
        {
            "pct": percentile,
            "n_values": n_values,
            "approx_value": when(
                n_values > 0,
                kll_sketch_get_quantile_double("sketch", lit(percentile / 100)),
            ),
        }
        for percentile in percentiles
    )
    return merged_df.select("column_name", explode_rows(row_specs))
