"""Exact statistics of numeric columns.

Rows are first reduced to *frequencies*: one row per group and distinct `value`, with its count `n`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from filmloom.operators.joins import find_hot_keys, lookup
from filmloom.operators.ordering import with_running_total
from filmloom.operators.shaping import explode_rows, alias_columns
from filmloom.workspace import checkpoint

DISTINCT_VALUES_PER_TASK = 100_000


def value_frequencies(
    df: DataFrame, by: Sequence[str], value: Column, *aggregates: Column
) -> DataFrame:
    """Compute and checkpoint the frequencies of `value`, with any additional `aggregates`."""
    grouped = df.groupBy(*by, value.alias("value"))
    return checkpoint(grouped.agg(count("*").alias("n"), *aggregates))


def _add_cumulative_counts(
    frequencies: DataFrame, by: Sequence[str], values_per_task: int
) -> DataFrame:
    """Add each group's `_n_values` and `_sum`, and the inclusive cumulative count `_through`.

    A window puts a whole group into one task, so it is used only after checking that every group
    is small. Otherwise the values are ranked across tasks.
    """
    weight = when(isnotnull("value"), col("n")).otherwise(0)
    totals = {"_n_values": F.sum(weight), "_sum": F.sum(col("value") * col("n"))}
    groups = frequencies.groupBy(*by)
    if groups.count().where(col("count") > values_per_task).isEmpty():
        window = Window.partitionBy(*by)
        ranked = frequencies.withColumn(
            "_through", F.sum(weight).over(window.orderBy("value"))
        )
        return ranked.withColumns(
            {name: total.over(window) for name, total in totals.items()}
        )
    ranked = with_running_total(frequencies, "_through", weight, ["value"], by)
    salting = find_hot_keys(frequencies, by[0], ["value"])
    return lookup(ranked, groups.agg(*alias_columns(totals)), by, "inner", salting)


def exact_quantiles(
    frequencies: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    *aggregates: Column,
    values_per_task: int = DISTINCT_VALUES_PER_TASK,
) -> DataFrame:
    """Return each group's `aggregates` and a linearly interpolated quantile per probability.

    Null values are excluded from the quantiles. The `by` columns must not be null.
    """
    quantiles = {name: _interpolate_quantile(p) for name, p in probabilities.items()}
    groups = _add_cumulative_counts(frequencies, by, values_per_task).groupBy(*by)
    return groups.agg(*aggregates, *alias_columns(quantiles))


def _interpolate_quantile(probability: float) -> Column:
    rank = (col("_n_values") - 1) * probability
    lower = F.min(when(col("_through") > floor(rank), col("value")))
    upper = F.min(when(col("_through") > ceil(rank), col("value")))
    return lower + (upper - lower) * F.max(rank - floor(rank))


def describe(
    frequencies: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's `n_values`, `mean`, sample `std`, `min`, `max` and quantiles."""
    value, n = col("value"), col("n")
    mean = col("_sum") / col("_n_values")
    deviation = value - mean
    return exact_quantiles(
        frequencies,
        by,
        probabilities,
        F.sum(n).alias("n_values"),
        F.max(mean).alias("mean"),
        sqrt(try_divide(F.sum(n * deviation * deviation), F.sum(n) - 1)).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )


def _bin_index(value: Column, low: Column, high: Column, bins: int) -> Column:
    index = coalesce(floor(try_divide(bins * (value - low), high - low)), lit(0))
    return least(index, lit(bins - 1)).cast("int")


def _lower_edge(bin_no: Column, low: Column, high: Column, bins: int) -> Column:
    return low + bin_no * (high - low) / bins


def histogram(frequencies: DataFrame, bins: int) -> DataFrame:
    """Count values in equal-width bins, including empty bins; the last bin includes the maximum.

    A single distinct value gets a range of width one around it. Empty input returns no rows.
    """
    low, high = frequencies.agg(F.min("value"), F.max("value")).first()
    all_bins = frequencies.sparkSession.range(
        0, 0 if low is None else bins, numPartitions=1
    )
    if low is not None and low == high:
        low, high = low - 0.5, high + 0.5
    bin_spec = (lit(low).cast("double"), lit(high).cast("double"), bins)
    bin_no = col("bin_no")
    return (
        frequencies.select(_bin_index(col("value"), *bin_spec).alias("bin_no"), "n")
        .unionByName(all_bins.selectExpr("int(id) AS bin_no", "0L AS n"))
        .groupBy("bin_no")
        .agg(
            _lower_edge(bin_no, *bin_spec).alias("bin_low"),
            _lower_edge(bin_no + 1, *bin_spec).alias("bin_high"),
            F.sum("n").alias("n"),
        )
    )


def scatter_grids(
    df: DataFrame, plots: Mapping[str, tuple[Column, Column]], bins: int
) -> DataFrame:
    """Compute a 2D histogram of the (x, y) points of each named `plot` over its own extent.

    Points with a null coordinate are dropped. Only non-empty cells are returned.
    """
    point_specs = ({"plot": name, "x": x, "y": y} for name, (x, y) in plots.items())
    points = checkpoint(df.select(explode_rows(point_specs)).dropna())
    extents = points.groupBy("plot").agg(
        *(F.min(axis).alias(f"{axis}_min") for axis in "xy"),
        *(F.max(axis).alias(f"{axis}_max") for axis in "xy"),
    )
    bin_specs = {axis: (col(f"{axis}_min"), col(f"{axis}_max"), bins) for axis in "xy"}
    bin_cols = {
        f"{axis}_bin": _bin_index(col(axis), *spec) for axis, spec in bin_specs.items()
    }
    bin_cols |= {
        f"{axis}_low": _lower_edge(bin_cols[f"{axis}_bin"], *spec)
        for axis, spec in bin_specs.items()
    }
    # `extents` has one row per plot, so it is safe to broadcast.
    joined = points.join(broadcast(extents), "plot")
    return joined.groupBy("plot", *alias_columns(bin_cols)).agg(count("*").alias("n"))
