"""Column-level profiling and data quality checks, each computed in a single pass."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    expr,
    isnan,
    isnull,
)

from filmloom.operators.ordering import with_row_number
from filmloom.operators.shaping import explode_rows


def missing_value_conditions(df: DataFrame) -> dict[str, Column]:
    """Return a missing-value predicate per column: null, or NaN in a floating-point column."""
    return {
        name: (
            isnull(name) | isnan(name)
            if data_type in ("float", "double")
            else isnull(name)
        )
        for name, data_type in df.dtypes
    }


def null_counts(df: DataFrame) -> DataFrame:
    """Return `column_name`, `n_null` and `n_filled` for every column."""
    row_specs = (
        {"column_name": name, "n_null": count_if(is_missing)}
        for name, is_missing in missing_value_conditions(df).items()
    )
    counts_df = df.agg(count("*").alias("n_rows"), explode_rows(row_specs))
    return counts_df.selectExpr("column_name", "n_null", "n_rows - n_null AS n_filled")


def profile_constant_columns(df: DataFrame) -> DataFrame:
    """Return `column_name`, `is_constant` and `all_null` for every column; null counts as a value.

    Comparing each column's min and max avoids shuffling its distinct values.
    """
    row_specs = (
        {
            "column_name": name,
            "n_filled": count(name),
            "one_value": expr(f"min(`{name}`) = max(`{name}`)"),
        }
        for name in df.columns
    )
    return df.agg(count("*").alias("n_rows"), explode_rows(row_specs)).selectExpr(
        "column_name",
        "n_rows > 0 AND (n_filled = 0 OR (n_filled = n_rows AND one_value)) AS is_constant",
        "n_rows > 0 AND n_filled = 0 AS all_null",
    )


def ranked_value_counts(
    df: DataFrame, column_filters: Mapping[str, Column]
) -> DataFrame:
    """Build a frequency table for each string column, over the rows matching that column's filter.

    `frequency_rank` orders a column's values by `n_rows` descending, then by value, nulls last.
    """
    unpivoted_df = df.select(
        explode_rows(
            {"column_name": name, "value_text": col(name), "counted": condition}
            for name, condition in column_filters.items()
        )
    )
    grouped = unpivoted_df.where("counted").groupBy("column_name", "value_text")
    counts_df = grouped.agg(count("*").alias("n_rows"))
    order = [desc("n_rows"), asc_nulls_last("value_text")]
    ranked_df = with_row_number(counts_df, "frequency_rank", order, by=["column_name"])
    return ranked_df.select("column_name", "frequency_rank", "value_text", "n_rows")


def failure_counts(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return `check_name`, `n_checked` and `n_failed` for each check.

    A check evaluates to true for failing rows and to null for rows it does not apply to.
    """
    results_df = df.select(*(failed.alias(name) for name, failed in checks.items()))
    return results_df.agg(
        explode_rows(
            {"check_name": name, "n_checked": count(name), "n_failed": count_if(name)}
            for name in checks
        )
    )
